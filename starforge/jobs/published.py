"""Scheduled star load whose readers only see tables that passed the checks.

A run stages its inputs and builds the hashed-key star beside the published tables.
When a staging or star table would be empty, the run stops there and readers keep
what they had.  Otherwise the catalog is switched to the new files, table by table,
the fact last.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.conform import conform
from starforge.jobs.common import null_safe_anti, read_events, read_songs
from starforge.operators.quality import QualityCheckFailed
from starforge.plans.checked import hashed_star, time_distinct_from_fact
from starforge.schemas import STAGING_EVENTS, STAGING_SONGS
from starforge.session import prepare
from starforge.sinks.files import namespace_for, reset_namespace, write_overwrite
from starforge.sinks.published import WHOLE, Written, publish, published, write_aside, written_report

DIMENSION_KEYS = {"users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"], "time": ["start_time"]}
STAR_TABLES = ("songplays", *DIMENSION_KEYS)
# Dimensions that every run empties and reloads; the others only gain rows not stored yet.
RELOADED = ("songs", "artists", "time")


def publish_star(
    events: DataFrame, songs: DataFrame, output: str, run: str, reloaded: Collection[str] = RELOADED
) -> str:
    """Load one run's events and song records; return the catalog database of the star.

    The run adds its plays, in place of those it added before if it is repeated.
    Raises ``QualityCheckFailed``, which names the empty tables, before readers see
    any change.  The counts of each run are kept under ``output/reports``.
    """
    spark = prepare(events.sparkSession)
    database = namespace_for(output, "star")
    reset_namespace(spark, database, f"{output}/catalog")
    folder = f"{output}/loads/{run}-{uuid.uuid4().hex[:12]}"

    staging = [
        write_aside(conform(events, STAGING_EVENTS), folder, "staging_events"),
        write_aside(conform(songs, STAGING_SONGS), folder, "staging_songs"),
    ]
    staged_events, staged_songs = (w.read(spark) for w in staging)
    built = hashed_star(staged_events.withColumn("userId", F.col("userId").cast("string")), staged_songs)
    plays = write_aside(built.songplays, folder, "songplays", ["songplay_id"])
    earlier = published(spark, database, "songplays", plays.schema, but=run)
    rows = {"users": built.users, "songs": built.songs, "artists": built.artists}
    rows["time"] = time_distinct_from_fact(earlier.unionByName(plays.read(spark)).select("start_time"))

    star, empty = [], [w.table for w in staging if not w.rows]
    for name, keys in DIMENSION_KEYS.items():
        stored = published(spark, database, name, rows[name].schema, but=run)
        new = rows[name] if name in reloaded else null_safe_anti(rows[name], stored, rows[name].columns)
        star.append(write_aside(new, folder, name, keys))
        if not star[-1].rows and (name in reloaded or stored.isEmpty()):
            empty.append(name)
    star.append(plays)
    if not plays.rows and earlier.isEmpty():
        empty.append("songplays")
    write_overwrite(written_report(spark, [*staging, *star]).coalesce(1), f"{output}/reports/run={run}")
    if empty:
        raise QualityCheckFailed(f"run {run} published nothing, these tables would be empty: {', '.join(empty)}")

    def load_of(written: Written) -> str:
        return run if written.table == "songplays" or written.table in set(DIMENSION_KEYS) - set(reloaded) else WHOLE

    for written in [*staging, *star]:
        publish(spark, database, written, load_of(written))
    return database


def run_published_star(
    spark: SparkSession, song_input: str, log_input: str, output: str, run: str, reloaded: Collection[str] = RELOADED
) -> DataFrame:
    """Load the inputs at these locations as one run; return the songplays that readers see."""
    database = publish_star(read_events(spark, log_input), read_songs(spark, song_input), output, run, reloaded)
    return spark.table(f"{database}.songplays")
