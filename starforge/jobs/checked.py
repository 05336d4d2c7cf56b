"""Checked star load for one run date: stage inputs, load the hashed-key fact,
then four dimensions, then stop the run if any of seven tables is empty.

The fact of a run lives in its ``run_date`` partition, which a rerun replaces;
dimensions add distinct rows of new keys; so a rerun for the same date leaves
every table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.common import append_sorted, read_events, read_songs, side_by_side, stored_near
from starforge.jobs.warehouse import stage, stage_events, staged
from starforge.operators.merge import new_key_rows
from starforge.operators.quality import QualityCheckFailed, check_tables, require_passed
from starforge.plans import star
from starforge.plans.checked import hashed_star, time_distinct_from_fact
from starforge.plans.logfiles import lines_for_run_date, run_date_files, run_dates
from starforge.schemas import LOG_EVENT, LOG_EVENT_FIELDS, SONG_RECORD, STAGING_EVENTS, STAGING_SONGS
from starforge.session import checkpoint_root, materialize, prepare, scratch_path
from starforge.sinks.files import load_dimension, read_or_empty, stage_batches
from starforge.sources.json_lines import split_quarantine

DIMENSION_KEYS = {"users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"], "time": ["start_time"]}


def load_run_date(
    events: DataFrame, songs: DataFrame, output: str, run_date: str, reload_dimensions: bool = False
) -> None:
    """Load one run date's events and the song records into the star under ``output``.

    The dimensions only gain rows of new keys, or are emptied first with
    ``reload_dimensions``.  Raises ``QualityCheckFailed`` when a checked table is
    empty; a run without plays leaves the fact as it was.
    """
    checkpoint_root(prepare(events.sparkSession))
    stage(events, songs, output)
    load_staged(events.sparkSession, output, run_date, DIMENSION_KEYS, reload_dimensions)


def load_staged(
    spark: SparkSession, output: str, run_date: str, dimensions: Collection[str], reload_dimensions: bool = False
) -> None:
    """Load the fact of one run date and the named dimensions from the staging tables, then check all tables."""
    built = hashed_star(*staged(spark, output))
    # Stored apart from the fact, because the checks and the time table look at this run's
    # rows only, and a run without rows leaves the partition of an earlier run in place.
    loaded = materialize(built.songplays, "checked-fact")
    stage_batches(loaded.withColumn("run_date", F.lit(run_date)), f"{output}/songplays", "run_date")
    dims = {"users": built.users, "songs": built.songs, "artists": built.artists}
    dims["time"] = time_distinct_from_fact(loaded)

    def load_one(name: str) -> None:
        keys, target = DIMENSION_KEYS[name], f"{output}/{name}"
        if reload_dimensions:
            load_dimension(dims[name], target, truncate=True)
        else:
            append_sorted(new_key_rows(stored_near(spark, target, dims[name], keys), dims[name], keys), target, keys)

    side_by_side(*(partial(load_one, name) for name in dimensions))
    schemas = {"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS}
    schemas.update({name: df.schema for name, df in dims.items()})
    checked = {name: read_or_empty(spark, f"{output}/{name}", schema) for name, schema in schemas.items()}
    require_passed(check_tables({**checked, "songplays": loaded}))


def stored_fact(spark: SparkSession, output: str) -> DataFrame:
    """The songplays of all run dates, with the run date as text."""
    fact = star.fact_hashed(spark.createDataFrame([], LOG_EVENT), spark.createDataFrame([], SONG_RECORD))
    return read_or_empty(spark, f"{output}/songplays", fact.schema.add("run_date", "string"))


def run_checked_star(
    spark: SparkSession, song_input: str, log_input: str, output: str, run_date: str, reload_dimensions: bool = False
) -> DataFrame:
    """Load the events at ``log_input`` as one run date; return songplays read back."""
    load_run_date(read_events(spark, log_input), read_songs(spark, song_input), output, run_date, reload_dimensions)
    return stored_fact(spark, output).drop("run_date")


def backfill(
    songs: DataFrame, lines_of: Callable[[str], DataFrame], output: str, run_dates: Iterable[str]
) -> dict[str, str]:
    """Load several run dates, each from the log lines that ``lines_of`` gives for it.

    All dates share one catalogue, so the song records are staged, and the songs and
    artists loaded, with the first date only.  Bad lines are left out.  A date that
    fails its checks doesn't stop the others; the failures are returned by date.
    """
    failures = {}
    for number, run_date in enumerate(run_dates):
        good, _ = split_quarantine(lines_of(run_date))
        events = good.select(*LOG_EVENT_FIELDS)
        try:
            if number == 0:
                load_run_date(events, songs, output, run_date)
            else:
                stage_events(events, output)
                load_staged(events.sparkSession, output, run_date, ("users", "time"))
        except QualityCheckFailed as failure:
            failures[run_date] = str(failure)
    return failures


def run_delivered_dates(
    spark: SparkSession, song_input: str, log_root: str, output: str, run_dates: Sequence[str]
) -> dict[str, str]:
    """Load run dates from the tree of delivered log files, opening each date's files only."""
    return backfill(read_songs(spark, song_input), lambda d: run_date_files(spark, log_root, d), output, run_dates)


def run_date_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load every run date with log files into a fresh location, the latest one twice as after a retry."""
    lines = tables.load(prepare(spark), root, "log_lines")
    songs = read_songs(spark, tables.table_path(root, "song_records"))
    output = scratch_path(spark, "backfill")
    # One row per day, however many lines there are.
    dates = [row.run_date for row in run_dates(lines).orderBy("run_date").collect()]
    backfill(songs, lambda d: lines_for_run_date(lines, d), output, dates + dates[-1:])
    fact = stored_fact(spark, output)
    return fact.select(F.col("run_date").cast("date").alias("run_date"), *star.FACT_COLUMNS)


def checked_star_load(spark: SparkSession, root: str, run_date: str = "2018-11-30") -> DataFrame:
    """Run one date's checked load over the raw tables in ``root`` into a fresh location."""
    return run_checked_star(
        spark,
        tables.table_path(root, "song_records"),
        tables.table_path(root, "log_events"),
        scratch_path(spark, "checked"),
        run_date,
    )
