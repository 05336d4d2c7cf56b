"""Warehouse star load: stage songs and events, then insert a matched-plays fact
and four dimensions that only add new keys.

Staging tables are replaced on every run.  The fact adds only rows whose eight
columns are not stored yet, numbered after the stored maximum, appended as files
range-partitioned and sorted on ``start_time``; dimensions append their new keys
as files hashed and sorted on the key.  A load therefore writes only its new rows, and
rerunning on the same input adds none.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions.conform import conform
from starforge.functions.keys import sequence_key
from starforge.jobs.common import (
    append_sorted,
    null_safe_anti,
    read_events,
    read_songs,
    reserve_ids,
    side_by_side,
    stored,
    stored_near,
)
from starforge.operators.merge import new_key_rows
from starforge.plans import star
from starforge.plans.warehouse import Star, warehouse_star
from starforge.schemas import STAGING_EVENTS, STAGING_SONGS
from starforge.session import checkpoint_root, materialize, prepare, scratch_path
from starforge.sinks.files import write_overwrite

DIMENSION_KEYS = {"users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"], "time": ["start_time"]}
# The staged table that each dimension is built from.
DIMENSION_SOURCES = {"users": "events", "songs": "songs", "artists": "songs", "time": "events"}


def stage_events(events: DataFrame, output: str) -> None:
    """Replace the staged events."""
    write_overwrite(conform(events, STAGING_EVENTS), f"{output}/staging_events")


def staged(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The staged events and song records."""
    events = spark.read.parquet(f"{output}/staging_events")
    # The builders read user and session ids as logged; staging already made '' null.
    events = events.withColumn("userId", F.col("userId").cast("string"))
    return events, spark.read.parquet(f"{output}/staging_songs")


def stage(events: DataFrame, songs: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Replace both staging tables and return them read back."""
    side_by_side(
        lambda: stage_events(events, output),
        lambda: write_overwrite(conform(songs, STAGING_SONGS), f"{output}/staging_songs"),
    )
    return staged(events.sparkSession, output)


def load_fact(spark: SparkSession, fact: DataFrame, target: str, load: str) -> None:
    """Insert fact rows not stored yet, numbered after the stored maximum.

    Stored rows are compared only within the batch's time range (plus rows
    without a time): the fact's files are sorted on ``start_time``, so Parquet
    skips the row groups outside it.
    """
    natural = [c for c in star.FACT_COLUMNS if c != "songplay_id"]
    # The batch is read to look for its rows and to store the new ones: build it once.
    span = Observation()
    rows = fact.select(*natural).distinct()
    batch = materialize(
        rows.observe(span, F.min("start_time").alias("low"), F.max("start_time").alias("high")), "warehouse-batch"
    )
    low, high = span.get["low"], span.get["high"]
    current = stored(spark, target, fact)
    if low is not None:
        current = current.where(F.col("start_time").between(low, high) | F.col("start_time").isNull())
    else:
        current = current.where(F.col("start_time").isNull())
    # Numbering stores the new rows, and they are counted on the way.
    added = Observation()
    new_rows = null_safe_anti(batch, current, natural).observe(added, F.count(F.lit(1)).alias("rows"))
    numbered = sequence_key(new_rows, "songplay_id", start=-1)
    # A load adds rows once and never rewrites them, so each run reserves ids of its own.
    start = reserve_ids(spark, f"{target}_id_marks", f"{load}-{uuid.uuid4().hex[:12]}", added.get["rows"], 0)
    keyed = numbered.withColumn("songplay_id", F.col("songplay_id") + start).select(*star.FACT_COLUMNS)
    append_sorted(keyed, target, ["start_time"], by_range=True)


def run_warehouse_star(spark: SparkSession, song_input: str, log_input: str, output: str) -> DataFrame:
    """Stage, then load fact and dimensions into ``output``; return songplays read back."""
    prepare(spark)
    checkpoint_root(spark)
    rows = F.count(F.lit(1)).alias("rows")
    read = {"events": Observation(), "songs": Observation()}
    events, songs = stage(
        read_events(spark, log_input).observe(read["events"], rows),
        read_songs(spark, song_input).observe(read["songs"], rows),
        output,
    )
    built: Star = warehouse_star(events, songs, with_ids=False)
    load = hashlib.sha1(f"{song_input}|{log_input}".encode()).hexdigest()[:12]
    load_fact(spark, built.songplays, f"{output}/songplays", load)
    for name, keys in DIMENSION_KEYS.items():
        batch = getattr(built, name)
        target = f"{output}/{name}"
        near = stored_near(spark, target, batch, keys, source_rows=read[DIMENSION_SOURCES[name]].get["rows"])
        append_sorted(new_key_rows(near, batch, keys), target, keys)
    return spark.read.parquet(f"{output}/songplays")


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse star load over the raw tables in ``root`` into a fresh location."""
    return run_warehouse_star(
        spark,
        tables.table_path(root, "song_records"),
        tables.table_path(root, "log_events"),
        scratch_path(spark, "warehouse"),
    )
