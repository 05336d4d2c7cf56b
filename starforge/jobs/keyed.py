
"""Keyed star load: songs, then logs, into five tables with insert-or-ignore and
upsert rules, so that rerunning a load changes nothing.

* songs, artists, time: the stored row wins on a key conflict, so only rows of
  new keys are appended;
* users: names and gender from the first play, level from the latest.  Each load
  keeps its users' first and last plays in its own ``load`` partition, and the
  users table is built from these, so the order of loads doesn't matter;
* songplays: one row per play, numbered in event order after the ids of earlier
  loads; the rows of one load live in their own ``load`` partition, which a rerun
  of that load replaces with identical rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions import time as tf
from starforge.jobs.common import (
    append_sorted,
    read_events,
    read_songs,
    reserve_ids,
    stored_near,
)
from starforge.operators.merge import ascending_nulls_last, insert_ignore_rows
from starforge.plans import star
from starforge.plans.events import plays
from starforge.session import checkpoint_root, prepare, scratch_path
from starforge.sinks.files import read_or_empty, stage_batches, write_overwrite


def _songs_batch(songs: DataFrame) -> DataFrame:
    order = ascending_nulls_last(*songs.columns)
    return songs.select(*star.song_columns(), order.alias("_o"))


def _artists_batch(songs: DataFrame) -> DataFrame:
    rows = star.artist_rows(songs)
    return rows.withColumn("_o", ascending_nulls_last(*star.ARTIST_COLUMNS))


def _time_batch(events: DataFrame) -> DataFrame:
    """One row per ``start_time`` with the calendar parts of its first play.

    The parts depend on the play's time only, so the earliest time stands for the first play.
    """
    firsts = (
        plays(events)
        .where(F.col("ts").isNotNull())
        .groupBy(tf.millis_to_epoch_seconds("ts").alias("start_time"))
        .agg(F.min("ts").alias("_o"))
    )
    exact = tf.millis_to_timestamp("_o")
    return firsts.select(
        "start_time",
        *[v.alias(k) for k, v in tf.calendar_parts(exact).items()],
        tf.weekday_monday0(exact).cast("string").alias("weekday"),
        "_o",
    )


def load_songs(spark: SparkSession, songs: DataFrame, output: str) -> None:
    """Insert-or-ignore songs and artists by id."""
    batch = _songs_batch(songs)
    target = f"{output}/songs"
    current = stored_near(spark, target, batch.drop("_o"), ["song_id"])
    append_sorted(insert_ignore_rows(current, batch, ["song_id"], ["_o"]), target, ["song_id"])
    batch = _artists_batch(songs)
    target = f"{output}/artists"
    current = stored_near(spark, target, batch.drop("_o"), ["artist_id"])
    append_sorted(insert_ignore_rows(current, batch, ["artist_id"], ["_o"]), target, ["artist_id"])


def load_logs(spark: SparkSession, events: DataFrame, songs: DataFrame, output: str, load: str) -> None:
    """Time and users by key, then this load's songplays partition."""
    batch = _time_batch(events)
    target = f"{output}/time"
    current = stored_near(spark, target, batch.drop("_o"), ["start_time"])
    append_sorted(insert_ignore_rows(current, batch, ["start_time"], ["_o"]), target, ["start_time"])

    load_users(spark, events, output, load)

    target = f"{output}/songplays"
    start = reserve_ids(spark, f"{output}/songplay_id_marks", load, plays(events).count(), 1)
    fact = star.fact_keyed(events, songs, start=start - 1).withColumn("load", F.lit(load))
    stage_batches(fact, target, "load")


def load_users(spark: SparkSession, events: DataFrame, output: str, load: str) -> None:
    """Store this load's first and last play of each user, then rebuild the users table from all loads'."""
    ends = star.user_play_rows(events).groupBy("user_id").agg(
        F.min(F.struct("_o", "first_name", "last_name", "gender")).alias("first_play"),
        F.max(F.struct("_o", "level")).alias("last_play"),
    )
    ends = ends.withColumn("load", F.lit(load))
    stage_batches(ends, f"{output}/user_plays", "load")
    users = (
        read_or_empty(spark, f"{output}/user_plays", ends.schema)
        .groupBy("user_id")
        .agg(F.min("first_play").alias("first_play"), F.max("last_play").alias("last_play"))
        .select("user_id", "first_play.first_name", "first_play.last_name", "first_play.gender", "last_play.level")
    )
    write_overwrite(users, f"{output}/users")


def run_keyed_star(
    spark: SparkSession, song_input: str, log_input: str, output: str, load: str | None = None
) -> DataFrame:
    """Load songs, then logs, into ``output``; return songplays read back."""
    prepare(spark)
    checkpoint_root(spark)
    songs = read_songs(spark, song_input)
    events = read_events(spark, log_input)
    load = load or hashlib.sha1(log_input.encode()).hexdigest()[:12]
    load_songs(spark, songs, output)
    load_logs(spark, events, songs, output, load)
    return spark.read.parquet(f"{output}/songplays").drop("load").select(*star.FACT_COLUMNS)


def keyed_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the keyed star load over the raw tables in ``root`` into a fresh location."""
    return run_keyed_star(
        spark, tables.table_path(root, "song_records"), tables.table_path(root, "log_events"), scratch_path(spark, "keyed")
    )
