"""The playlist lookup table, kept stored across daily loads.

The table is a catalog table with a partition per day, clustered by user and sorted
by session (Spark prunes buckets by a single column only).  A load writes its own day, so loading a day again changes nothing and no
load reads another day.  Where a later day has an item again, its row wins when
the table is read.  Lookups take the location of the table and read only that.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions import time as tf
from starforge.functions.conform import to_int_id
from starforge.operators.merge import last_per_key
from starforge.plans.events import EVENT_ORDER_DESC_SQL, event_order
from starforge.session import materialize, prepare, scratch_path
from starforge.sinks.files import namespace_for, reset_namespace, table_exists

KEY = ["user_id", "session_id", "item_in_session"]
VALUES = ["artist", "song", "first_name", "last_name"]
BUCKETS = 8


def playlist_table(spark: SparkSession, location: str, buckets: int = BUCKETS) -> str:
    """The catalog name of the playlist table at ``location``, which is created or found there."""
    prepare(spark)
    database = namespace_for(location, "playlists")
    name = f"{database}.user_session_items"
    reset_namespace(spark, database, f"{location}/catalog")
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} (user_id INT, session_id INT, item_in_session INT, artist STRING, song STRING, "
            f"first_name STRING, last_name STRING, last_ts BIGINT, play_date DATE) USING parquet "
            f"PARTITIONED BY (play_date) CLUSTERED BY (user_id) SORTED BY (user_id, session_id) "
            f"INTO {buckets} BUCKETS LOCATION '{location}/user_session_items'"
        )
        if table_exists(spark, f"{location}/user_session_items"):
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def playlist_rows(events: DataFrame) -> DataFrame:
    """Plays of known users with their UTC day and event order ``_o``."""
    known = events.where("artist IS NOT NULL AND artist <> '' AND userId IS NOT NULL AND userId <> ''")
    return known.select(
        to_int_id("userId").alias("user_id"),
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("ts").alias("last_ts"),
        tf.millis_to_timestamp("ts").cast("date").alias("play_date"),
        event_order(events).alias("_o"),
    ).where("user_id IS NOT NULL AND play_date IS NOT NULL")


def load_day(rows: DataFrame, location: str, day: date, buckets: int = BUCKETS) -> None:
    """Replace one day of the stored table with that day's ``playlist_rows``; the last of a key stays."""
    spark = rows.sparkSession
    name = playlist_table(spark, location, buckets)
    last = last_per_key(rows.where(F.col("play_date") == F.lit(day)), KEY, [*VALUES, "last_ts"], F.col("_o"))
    last.repartition(buckets, "user_id").createOrReplaceTempView("playlist_day")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (play_date = DATE'{day}') SELECT * FROM playlist_day")
    finally:
        spark.catalog.dropTempView("playlist_day")


def _latest(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, KEY, VALUES, F.col("play_date"))


def session_playlist(spark: SparkSession, location: str, user: int, session: int) -> DataFrame:
    """One session of a user in item order; the scan reads one bucket of each day."""
    rows = spark.table(playlist_table(spark, location))
    return _latest(rows.where((F.col("user_id") == user) & (F.col("session_id") == session))).orderBy("item_in_session")


def latest_sessions(spark: SparkSession, location: str) -> DataFrame:
    """All stored items of the session that each user played last (the highest id among equals)."""
    rows = spark.table(playlist_table(spark, location))
    last = rows.groupBy("user_id").agg(F.max(F.struct("last_ts", "session_id")).alias("last"))
    return _latest(rows.join(last.select("user_id", "last.session_id"), ["user_id", "session_id"]))


def latest_session_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Load the events in ``root`` day by day into a fresh location, then read every user's latest session."""
    location = scratch_path(spark, "playlists")
    rows = materialize(playlist_rows(tables.load(prepare(spark), root, "log_events")), "playlist-rows")
    playlist_table(spark, location)
    # One value per calendar day, however many plays there are.
    for row in rows.select("play_date").distinct().orderBy("play_date").collect():
        load_day(rows, location, row.play_date)
    return latest_sessions(spark, location)


# Reference SQL (DuckDB): the same from all events at once.
LATEST_PLAYLISTS_SQL = f"""
WITH p AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_events WHERE artist <> '' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
latest AS (
  SELECT user_id, sessionId FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC) = 1)
SELECT user_id, CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
       artist, song, firstName AS first_name, lastName AS last_name
FROM p SEMI JOIN latest USING (user_id, sessionId)
QUALIFY row_number() OVER (PARTITION BY user_id, sessionId, itemInSession ORDER BY {EVENT_ORDER_DESC_SQL}) = 1
"""
