"""Daily song charts from play counts that are stored per day.

A load touches only the days its plays belong to, and the charts that count these
days.  So a new day costs that day's events and seven days of stored counts, and an
event that arrives late corrects its own day.  Deliveries may repeat rows: the
plays of a day are stored by digest, and each counts once, whichever loads bring it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions import time as tf
from starforge.plans.events import plays
from starforge.session import materialize, prepare, scratch_path
from starforge.sinks.files import read_or_empty, stage_batches

CHART_DAYS = 7
CHART_SIZE = 10
_PLAYS = "play_digest binary, song string, artist string, play_date date"
_COUNTS = "song string, artist string, plays long, play_date date"
_CHARTS = "rank int, song string, artist string, plays long, chart_date date"


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return read_or_empty(spark, path, spark.createDataFrame([], columns).schema)


def distinct_plays(events: DataFrame) -> DataFrame:
    """Plays of named songs with their UTC day; rows that are equal in every column have one digest."""
    row = F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})
    day = tf.millis_to_timestamp("ts").cast("date")
    named = plays(events).where("song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL")
    return named.select(F.unhex(F.md5(row)).alias("play_digest"), "song", "artist", day.alias("play_date")).distinct()


def rank_songs(counts: DataFrame, days: int = CHART_DAYS, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most played songs of the ``days`` days that end with each chart date."""
    reached = F.explode(F.sequence("play_date", F.date_add("play_date", days - 1))).alias("chart_date")
    sums = counts.select(reached, "song", "artist", "plays").groupBy("chart_date", "song", "artist").agg(F.sum("plays").alias("plays"))
    best = Window.partitionBy("chart_date").orderBy(F.desc("plays"), "song", "artist")
    return sums.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def add_plays(events: DataFrame, output: str) -> None:
    """Add events, new or late, to the stored counts, and bring the charts they touch up to date."""
    spark = prepare(events.sparkSession)
    batch = materialize(distinct_plays(events), "chart-plays")
    # One value per calendar day, however many plays there are.
    days = [row.play_date for row in batch.select("play_date").distinct().collect()]
    if not days:
        return
    stored_counts = _stored(spark, f"{output}/counts", _COUNTS)
    last_before = stored_counts.agg(F.max("play_date")).first()[0]

    stored_plays = _stored(spark, f"{output}/plays", _PLAYS).where(F.col("play_date").isin(days))
    merged = materialize(stored_plays.unionByName(batch).distinct(), "chart-days")
    stage_batches(merged, f"{output}/plays", "play_date")
    counts = merged.groupBy("song", "artist", "play_date").agg(F.count(F.lit(1)).alias("plays"))
    stage_batches(counts, f"{output}/counts", "play_date")

    last = max([*days, last_before or days[0]])
    touched = {day + timedelta(n) for day in days for n in range(CHART_DAYS)}
    # Days without plays between the last chart and the newest play have charts too.
    touched |= {last - timedelta(n) for n in range((last - (last_before or last)).days)}
    touched = [day for day in touched if day <= last]
    _write_charts(_stored(spark, f"{output}/counts", _COUNTS), touched, output)


def _write_charts(counts: DataFrame, dates: list[date], output: str) -> None:
    needed = counts.where(F.col("play_date").between(min(dates) - timedelta(CHART_DAYS - 1), max(dates)))
    stage_batches(rank_songs(needed).where(F.col("chart_date").isin(dates)), f"{output}/charts", "chart_date")


def read_charts(spark: SparkSession, output: str) -> DataFrame:
    """All charts, each song with its rank of the day before (null if it was not in that chart)."""
    charts = _stored(spark, f"{output}/charts", _CHARTS)
    before = charts.select(
        F.date_add("chart_date", 1).alias("chart_date"), "song", "artist", F.col("rank").alias("previous_rank")
    )
    return charts.join(before, ["chart_date", "song", "artist"], "left").select(
        "chart_date", "rank", "song", "artist", "plays", "previous_rank"
    )


def song_charts(spark: SparkSession, root: str) -> DataFrame:
    """Store the plays of all events in ``root`` in a fresh location and read the charts."""
    output = scratch_path(spark, "charts")
    add_plays(tables.load(prepare(spark), root, "log_events"), output)
    return read_charts(spark, output)


# Reference SQL (DuckDB): the charts computed from all events at once.
SONG_CHARTS_SQL = """
WITH counted AS (
  SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, song, artist, count(*) AS plays
  FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL)
  GROUP BY ALL),
dates AS (SELECT CAST(unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY)) AS DATE) AS chart_date FROM counted),
summed AS (
  SELECT chart_date, song, artist, CAST(sum(plays) AS BIGINT) AS plays
  FROM dates JOIN counted ON play_date BETWEEN chart_date - 6 AND chart_date GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY chart_date ORDER BY plays DESC, song, artist) AS INTEGER) AS rank FROM summed),
charts AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT c.chart_date, c.rank, c.song, c.artist, c.plays, b.rank AS previous_rank
FROM charts c LEFT JOIN charts b ON b.chart_date = c.chart_date - 1 AND b.song = c.song AND b.artist = c.artist
"""
