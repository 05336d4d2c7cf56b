"""Reports on listening habits: retention, songs that go together and catalogue repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions import time as tf
from starforge.functions.keys import sequence_key
from starforge.plans.events import plays, user_plays
from starforge.plans.music import unmatched_songs
from starforge.session import checkpoint_root, materialize, prepare


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(prepare(spark), root, "log_events")


# ------------------------------------------------------------------ retention


def retention(events: DataFrame) -> DataFrame:
    """Per week of the first play: how many of its listeners play again 0, 1, 2 … weeks later.

    One shuffle brings each listener down to the set of weeks with a play.
    """
    week = F.date_trunc("week", tf.millis_to_timestamp("ts")).cast("date")
    listeners = user_plays(events).where(F.col("ts").isNotNull()).groupBy("userId").agg(F.collect_set(week).alias("weeks"))
    active = (
        listeners.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
    # Everyone plays in their first week, so the largest count is the cohort's size.
    return active.withColumn("cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))).withColumn(
        "share", F.col("listeners") / F.col("cohort_size")
    )


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention(_events(spark, root))


# ------------------------------------------------------------------ songs together


# Pairs of songs that one task counts, so that they fit its memory.
PAIRS_PER_TASK = 2_000_000


def played_together(events: DataFrame, top: int = 10) -> DataFrame:
    """For every song, the ``top`` songs that share the most sessions with it.

    Songs are numbered in their own order, so pairs are two numbers and ties need no
    text.  Each session's list of songs goes once to each of its songs; the pairs are
    built, counted and ranked there, and never shuffled themselves.
    """
    spark = prepare(events.sparkSession)
    checkpoint_root(spark)
    song = ["song", "artist"]
    named = plays(events).where("song IS NOT NULL AND artist IS NOT NULL AND sessionId IS NOT NULL").select("sessionId", *song)
    songs = materialize(sequence_key(named.select(*song).distinct(), "song_no", order=song), "songs")
    sessions = materialize(
        named.join(songs, song).groupBy("sessionId").agg(F.collect_set("song_no").alias("heard")).select("heard"),
        "session-songs",
    )
    pairs = sessions.agg(F.sum(F.size("heard").cast("long") * F.size("heard"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs // PAIRS_PER_TASK)
    counted = (
        sessions.select(F.explode("heard").alias("one"), "heard")
        .repartition(tasks, "one")
        .select("one", F.explode("heard").alias("two"))
        .where("one <> two")
        .groupBy("one", "two")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    best = Window.partitionBy("one").orderBy(F.desc("sessions"), "two")
    ranked = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    others = songs.select(F.col("song_no").alias("two"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return (
        ranked.join(others, "two")
        .join(songs.withColumnRenamed("song_no", "one"), "one")
        .select("song", "artist", "rank", "other_song", "other_artist", "sessions")
    )


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    return played_together(_events(spark, root))


# ------------------------------------------------------------------ catalogue repairs


def nearest_titles(unmatched: DataFrame, songs: DataFrame) -> DataFrame:
    """The catalogue title nearest to each unmatched song, among the songs of its artist.

    Texts are compared lower-cased and without outer spaces; the distance is the
    number of single-character edits.  Ties go to the lowest song id, then title.
    """
    catalogue = songs.select(F.lower(F.trim("artist_name")).alias("name"), "song_id", "title").distinct()
    distance = F.levenshtein(F.lower(F.trim("song")), F.lower(F.trim("title")))
    return (
        unmatched.withColumn("name", F.lower(F.trim("artist")))
        .join(catalogue, "name")
        .groupBy("song", "artist", "plays")
        .agg(F.min(F.struct(distance.alias("distance"), "song_id", "title")).alias("best"))
        .select("song", "artist", "best.song_id", "best.title", "best.distance", "plays")
    )


def song_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A catalogue title for every played song that the catalogue lacks."""
    return nearest_titles(unmatched_songs(spark, root), tables.load(spark, root, "song_records"))


# ------------------------------------------------------------------ thumbs


def approval(events: DataFrame) -> DataFrame:
    """Thumbs up and down per song, each credited to the play before it in its session.

    Where plays share the item number, the lowest named song is taken.  A thumb
    behind a play without a named song counts nowhere.
    """
    named = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    steps = (
        events.where(F.col("page").isin("NextSong", "Thumbs Up", "Thumbs Down"))
        .groupBy("sessionId", "itemInSession", "page")
        .agg(F.min(named).alias("played"))
    )
    # A struct around the song tells a play without one from no play at all.
    play = F.when(F.col("page") == "NextSong", F.struct("played"))
    earlier = Window.partitionBy("sessionId").orderBy("itemInSession").rangeBetween(Window.unboundedPreceding, -1)
    thumbs = (
        steps.withColumn("before", F.last(play, ignorenulls=True).over(earlier))
        .where(F.col("page") != "NextSong")
        .select("page", "before.played.*")
        .where("song IS NOT NULL")
    )
    up, down = (F.count_if(F.col("page") == page) for page in ("Thumbs Up", "Thumbs Down"))
    return thumbs.groupBy("song", "artist").agg(
        up.alias("thumbs_up"), down.alias("thumbs_down"), (up / F.count(F.lit(1))).alias("approval")
    )


def song_approval(spark: SparkSession, root: str) -> DataFrame:
    return approval(_events(spark, root))


# ------------------------------------------------------------------ churn


def churn_features(events: DataFrame) -> DataFrame:
    """Each user's behaviour before they cancelled (or all of it), and whether they did.

    Nothing from the cancellation on is counted, so the outcome does not leak into
    the features.
    """
    rows = events.where(F.col("userId") != "").distinct()
    cancelled = (
        rows.where(F.col("page") == "Cancellation Confirmation").groupBy("userId").agg(F.min("ts").alias("cancelled_at"))
    )
    before = F.col("cancelled_at").isNull() | (F.col("ts") < F.col("cancelled_at"))
    is_play = before & (F.col("page") == "NextSong")
    named = is_play & F.col("song").isNotNull() & F.col("artist").isNotNull()
    counted = {
        "thumbs_up": "Thumbs Up",
        "thumbs_down": "Thumbs Down",
        "adverts": "Roll Advert",
        "playlist_adds": "Add to Playlist",
        "friends_added": "Add Friend",
    }
    day = tf.millis_to_timestamp("ts").cast("date")
    return (
        rows.join(cancelled, "userId", "left")
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.bool_or(F.col("cancelled_at").isNotNull()).alias("churned"),
            F.count_distinct(F.when(before, F.col("sessionId"))).alias("sessions"),
            F.count_distinct(F.when(before, day)).alias("active_days"),
            F.count_if(is_play).alias("plays"),
            F.count_distinct(F.when(named, F.struct("song", "artist"))).alias("songs"),
            *(F.count_if(before & (F.col("page") == page)).alias(name) for name, page in counted.items()),
            F.try_divide(F.count_if(is_play & (F.col("level") == "paid")), F.count_if(is_play)).alias("paid_share"),
        )
    )


def churn_training_set(spark: SparkSession, root: str) -> DataFrame:
    return churn_features(_events(spark, root))


# Reference SQL (DuckDB).
SONG_APPROVAL_SQL = """
WITH thumbs AS (
  SELECT DISTINCT sessionId, itemInSession, page FROM log_events WHERE page IN ('Thumbs Up', 'Thumbs Down')),
plays AS (
  SELECT sessionId, itemInSession, min({'song': song, 'artist': artist}) FILTER (song IS NOT NULL AND artist IS NOT NULL) AS played
  FROM log_events WHERE page = 'NextSong' GROUP BY ALL),
credited AS (
  SELECT t.page, p.played FROM thumbs t ASOF JOIN plays p ON t.sessionId = p.sessionId AND t.itemInSession > p.itemInSession)
SELECT played.song AS song, played.artist AS artist, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Thumbs Up') / count(*) AS approval
FROM credited WHERE played IS NOT NULL GROUP BY ALL
"""

CHURN_FEATURES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM log_events WHERE userId <> ''),
ends AS (
  SELECT userId, min(ts) FILTER (page = 'Cancellation Confirmation') AS cancelled_at FROM rows GROUP BY userId),
before AS (SELECT r.* FROM rows r JOIN ends e USING (userId) WHERE e.cancelled_at IS NULL OR r.ts < e.cancelled_at)
SELECT e.userId AS user_id, e.cancelled_at IS NOT NULL AS churned, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT {'song': song, 'artist': artist})
         FILTER (page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS songs,
       count(*) FILTER (page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (page = 'Roll Advert') AS adverts, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds,
       count(*) FILTER (page = 'Add Friend') AS friends_added,
       count(*) FILTER (page = 'NextSong' AND level = 'paid') / nullif(count(*) FILTER (page = 'NextSong'), 0) AS paid_share
FROM ends e LEFT JOIN before b USING (userId) GROUP BY e.userId, e.cancelled_at
"""

RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week FROM log_events
  WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
firsts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS listeners, cohort_size,
       count(*) / cohort_size AS share
FROM weeks JOIN firsts USING (userId) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

PLAYED_TOGETHER_SQL = """
WITH heard AS (
  SELECT DISTINCT sessionId, song, artist FROM log_events
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
pairs AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank
  FROM pairs)
SELECT song, artist, rank, other_song, other_artist, sessions FROM ranked WHERE rank <= 10
"""
