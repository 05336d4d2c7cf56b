"""Builders of the music star: fact ``songplays`` and dimensions ``users``,
``songs``, ``artists`` and ``time``, in four profiles.

* ``keyed`` – one fact row per play, sequence keys, one row per dimension key
  (insert-or-ignore, with users upserted so that level follows the latest play).
* ``warehouse`` – matched plays only, deduplicated at second grain; dimensions
  add distinct rows of new keys.
* ``lake`` – every play, deduplicated on the joined row, partitioned Parquet.
* ``hashed`` – every play with a content-derived MD5 key; songs matched on
  whole-second duration.

All builders are pure ``DataFrame -> DataFrame`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import time as tf
from starforge.functions.keys import hash_key, sequence_key, unique_key
from starforge.operators.merge import ascending_nulls_last, first_per_key
from starforge.plans.events import EVENT_ORDER, event_order, plays, user_id

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
FACT_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]


# ---------------------------------------------------------------- songs, artists


def song_columns() -> list:
    """Song columns of a song record: id, title, artist id, year as int, duration."""
    return ["song_id", "title", "artist_id", F.col("year").try_cast("int").alias("year"), "duration"]


def song_rows(songs: DataFrame) -> DataFrame:
    """Song rows (song_id, title, artist_id, year int, duration) of song records."""
    return songs.select(*song_columns())


def artist_rows(songs: DataFrame) -> DataFrame:
    """Artist rows (artist_id, name, location, latitude, longitude) of song records."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct song rows with a non-null id; a corrected delivery keeps its own row."""
    return song_rows(songs).where(F.col("song_id").isNotNull()).distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist rows with a non-null id; two locations give two rows."""
    return artist_rows(songs).where(F.col("artist_id").isNotNull()).distinct()


def dim_songs_first(songs: DataFrame) -> DataFrame:
    """One row per song id: its first record, ordered by id then the remaining columns."""
    order = ascending_nulls_last(*songs.columns)
    src = songs.select(*song_columns(), order.alias("_o"))
    return first_per_key(
        src.where(F.col("song_id").isNotNull()), ["song_id"], SONG_COLUMNS[1:], F.col("_o")
    ).select(*SONG_COLUMNS)


def dim_artists_first(songs: DataFrame) -> DataFrame:
    """One row per artist id: the first of its rows, ordered by id then the remaining columns."""
    rows = artist_rows(songs).where(F.col("artist_id").isNotNull())
    order = ascending_nulls_last(*ARTIST_COLUMNS)
    return first_per_key(rows.withColumn("_o", order), ["artist_id"], ARTIST_COLUMNS[1:], F.col("_o")).select(
        *ARTIST_COLUMNS
    )


# ------------------------------------------------------------------------ users


def user_play_rows(events: DataFrame) -> DataFrame:
    """Plays by a known user, with the user's columns renamed and the event order kept."""
    return (
        plays(events)
        .where(F.col("userId") != "")
        .select(
            user_id(),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
            F.col("ts").alias("_ts"),
            event_order(events).alias("_o"),
        )
        .where(F.col("user_id").isNotNull())
    )


def users_current(events: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play, level from the last."""
    rows = user_play_rows(events)
    return (
        rows.groupBy("user_id")
        .agg(
            F.min_by(F.struct("first_name", "last_name", "gender"), F.col("_o")).alias("_f"),
            F.max_by(F.col("level"), F.col("_o")).alias("level"),
        )
        .select("user_id", "_f.*", "level")
    )


def users_distinct(events: DataFrame, plays_only: bool = True) -> DataFrame:
    """Distinct user rows; a level change gives a user two rows."""
    src = plays(events) if plays_only else events
    return (
        src.where(F.col("userId") != "")
        .select(
            user_id(),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


# ------------------------------------------------------------------------- time


def time_keyed(events: DataFrame) -> DataFrame:
    """Time keyed by rounded epoch seconds; parts from the first play's exact time."""
    p = plays(events).where(F.col("ts").isNotNull())
    exact = tf.millis_to_timestamp("ts")
    parts = tf.calendar_parts(exact)
    rows = p.select(
        tf.millis_to_epoch_seconds("ts").alias("start_time"),
        *[v.alias(k) for k, v in parts.items()],
        tf.weekday_monday0(exact).cast("string").alias("weekday"),
        event_order(events).alias("_o"),
    )
    return first_per_key(rows, ["start_time"], ["hour", "day", "week", "month", "year", "weekday"], F.col("_o"))


def _second_grain_parts(start_time: str = "start_time") -> list:
    parts = tf.calendar_parts(start_time)
    return [v.alias(k) for k, v in parts.items()]


def time_warehouse(events: DataFrame) -> DataFrame:
    """Time at second grain from every event with a time (plays or not)."""
    seconds = events.where(F.col("ts").isNotNull()).select(tf.millis_to_second("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *_second_grain_parts(), tf.weekday_sunday0("start_time").alias("weekday"))


def time_lake(events: DataFrame) -> DataFrame:
    """Time keyed by the millisecond time text, with a short weekday name."""
    p = plays(events).where(F.col("ts").isNotNull()).select("ts").distinct()
    exact = tf.millis_to_timestamp("ts")
    parts = tf.calendar_parts(exact)
    return p.select(
        tf.millis_to_text("ts").alias("start_time"),
        *[v.alias(k) for k, v in parts.items()],
        tf.weekday_name(exact).alias("weekday"),
    ).distinct()


def time_from_fact(fact: DataFrame) -> DataFrame:
    """Calendar parts for every fact row with a start time, repeats kept."""
    return fact.where(F.col("start_time").isNotNull()).select(
        "start_time",
        F.hour("start_time").alias("hour"),
        F.dayofmonth("start_time").alias("day"),
        F.weekofyear("start_time").alias("week"),
        F.month("start_time").cast("string").alias("month"),
        F.year("start_time").alias("year"),
        tf.weekday_sunday0("start_time").cast("string").alias("weekday"),
    )


# ------------------------------------------------------------------------ facts


def _fact_tail(p: DataFrame) -> list:
    return [
        user_id(),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").try_cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ]


def song_lookup_first(songs: DataFrame) -> DataFrame:
    """Per (title, artist name, duration), the lowest song id and that record's artist."""
    return (
        songs.groupBy("title", "artist_name", "duration")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select("title", "artist_name", "duration", "_m.song_id", "_m.artist_id")
    )


def fact_keyed(events: DataFrame, songs: DataFrame, start: int = 0) -> DataFrame:
    """One fact row per play, numbered in event order from ``start + 1``.

    Each play looks up one song by exact title, artist and duration (the lowest
    song id among the matches), so the row count never changes.
    """
    order = [F.asc_nulls_last(c) for c in EVENT_ORDER]
    # Numbered before the join, so that only the fields below are shuffled for it.
    fields = ["ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length"]
    p = sequence_key(plays(events), "songplay_id", order=order, start=start, keep=fields)
    lookup = song_lookup_first(songs)
    joined = p.join(
        lookup,
        (p["song"] == lookup["title"]) & (p["artist"] == lookup["artist_name"]) & (p["length"] == lookup["duration"]),
        "left",
    )
    return joined.select("songplay_id", tf.millis_to_epoch_seconds("ts").alias("start_time"), *_fact_tail(joined))


def fact_warehouse(events: DataFrame, songs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Matched plays only (inner join on title and artist), distinct at second grain,
    numbered 0 … n-1.

    Reports that never read ``songplay_id`` pass ``with_ids=False``: numbering
    needs a second pass over the rows, and its nondeterministic position column
    would stop filters from reaching the scan.
    """
    p = plays(events)
    s = songs.select("song_id", "artist_id", "title", "artist_name")
    joined = p.join(s, (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]), "inner")
    rows = joined.select(tf.millis_to_second("ts").alias("start_time"), *_fact_tail(joined)).distinct()
    if not with_ids:
        return rows.select(F.lit(None).cast("long").alias("songplay_id"), *rows.columns)
    keyed = sequence_key(rows, "songplay_id", start=-1)
    return keyed.select(*FACT_COLUMNS)


def fact_lake(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play, left-joined to distinct songs on exact title, artist and duration;
    identical joined rows once; partition columns year and month."""
    p = plays(events)
    s = songs.select("song_id", "title", "artist_id", "artist_name", "duration").distinct()
    joined = p.join(
        s,
        (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]) & (p["length"] == s["duration"]),
        "left",
    ).distinct()
    exact = tf.millis_to_timestamp("ts")
    rows = joined.select(
        tf.millis_to_text("ts").alias("start_time"),
        *_fact_tail(joined),
        F.year(exact).alias("year"),
        F.month(exact).alias("month"),
    )
    return rows.select(unique_key("songplay_id"), *rows.columns)


def rounded_duration_match(p: DataFrame, s: DataFrame):
    """Join condition: title and artist equal, durations equal after rounding half up."""
    return (
        (p["song"] == s["title"])
        & (p["artist"] == s["artist_name"])
        & (F.round(p["length"], 0) == F.round(s["duration"], 0))
    )


def fact_hashed(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play with a time, left-joined to every song record on title, artist
    and whole-second duration, keyed by MD5 of session and second."""
    p = plays(events).where(F.col("ts").isNotNull()).withColumn("_start", tf.millis_to_second("ts"))
    s = songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    joined = p.join(s, rounded_duration_match(p, s), "left")
    return joined.select(
        hash_key("sessionId", "_start").alias("songplay_id"),
        F.col("_start").alias("start_time"),
        *_fact_tail(joined),
    )
