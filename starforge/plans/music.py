"""Named reports and derived tables over the listening log and song catalogue.

Every function takes a session and the folder holding the raw tables and returns
a DataFrame; the DataFrame-level builders they compose live in ``star``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions import time as tf
from starforge.functions.conform import conform, to_int_id
from starforge.plans import star
from starforge.plans.events import EVENT_ORDER_DESC_SQL, EVENT_ORDER_SQL, event_order, plays
from starforge.schemas import STAGING_EVENTS, STAGING_SONGS
from starforge.session import prepare


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(prepare(spark), root, "log_events")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(prepare(spark), root, "song_records")


# --------------------------------------------------------------- dimensions


def songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct song rows of the catalogue."""
    return star.dim_songs(_songs(spark, root))


def artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist rows of the catalogue."""
    return star.dim_artists(_songs(spark, root))


def users_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: names from the first play, level from the latest."""
    return star.users_current(_events(spark, root))


def users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user rows of plays; a level change gives two rows."""
    return star.users_distinct(_events(spark, root), plays_only=True)


def time_dimension_keyed(spark: SparkSession, root: str) -> DataFrame:
    return star.time_keyed(_events(spark, root))


def time_dimension_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return star.time_warehouse(_events(spark, root))


def time_dimension_lake(spark: SparkSession, root: str) -> DataFrame:
    return star.time_lake(_events(spark, root))


def time_dimension_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every hashed-key fact row."""
    return star.time_from_fact(star.fact_hashed(_events(spark, root), _songs(spark, root)))


# ---------------------------------------------------------------- event times


def event_time_forms(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event time in the forms the star profiles store."""
    ts = _events(spark, root).where(F.col("ts").isNotNull()).select("ts").distinct()
    return ts.select(
        "ts",
        tf.millis_to_timestamp("ts").alias("ts_exact"),
        tf.millis_to_second("ts").alias("ts_second"),
        tf.millis_to_epoch_seconds("ts").alias("epoch_second_rounded"),
        tf.millis_to_text("ts").alias("ts_text"),
    )


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and three weekday conventions for every second with an event."""
    seconds = (
        _events(spark, root)
        .where(F.col("ts").isNotNull())
        .select(tf.millis_to_second("ts").alias("start_time"))
        .distinct()
    )
    parts = tf.calendar_parts("start_time")
    return seconds.select(
        "start_time",
        *[v.alias(k) for k, v in parts.items()],
        tf.weekday_monday0("start_time").alias("weekday_mon0"),
        tf.weekday_sunday0("start_time").alias("weekday_sun0"),
        tf.weekday_name("start_time").alias("weekday_name"),
    )


# ------------------------------------------------------------------ raw rows


def log_events_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Log rows with exact repeats removed."""
    return _events(spark, root).distinct()


# Validation rules of a raw log event, tested in this order; a row takes the first
# rule it breaks.
def _event_reason() -> F.Column:
    user = F.col("userId")
    return (
        F.when(F.col("ts").isNull(), "no_time")
        .when(user.isNull() | ((user != "") & ~user.rlike(r"^[0-9]+\z")), "bad_user")
        .when((F.col("auth") == "Logged In") & (user == ""), "user_missing")
        .when(
            (F.col("page") == "NextSong")
            & (F.col("artist").isNull() | F.col("song").isNull() | F.col("length").isNull()),
            "play_incomplete",
        )
    )


def validate_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (passing rows, breaking rows with a reason)."""
    tagged = events.withColumn("reason", _event_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def log_events_validation(spark: SparkSession, root: str) -> DataFrame:
    """Log rows breaking a record rule, each with the first rule it breaks."""
    _, bad = validate_events(_events(spark, root))
    return bad.select("sessionId", "itemInSession", "ts", "userId", "page", "reason")


def stage_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Log events conformed to the staging table's declared types."""
    return conform(_events(spark, root), STAGING_EVENTS)


def stage_song_records(spark: SparkSession, root: str) -> DataFrame:
    """Song records conformed to the staging table's declared types."""
    return conform(_songs(spark, root), STAGING_SONGS)


def song_record_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song ids delivered more than once with different contents.

    Distinct versions are counted first (with their delivery counts), then one
    aggregate per song id tells which columns vary: a column varies when its
    least and greatest value differ or when it is null in some versions only.
    """
    songs = _songs(spark, root)
    cols = songs.columns
    versions = songs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("deliveries")]
    flags = []
    for c in cols:
        if c == "song_id":
            continue
        varies = (~F.min(c).eqNullSafe(F.max(c))) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        flags.append(F.when(varies, F.lit(c)))
    aggs.append(F.array_compact(F.array(*flags)).alias("differing"))
    return versions.groupBy("song_id").agg(*aggs).where(F.col("versions") >= 2)


# ---------------------------------------------------------------- matching


def play_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """How many plays find a catalogue song under each matching rule.

    Plays are counted per song, artist and length first.  Each rule is then a lookup
    of those on a de-duplicated key set, so none fans out; the inner-join row count
    comes from per-key record counts.
    """
    p = plays(_events(spark, root)).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_plays"))
    songs = _songs(spark, root)
    by_title = songs.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(
        F.count(F.lit(1)).alias("_records")
    )
    rounded = songs.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.round("duration", 0).alias("_r"),
        F.lit(True).alias("_rounded"),
    ).distinct()
    exact = songs.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        F.lit(True).alias("_exact"),
    ).distinct()
    j = (
        p.withColumn("_r", F.round("length", 0))
        .join(by_title, ["song", "artist"], "left")
        .join(rounded, ["song", "artist", "_r"], "left")
        .join(exact, ["song", "artist", "length"], "left")
    )

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    def matched(found: str) -> Column:
        return F.when(F.col(found).isNotNull(), F.col("_plays"))

    return j.agg(
        total(F.col("_plays"), "plays"),
        total(matched("_records"), "matched_title_artist"),
        total(matched("_rounded"), "matched_rounded"),
        total(matched("_exact"), "matched_exact"),
        total(F.col("_plays") * F.col("_records"), "joined_title_artist"),
    )


def unmatched_songs(spark: SparkSession, root: str) -> DataFrame:
    """Played (song, artist) pairs missing from the catalogue, with plays and listeners."""
    p = plays(_events(spark, root)).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    known = _songs(spark, root).select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    missing = p.join(known, ["song", "artist"], "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


# -------------------------------------------------------------- activity


def plays_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners by UTC weekday, hour and the play's level."""
    p = plays(_events(spark, root)).where(F.col("ts").isNotNull())
    t = tf.millis_to_timestamp("ts")
    return (
        p.select(
            tf.weekday_name(t).alias("weekday"), F.hour(t).alias("hour"), "level", "userId"
        )
        .groupBy("weekday", "hour", "level")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
        )
    )


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: user, first and last event, events, plays, distinct songs, seconds listened."""
    ev = _events(spark, root).where(F.col("ts").isNotNull())
    is_play = F.col("page") == "NextSong"
    pair = F.when(
        is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist")
    )
    return ev.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(to_int_id("userId")).alias("user_id"),
        tf.millis_to_timestamp(F.min("ts")).alias("first_event"),
        tf.millis_to_timestamp(F.max("ts")).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(pair).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )


def level_changes(events: DataFrame) -> DataFrame:
    """Every play whose level differs from the same user's previous play.

    The previous play is found with a window, but over (user, hour) chunks rather
    than whole users, so one very active user never lands in a single task.  The
    first play of a chunk takes the last level of the user's previous chunk from a
    per-chunk summary, which holds at most one row per user and hour.
    """
    rows = (
        plays(events)
        .where(F.col("ts").isNotNull() & (F.col("userId") != ""))
        .select(
            F.col("userId").alias("_user"),
            "ts",
            "level",
            F.floor(F.col("ts") / 3_600_000).alias("_chunk"),
            event_order(events).alias("_o"),
        )
    )
    in_chunk = Window.partitionBy("_user", "_chunk").orderBy("_o")
    rows = rows.withColumn("_prev", F.lag("level").over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    chunks = rows.groupBy("_user", "_chunk").agg(F.max_by("level", "_o").alias("_last"))
    per_user = Window.partitionBy("_user").orderBy("_chunk")
    chunks = chunks.select("_user", "_chunk", F.lag("_last").over(per_user).alias("_before"))
    joined = rows.join(chunks, ["_user", "_chunk"], "left")
    prev = F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev"))
    return joined.where(prev.isNotNull() & (prev != F.col("level"))).select(
        to_int_id("_user").alias("user_id"),
        tf.millis_to_timestamp("ts").alias("changed_at"),
        prev.alias("from_level"),
        F.col("level").alias("to_level"),
    )


def level_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """Every upgrade or downgrade of a user's level between consecutive plays."""
    return level_changes(_events(spark, root))


def user_level_history(events: DataFrame) -> DataFrame:
    """The users row of every user as of the end of each day, days applied in order.

    Per user and day only the day's last level is kept (an aggregate), then each
    user's days from the first play to the last day of the log are generated and
    filled forward; a user's window holds one row per day, not one per play.
    """
    rows = star.user_play_rows(events).withColumn("_day", F.to_date(tf.millis_to_timestamp("_ts")))
    names = rows.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), F.col("_o")).alias("_f"),
        F.min("_day").alias("_first_day"),
    )
    daily = rows.groupBy("user_id", "_day").agg(F.max_by("level", "_o").alias("_level"))
    last_day = daily.agg(F.max("_day")).scalar()
    grid = names.select("user_id", "_f", F.explode(F.sequence("_first_day", last_day)).alias("as_of"))
    filled = grid.join(
        daily.withColumnRenamed("_day", "as_of"), ["user_id", "as_of"], "left"
    ).withColumn(
        "level",
        F.last("_level", ignorenulls=True).over(
            Window.partitionBy("user_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return filled.select("as_of", "user_id", "_f.first_name", "_f.last_name", "_f.gender", "level")


def user_level_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Users table as of the end of every day of the log."""
    return user_level_history(_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and the play's level: plays, distinct listeners and sessions with a play."""
    p = plays(_events(spark, root)).where(F.col("ts").isNotNull())
    return p.groupBy(F.to_date(tf.millis_to_timestamp("ts")).alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def artist_play_share(spark: SparkSession, root: str) -> DataFrame:
    """Per played artist: plays, distinct listeners and the share of all plays with an artist.

    The total is a scalar subquery over the same plays, so no row leaves its
    aggregate to compute it.
    """
    p = plays(_events(spark, root)).where(F.col("artist").isNotNull())
    total = p.agg(F.count(F.lit(1))).scalar()
    return p.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    ).withColumn("play_share", F.col("plays") / total)


# --------------------------------------------------------------- estimates


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per (song, artist), with a standard error under 1%.

    The sketches start out as short lists of hashes, so the many songs with few
    listeners take little memory.
    """
    p = plays(_events(spark, root)).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    listeners = F.hll_sketch_agg(F.when(F.col("userId") != "", F.col("userId")), 14)
    return p.groupBy("song", "artist").agg(F.hll_sketch_estimate(listeners).cast("double").alias("listeners_estimate"))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per session."""
    per_session = _events(spark, root).groupBy("sessionId").agg(
        F.count_if(F.col("page") == "NextSong").alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return per_session.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what several of the reports above
# return, over the raw tables registered as views under their own names.

USER_ID_SQL = "TRY_CAST(NULLIF(userId, '') AS INTEGER)"

DISTINCT_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL
"""

DISTINCT_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

DISTINCT_USERS_SQL = f"""
SELECT DISTINCT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE page = 'NextSong' AND userId <> ''
"""

CURRENT_USERS_SQL = f"""
WITH p AS (
  SELECT *, {USER_ID_SQL} AS user_id FROM log_events WHERE page = 'NextSong' AND userId <> ''
), f AS (
  SELECT user_id, firstName, lastName, gender,
         row_number() OVER (PARTITION BY user_id ORDER BY {EVENT_ORDER_SQL}) AS rn FROM p
), l AS (
  SELECT user_id, level,
         row_number() OVER (PARTITION BY user_id ORDER BY {EVENT_ORDER_DESC_SQL}) AS rn FROM p
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l USING (user_id) WHERE f.rn = 1 AND l.rn = 1 AND f.user_id IS NOT NULL
"""

SECOND_GRAIN_TIME_SQL = """
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM log_events WHERE ts IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM s
"""

CALENDAR_PARTS_SQL = """
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM log_events WHERE ts IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday_mon0,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday_sun0, strftime(start_time, '%a') AS weekday_name
FROM s
"""

TIME_FORMS_SQL = """
SELECT ts, make_timestamp(ts * 1000) AS ts_exact, make_timestamp((ts // 1000) * 1000000) AS ts_second,
       (ts + 500) // 1000 AS epoch_second_rounded,
       CASE WHEN ts % 1000 <> 0 THEN strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%f')
            ELSE strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') END AS ts_text
FROM (SELECT DISTINCT ts FROM log_events WHERE ts IS NOT NULL)
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM log_events"

EVENT_RULE_BREAKS_SQL = """
SELECT sessionId, itemInSession, ts, userId, page, reason FROM (
  SELECT *, CASE
    WHEN ts IS NULL THEN 'no_time'
    WHEN userId IS NULL OR (userId <> '' AND NOT regexp_full_match(userId, '[0-9]+')) THEN 'bad_user'
    WHEN auth = 'Logged In' AND userId = '' THEN 'user_missing'
    WHEN page = 'NextSong' AND (artist IS NULL OR song IS NULL OR length IS NULL) THEN 'play_incomplete'
  END AS reason FROM log_events)
WHERE reason IS NOT NULL
"""

STAGED_EVENTS_SQL = f"""
SELECT artist, auth, firstName, gender, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length,
       level, location, method, page, registration, TRY_CAST(sessionId AS INTEGER) AS sessionId, song,
       TRY_CAST(status AS INTEGER) AS status, ts, userAgent, {USER_ID_SQL} AS userId
FROM log_events
"""

STAGED_SONGS_SQL = """
SELECT TRY_CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, TRY_CAST(year AS INTEGER) AS year
FROM song_records
"""

MATCH_RATES_SQL = """
WITH p AS (SELECT song, artist, length FROM log_events WHERE page = 'NextSong')
SELECT count(*) AS plays,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist))
    AS matched_title_artist,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist
                                 AND round(s.duration) = round(p.length))) AS matched_rounded,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist
                                 AND s.duration = p.length)) AS matched_exact,
  (SELECT count(*) FROM p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist) AS joined_title_artist
FROM p
"""

UNMATCHED_SONGS_SQL = """
SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM log_events p
WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY song, artist
"""

WEEKDAY_HOUR_PLAYS_SQL = """
SELECT strftime(make_timestamp(ts * 1000), '%a') AS weekday, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       level, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, max({USER_ID_SQL}) AS user_id,
       make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN song || chr(0) || artist END) AS distinct_songs,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds
FROM log_events WHERE ts IS NOT NULL GROUP BY sessionId
"""

LEVEL_CHANGES_SQL = f"""
WITH p AS (
  SELECT {USER_ID_SQL} AS user_id, ts, level,
         lag(level) OVER (PARTITION BY {USER_ID_SQL} ORDER BY {EVENT_ORDER_SQL}) AS prev
  FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '')
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM p WHERE prev IS NOT NULL AND prev <> level
"""

SONG_CONFLICTS_SQL = """
WITH d AS (
  SELECT song_id, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, title,
         duration, year, count(*) AS n
  FROM song_records GROUP BY ALL)
SELECT song_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS deliveries,
  list_filter([
""" + ",\n".join(
    f"    CASE WHEN (min({c}) IS DISTINCT FROM max({c})) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
    for c in [
        "num_songs",
        "artist_id",
        "artist_latitude",
        "artist_longitude",
        "artist_location",
        "artist_name",
        "title",
        "duration",
        "year",
    ]
) + """
  ], lambda x: x IS NOT NULL) AS differing
FROM d GROUP BY song_id HAVING count(*) >= 2
"""

KEYED_TIME_SQL = f"""
WITH p AS (
  SELECT (ts + 500) // 1000 AS start_time, make_timestamp(ts * 1000) AS t,
         row_number() OVER (PARTITION BY (ts + 500) // 1000 ORDER BY {EVENT_ORDER_SQL}) AS rn
  FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(isodow(t) - 1 AS VARCHAR) AS weekday
FROM p WHERE rn = 1
"""

LAKE_TIME_SQL = """
WITH p AS (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT DISTINCT CASE WHEN ts % 1000 <> 0 THEN strftime(t, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(t, '%Y-%m-%d %H:%M:%S') END
         AS start_time,
       CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, strftime(t, '%a') AS weekday
FROM p
"""

# The hashed-key fact: every play with a time, left-joined to every song record
# on title, artist and whole-second duration.
HASHED_FACT_SQL = f"""
WITH p AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS st FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id, p.st AS start_time,
       {USER_ID_SQL} AS user_id, p.level, s.song_id, s.artist_id, TRY_CAST(p.sessionId AS INTEGER) AS session_id,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_records s
  ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration) = round(p.length)
"""

FACT_TIME_SQL = f"""
WITH f AS ({HASHED_FACT_SQL})
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f WHERE start_time IS NOT NULL
"""

# The keyed fact: plays numbered in event order, each with the lowest matching song id.
KEYED_FACT_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY {EVENT_ORDER_SQL}) AS songplay_id FROM log_events WHERE page = 'NextSong'),
low AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_records GROUP BY ALL),
l AS (SELECT low.title, low.artist_name, low.duration, low.song_id, min(r.artist_id) AS artist_id
      FROM low JOIN song_records r ON r.title = low.title AND r.artist_name = low.artist_name
        AND r.duration = low.duration AND r.song_id = low.song_id
      GROUP BY ALL)
SELECT p.songplay_id, (p.ts + 500) // 1000 AS start_time, {USER_ID_SQL} AS user_id, p.level, l.song_id, l.artist_id,
       TRY_CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN l ON l.title = p.song AND l.artist_name = p.artist AND l.duration = p.length
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners, count(DISTINCT sessionId) AS sessions
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY ALL
"""

ARTIST_PLAY_SHARE_SQL = """
SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) / (SELECT count(*) FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL) AS play_share
FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist
"""

LEVEL_HISTORY_SQL = f"""
WITH p AS (
  SELECT *, {USER_ID_SQL} AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day
  FROM log_events WHERE page = 'NextSong' AND userId <> ''),
k AS (SELECT * FROM p WHERE user_id IS NOT NULL),
names AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, min_day FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {EVENT_ORDER_SQL}) AS rn,
           min(day) OVER (PARTITION BY user_id) AS min_day FROM k)
  WHERE rn = 1),
daily AS (
  SELECT user_id, day, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY {EVENT_ORDER_DESC_SQL}) AS rn
    FROM k WHERE day IS NOT NULL)
  WHERE rn = 1),
days AS (
  SELECT user_id, first_name, last_name, gender,
         CAST(unnest(generate_series(min_day, (SELECT max(day) FROM k), INTERVAL 1 DAY)) AS DATE) AS as_of
  FROM names WHERE min_day IS NOT NULL)
SELECT d.as_of, d.user_id, d.first_name, d.last_name, d.gender,
       (SELECT x.level FROM daily x WHERE x.user_id = d.user_id AND x.day <= d.as_of ORDER BY x.day DESC LIMIT 1)
         AS level
FROM days d
"""
