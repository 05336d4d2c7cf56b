"""The warehouse star (matched plays at second grain) and the reports over it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.plans import star
from starforge.session import prepare


@dataclass
class Star:
    """The five tables of a star."""

    songplays: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    time: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "songplays": self.songplays,
            "users": self.users,
            "songs": self.songs,
            "artists": self.artists,
            "time": self.time,
        }


def warehouse_star(events: DataFrame, songs: DataFrame, with_ids: bool = True) -> Star:
    """Fact of matched plays; dimensions of distinct rows with a non-null key
    (users and time from every event, not only plays).  Without ids the fact's
    ``songplay_id`` is null, for reports that do not read it."""
    return Star(
        songplays=star.fact_warehouse(events, songs, with_ids),
        users=star.users_distinct(events, plays_only=False),
        songs=star.dim_songs(songs),
        artists=star.dim_artists(songs),
        time=star.time_warehouse(events),
    )


def _star(spark: SparkSession, root: str) -> Star:
    prepare(spark)
    return warehouse_star(
        tables.load(spark, root, "log_events"), tables.load(spark, root, "song_records"), with_ids=False
    )


def play_details(s: Star) -> DataFrame:
    """Each fact row with its song, artist, user and calendar attributes (inner joins)."""
    f = s.songplays.select("start_time", "user_id", "session_id", "level", "song_id")
    songs = s.songs.select("song_id", "title", "year", "duration", F.col("artist_id").alias("_artist"))
    artists = s.artists.select(F.col("artist_id").alias("_artist"), "name", "location")
    users = s.users.select("user_id", "first_name", "last_name", F.col("level").alias("user_level"))
    time = s.time.select("start_time", "hour", "weekday")
    return (
        f.join(songs, "song_id")
        .join(artists, "_artist")
        .join(users, "user_id")
        .join(time, "start_time")
        .select(
            "start_time",
            "user_id",
            "session_id",
            "level",
            "title",
            "year",
            "duration",
            "name",
            "location",
            "first_name",
            "last_name",
            "user_level",
            "hour",
            "weekday",
        )
    )


def play_details_query(spark: SparkSession, root: str) -> DataFrame:
    return play_details(_star(spark, root))


def top_songs_by_location(s: Star, pattern: str = "%PA", k: int = 10) -> DataFrame:
    """The k songs played most where the play's location matches a LIKE pattern.

    Grouped by song title and artist name (not ids); an artist stored with two
    rows counts its plays twice.  Ties are broken by song, then artist, nulls last.
    Plays are counted per song before the joins, which then see one row per song.
    """
    plays = s.songplays.where(F.col("location").like(pattern)).groupBy("song_id").agg(F.count("start_time").alias("plays"))
    songs = s.songs.select("song_id", "title", F.col("artist_id").alias("_artist"))
    artists = s.artists.select(F.col("artist_id").alias("_artist"), "name")
    counted = (
        plays.join(songs, "song_id")
        .join(artists, "_artist")
        .groupBy(F.col("title").alias("song"), F.col("name").alias("artist"))
        .agg(F.sum("plays").alias("playcount"))
    )
    return counted.orderBy(F.desc("playcount"), F.asc_nulls_last("song"), F.asc_nulls_last("artist")).limit(k)


def top_songs_by_location_query(spark: SparkSession, root: str, pattern: str = "%PA", k: int = 10) -> DataFrame:
    return top_songs_by_location(_star(spark, root), pattern, k)


def top_users_by_level(s: Star, level: str = "free", k: int = 10) -> DataFrame:
    """The k (user name, gender, level, month) groups with most plays, users at ``level``.

    The users row's level is used, not the play's; the month groups but is not
    returned, and namesakes share a group.  Plays are counted per user and month
    before the users join, which then sees no single plays.
    """
    users = s.users.where(F.col("level") == level).select("user_id", "first_name", "last_name", "gender", "level")
    monthly = (
        s.songplays.select("user_id", "start_time", "song_id")
        .join(s.time.select("start_time", "month"), "start_time")
        .groupBy("user_id", "month")
        .agg(F.count("song_id").alias("plays"))
    )
    counted = (
        monthly.join(users, "user_id")
        .groupBy("first_name", "last_name", "gender", "level", "month")
        .agg(F.sum("plays").alias("playcount"))
    )
    top = counted.orderBy(
        F.desc("playcount"),
        *[F.asc_nulls_last(c) for c in ("first_name", "last_name", "gender", "month")],
    ).limit(k)
    return top.select("first_name", "last_name", "gender", "level", "playcount")


def top_users_by_level_query(spark: SparkSession, root: str, level: str = "free", k: int = 10) -> DataFrame:
    return top_users_by_level(_star(spark, root), level, k)


# Reference SQL (DuckDB dialect): the warehouse star built over the raw tables,
# then the reports over it.
WAREHOUSE_STAR_SQL = """
p AS (SELECT * FROM log_events WHERE page = 'NextSong'),
songplays AS (
  SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
         TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
         TRY_CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
  FROM p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
          FROM song_records WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   artist_latitude AS latitude, artist_longitude AS longitude
            FROM song_records WHERE artist_id IS NOT NULL),
users AS (SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
                 lastName AS last_name, gender, level
          FROM log_events WHERE TRY_CAST(NULLIF(userId, '') AS INTEGER) IS NOT NULL),
time AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM log_events WHERE ts IS NOT NULL)
"""

TOP_SONGS_IN_LOCATION_SQL = (
    "WITH "
    + WAREHOUSE_STAR_SQL
    + """
SELECT songs.title AS song, artists.name AS artist, count(songplays.start_time) AS playcount
FROM songplays JOIN songs ON songplays.song_id = songs.song_id JOIN artists ON songs.artist_id = artists.artist_id
WHERE songplays.location LIKE '%PA'
GROUP BY 1, 2 ORDER BY playcount DESC, song, artist LIMIT 10
"""
)

TOP_USERS_OF_LEVEL_SQL = (
    "WITH "
    + WAREHOUSE_STAR_SQL
    + """
SELECT first_name, last_name, gender, level, playcount FROM (
  SELECT users.first_name, users.last_name, users.gender, users.level, month(time.start_time) AS month,
         count(songplays.song_id) AS playcount
  FROM songplays JOIN users ON songplays.user_id = users.user_id JOIN time ON songplays.start_time = time.start_time
  WHERE users.level = 'free'
  GROUP BY ALL ORDER BY playcount DESC, first_name, last_name, gender, month LIMIT 10)
"""
)

PLAY_DETAILS_SQL = (
    "WITH "
    + WAREHOUSE_STAR_SQL
    + """
SELECT f.start_time, f.user_id, f.session_id, f.level, s.title, s.year, s.duration, a.name, a.location,
       u.first_name, u.last_name, u.level AS user_level, CAST(hour(f.start_time) AS INTEGER) AS hour,
       CAST(dayofweek(f.start_time) AS INTEGER) AS weekday
FROM songplays f JOIN songs s ON f.song_id = s.song_id JOIN artists a ON s.artist_id = a.artist_id
JOIN users u ON f.user_id = u.user_id JOIN time t ON f.start_time = t.start_time
"""
)
