"""The hashed-key star and the constraint report over it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.operators import quality as q
from starforge.plans import music, star
from starforge.plans.warehouse import Star
from starforge.session import materialize, prepare


def time_distinct_from_fact(fact: DataFrame) -> DataFrame:
    """One time row per distinct fact start time, weekday with Sunday = 0."""
    t = fact.where(F.col("start_time").isNotNull()).select("start_time").distinct()
    return t.select(
        "start_time",
        F.hour("start_time").alias("hour"),
        F.dayofmonth("start_time").alias("day"),
        F.weekofyear("start_time").alias("week"),
        F.month("start_time").alias("month"),
        F.year("start_time").alias("year"),
        (F.dayofweek("start_time") - 1).alias("weekday"),
    )


def hashed_star(events: DataFrame, songs: DataFrame) -> Star:
    """Fact of every play with an MD5 key; users from plays with a user; songs and
    artists with a non-null id; time from the fact's start times."""
    fact = star.fact_hashed(events, songs)
    return Star(
        songplays=fact,
        users=star.users_distinct(events, plays_only=True),
        songs=star.dim_songs(songs),
        artists=star.dim_artists(songs),
        time=time_distinct_from_fact(fact),
    )


def star_constraints(s: Star) -> DataFrame:
    """Key uniqueness of all five tables, a required start time, and the fact's references.

    Five checks read the fact, so pass a stored one.
    """
    checks = [q.check_key_unique(df, name, star_key) for name, df, star_key in [
        ("songplays", s.songplays, ["songplay_id"]),
        ("users", s.users, ["user_id"]),
        ("songs", s.songs, ["song_id"]),
        ("artists", s.artists, ["artist_id"]),
        ("time", s.time, ["start_time"]),
    ]]
    checks.append(q.check_not_null(s.songplays, "songplays", "start_time"))
    checks.append(q.check_reference(s.songplays, "songplays", "user_id", s.users, "user_id", "user_ref"))
    checks.append(q.check_reference(s.songplays, "songplays", "song_id", s.songs, "song_id", "song_ref"))
    checks.append(q.check_reference(s.songplays, "songplays", "artist_id", s.artists, "artist_id", "artist_ref"))
    return q.union_reports(checks)


def star_constraints_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact once, then run the nine checks over it and the dimensions."""
    prepare(spark)
    s = hashed_star(tables.load(spark, root, "log_events"), tables.load(spark, root, "song_records"))
    fact = materialize(s.songplays, "constraints-fact")
    return star_constraints(replace(s, songplays=fact, time=time_distinct_from_fact(fact)))


# Longest text, in bytes, that each text column of the star may hold.
TEXT_LIMITS = {
    "songplays": {"songplay_id": 32, "level": 256, "song_id": 256, "artist_id": 256, "location": 256, "user_agent": 256},
    "users": {"first_name": 256, "last_name": 256, "gender": 256, "level": 256},
    "songs": {"song_id": 256, "title": 256, "artist_id": 256},
    "artists": {"artist_id": 256, "name": 256, "location": 256},
}


def text_lengths(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """One row per text column: its longest text in UTF-8 bytes, and how many rows exceed the limit.

    All columns of a table are measured in one pass.
    """
    measured = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(limit).alias("max_length"),
            F.max(F.octet_length(column)).alias("longest"),
            F.count_if(F.octet_length(column) > limit).alias("observed"),
        )
        for column, limit in limits.items()
    ]
    return df.agg(F.array(*measured).alias("columns")).select(F.inline("columns")).withColumn("passed", F.col("observed") == 0)


def star_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Check every text column of the star against its limit, before a load fails or cuts text."""
    prepare(spark)
    built = hashed_star(tables.load(spark, root, "log_events"), tables.load(spark, root, "song_records"))
    return q.union_reports([text_lengths(getattr(built, name), name, limits) for name, limits in TEXT_LIMITS.items()])


def _text_lengths_sql() -> str:
    sources = {
        "songplays": music.HASHED_FACT_SQL,
        "users": music.DISTINCT_USERS_SQL,
        "songs": music.DISTINCT_SONGS_SQL,
        "artists": music.DISTINCT_ARTISTS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_length, "
        f"max(strlen({column})) AS longest, count(*) FILTER (WHERE strlen({column}) > {limit}) AS observed, "
        f"count(*) FILTER (WHERE strlen({column}) > {limit}) = 0 AS passed FROM ({sources[table]})"
        for table, limits in TEXT_LIMITS.items()
        for column, limit in limits.items()
    )


# Reference SQL (DuckDB): the text lengths of the hashed-key star.
TEXT_LENGTHS_SQL = _text_lengths_sql()


def _constraints_sql() -> str:
    unique = [
        ("songplays", "f", "songplay_id"),
        ("users", "users", "user_id"),
        ("songs", "songs", "song_id"),
        ("artists", "artists", "artist_id"),
        ("time", "time", "start_time"),
    ]
    checks = [
        f"SELECT '{t}' AS table_name, 'key_unique' AS check_name, "
        f"count(*) - count(DISTINCT {k}) + count(*) FILTER (WHERE {k} IS NULL) AS observed FROM {v}"
        for t, v, k in unique
    ]
    checks.append("SELECT 'songplays', 'start_time_not_null', count(*) FILTER (WHERE start_time IS NULL) FROM f")
    for check, col, dim in (("user_ref", "user_id", "users"), ("song_ref", "song_id", "songs"), ("artist_ref", "artist_id", "artists")):
        checks.append(
            f"SELECT 'songplays', '{check}', count(*) FROM f WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)"
        )
    return f"""
WITH f AS ({music.HASHED_FACT_SQL}),
users AS ({music.DISTINCT_USERS_SQL}),
songs AS ({music.DISTINCT_SONGS_SQL}),
artists AS ({music.DISTINCT_ARTISTS_SQL}),
time AS (SELECT DISTINCT start_time FROM f WHERE start_time IS NOT NULL)
SELECT table_name, check_name, observed, observed = 0 AS passed FROM (
{chr(10).join(("UNION ALL " if i else "") + c for i, c in enumerate(checks))})
"""


# Reference SQL (DuckDB): the nine constraint checks of the hashed-key star.
STAR_CONSTRAINTS_SQL = _constraints_sql()
