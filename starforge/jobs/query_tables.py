"""Query-first tables: consolidate event files into the 11-column play extract,
publish it as a quoted CSV file set, and load three tables each laid out for one
lookup (bucketed on the lookup's first key column, sorted on the rest).

The extract read back from CSV must match the extract (rows and checksum), or
the job stops.  When rows share a key the last in event order wins, as repeated
inserts into a keyed store would; each table is replaced, so a rerun leaves
them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import tables
from starforge.functions.keys import unique_key
from starforge.jobs.common import read_events
from starforge.plans.events import EVENT_ORDER, extract_rows
from starforge.schemas import EVENT_CSV
from starforge.session import checkpoint_root, materialize, prepare, scratch_path
from starforge.sinks.files import (
    CSV_NULL,
    namespace_for,
    reset_namespace,
    unescape_null_marker,
    write_clustered,
    write_csv_quoted,
    write_overwrite,
)

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("item_in_session", T.IntegerType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
    ]
)

# Table -> (its key; the leading key columns it is bucketed on).
LOOKUP_TABLES = {
    "session_items": (["session_id", "item_in_session"], ["session_id"]),
    # By user only, as Spark prunes buckets by a single column; the files are sorted by session.
    "user_session_items": (["user_id", "session_id", "item_in_session"], ["user_id"]),
}
BUILDERS = {
}


def store_lookup(ordered: DataFrame, name: str, table: str, path: str) -> int:
    """Build one lookup table from the extract and store it clustered on its key; return how many keys it holds.

    Rows are shuffled once, by bucket, which also brings the rows of a key together.
    A table has one row a key, so its rows are counted while they are written.
    """
    key, bucket = LOOKUP_TABLES[name]
    rest = [c for c in key if c not in bucket] or key
    buckets = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = Observation()
    built = BUILDERS[name](ordered.repartition(buckets, *bucket)).observe(keys, F.count(F.lit(1)).alias("count"))
    write_clustered(built, table, path, bucket, rest, buckets, spread=False)
    return keys.get["count"]


# Reference SQL (DuckDB): the number of distinct keys each lookup table holds.
LOOKUP_KEY_COUNTS_SQL = """
WITH e AS (SELECT TRY_CAST(sessionId AS INTEGER) AS s, TRY_CAST(itemInSession AS INTEGER) AS i,
                  TRY_CAST(NULLIF(userId, '') AS INTEGER) AS u, song
           FROM log_events WHERE artist IS NOT NULL AND artist <> '')
SELECT 'session_items' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT s, i FROM e)
UNION ALL SELECT 'user_session_items', count(*) FROM (SELECT DISTINCT u, s, i FROM e WHERE u IS NOT NULL)
UNION ALL SELECT 'song_listeners', count(*) FROM (SELECT DISTINCT song, u FROM e WHERE u IS NOT NULL)
"""


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def lookup_table(output: str, name: str) -> str:
    """The catalog name of a lookup table that ``run_query_tables`` stored under ``output``."""
    return f"{namespace_for(output)}.{name}"
