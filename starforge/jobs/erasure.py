"""Erasing users from the stored lake tables, as privacy requests demand.

Only partitions that hold rows of the users are rewritten, from their own stored
rows, so everyone else's rows keep their values, generated ids included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions.conform import to_int_id
from starforge.jobs.lake import run_lake_star
from starforge.session import materialize, prepare, scratch_path
from starforge.sinks.files import replace_table

# The partition folder that Spark writes rows with a null partition value to.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def erase_users(users: DataFrame, output: str) -> None:
    """Remove all rows of ``users (user_id)`` from the users and songplays tables under ``output``.

    Rows without a user stay.  Erasing the same users again changes nothing.
    """
    spark = prepare(users.sparkSession)
    erased = materialize(users.select("user_id").where("user_id IS NOT NULL").distinct(), "erased-users")
    people = spark.read.parquet(f"{output}/users")
    if not people.join(erased, "user_id", "left_semi").isEmpty():
        replace_table(people.join(erased, "user_id", "left_anti").select(*people.columns), f"{output}/users")

    plays = spark.read.parquet(f"{output}/songplays")
    # One row per month that has plays of these users.
    months = plays.join(erased, "user_id", "left_semi").select("year", "month").distinct().collect()
    for year, month in months:
        kept = plays.where(F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
        folder = "/".join(f"{name}={_NULL_PARTITION if value is None else value}" for name, value in (("year", year), ("month", month)))
        # Written to the month's own folder, which also empties a month that has no other rows.
        replace_table(kept.join(erased, "user_id", "left_anti").select(*plays.columns).drop("year", "month"), f"{output}/songplays/{folder}")


def erase_cancelled_users(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake from the raw tables in ``root``, erase users who cancelled, and return songplays."""
    output = scratch_path(prepare(spark), "erasure")
    run_lake_star(spark, tables.table_path(root, "song_records"), tables.table_path(root, "log_events"), output)
    cancelled = tables.load(spark, root, "log_events").where(F.col("page") == "Cancellation Confirmation")
    erase_users(cancelled.select(to_int_id("userId").alias("user_id")), output)
    return spark.read.parquet(f"{output}/songplays")
