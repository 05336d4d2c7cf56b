"""Writers for lake tables, staged batches, clustered catalog tables and CSV extracts."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import materialize

# Upper bound of rows per output file, so that a large partition value (one busy
# month, say) is written as several files by several tasks instead of one.
MAX_RECORDS_PER_FILE = 5_000_000


def write_overwrite(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Replace a Parquet table, in a fixed column order when given."""
    (df.select(*columns) if columns else df).write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Write a table partitioned by ``by``.

    Rows are rebalanced on the partition columns: adaptive execution merges small
    values into one task and splits large ones, so the number of files follows the
    data and not the number of tasks.
    """
    (
        df.hint("rebalance", *by)
        .sortWithinPartitions(*by)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .parquet(path)
    )


def stage_batches(df: DataFrame, path: str, batch_col: str) -> None:
    """Append batches to a staging table partitioned by ``batch_col``.

    Dynamic partition overwrite replaces only the partitions present in ``df``:
    ingesting a batch again replaces it instead of duplicating it.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(batch_col)
        .parquet(path)
    )


def load_fact(df: DataFrame, path: str) -> None:
    """Append a query result to a fact table."""
    df.write.mode("append").parquet(path)


def load_dimension(df: DataFrame, path: str, truncate: bool = False) -> None:
    """Append to a dimension table, or empty it first when ``truncate``."""
    df.write.mode("overwrite" if truncate else "append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when none is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a table with a result that may have been computed from it.

    Spark refuses (and would lose data) when a plan overwrites the files it
    reads, so the result is first written to the shared checkpoint folder,
    which cuts its lineage to the old files.  A table not stored yet is written
    directly.
    """
    snapshot = materialize(df, "snapshot") if table_exists(df.sparkSession, path) else df
    writer = snapshot.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Marker of a null field in quoted CSV, so that null and '' stay apart.
CSV_NULL = "\\N"


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """CSV with a header and every field quoted; quotes inside fields are doubled,
    outer spaces are kept, and nulls are written as ``\\N``.

    Text that reads like the null marker gets one more backslash, which
    ``unescape_null_marker`` takes away after reading.
    """
    marked = {c: F.regexp_replace(c, r"^(\\+N)$", r"\\$1") for c in _text_columns(df)}
    (
        df.withColumns(marked)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def unescape_null_marker(df: DataFrame) -> DataFrame:
    """Restore text that ``write_csv_quoted`` told apart from the null marker."""
    return df.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for c in _text_columns(df)})


def namespace_for(location: str, prefix: str = "starforge") -> str:
    """A catalog database name tied to an output location."""
    return f"{prefix}_{hashlib.sha1(location.encode()).hexdigest()[:12]}"


def reset_namespace(spark: SparkSession, database: str, location: str) -> None:
    """Create the database that holds a job's catalog tables, if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def reset_tables(
    spark: SparkSession, database: str, location: str, specs: dict[str, T.StructType]
) -> None:
    """Drop and recreate a database's tables as empty managed Parquet tables.

    The tables live under the database's location, so dropping one removes its
    data too.
    """
    reset_namespace(spark, database, location)
    for name, schema in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", source="parquet", schema=schema)


def write_clustered(
    df: DataFrame,
    table: str,
    path: str,
    bucket_by: Sequence[str],
    sort_by: Sequence[str],
    buckets: int | None = None,
    spread: bool = True,
) -> None:
    """Save a catalog table bucketed on ``bucket_by`` and sorted on ``sort_by``.

    Joins and lookups on the bucket columns then need no shuffle, and sorted
    files let Parquet skip row groups for range lookups.  Rows that already lie in
    ``buckets`` partitions by ``bucket_by`` need no shuffle: turn ``spread`` off.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Shuffled by bucket first, so that one task writes a bucket as one sorted file.
    (
        (df.repartition(n, *bucket_by) if spread else df)
        .write.mode("overwrite")
        .bucketBy(n, *bucket_by)
        .sortBy(*sort_by)
        .option("path", path)
        .saveAsTable(table)
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Publish a table to a relational database in batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Run caller-supplied SQL over ``df`` registered as a temporary view ``name``.

    The view is dropped again; the returned DataFrame keeps the resolved plan.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    try:
        result = spark.sql(sql)  # analysed now, so the plan no longer needs the view
    finally:
        spark.catalog.dropTempView(name)
    return result
