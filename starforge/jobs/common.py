"""Small helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.schemas import LOG_EVENT, SONG_RECORD
from starforge.sinks.files import read_or_empty, stage_batches, table_exists


def read_songs(spark: SparkSession, path: str) -> DataFrame:
    """Song records under their declared schema."""
    return spark.read.schema(SONG_RECORD).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Log events under their declared schema."""
    return spark.read.schema(LOG_EVENT).parquet(path)


def stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table at ``path`` with the columns of ``like``, or an empty one."""
    return read_or_empty(spark, path, T.StructType([like.schema[c] for c in like.columns]))


# A batch with up to so many different keys is looked up in a stored table by its keys.
MAX_LOOKED_UP_KEYS = 10_000


def one_of(column: str, values: Sequence[str | int | datetime]) -> Column:
    """``column`` is one of ``values``, as one SQL text.

    ``isin`` hands every value to the JVM by itself, which takes seconds for thousands.
    """

    def literal(value: str | int | datetime) -> str:
        if isinstance(value, str):
            # Hex needs no escapes.
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'" if isinstance(value, datetime) else str(value)

    return F.expr(f"`{column}` IN ({', '.join(map(literal, values))})") if values else F.lit(False)


def stored_near(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_LOOKED_UP_KEYS,
    source_rows: int = 0,
) -> DataFrame:
    """The stored rows at ``path`` that a load of ``batch`` may have to compare itself with.

    For a batch with few keys the scan gets them as a filter.  ``append_sorted``
    writes Bloom filters of the keys, so the row groups that hold none of them are
    skipped.  For a larger batch it is the whole table.

    Finding a batch's keys reads everything that the batch is built from.  Pass the
    number of these rows as ``source_rows``, and a table with no more rows than that
    is read whole instead.
    """
    table = stored(spark, path, batch)
    if not table_exists(spark, path):
        return table
    if source_rows > max_keys and table.count() <= source_rows:
        return table
    key = keys[0]
    wanted = batch.select(key).where(F.col(key).isNotNull()).distinct().limit(max_keys + 1).toArrow()[key].to_pylist()
    return table.where(one_of(key, wanted)) if len(wanted) <= max_keys else table


def side_by_side(*tasks: Callable[[], None]) -> None:
    """Run loads of different tables at the same time, so that small ones share the cluster."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def append_sorted(df: DataFrame, path: str, keys: Sequence[str], by_range: bool = False) -> None:
    """Append rows to a table as files sorted on ``keys``.

    Only new rows are written, so a load costs the size of its batch, not of
    the table.  With ``by_range`` each appended file covers one key range (a
    sampling pass decides the ranges); otherwise rows are hashed on the keys,
    which needs no extra pass.  Adaptive execution sizes the partitions, so a
    small batch writes few files.  Keys get Bloom filters, sized by their number
    of values.
    """
    spread = df.repartitionByRange(*keys) if by_range else df.repartition(*keys)
    writer = spread.sortWithinPartitions(*keys).write.mode("append").option("parquet.bloom.filter.adaptive.enabled", True)
    for key in keys:
        if isinstance(df.schema[key].dataType, (T.StringType, T.IntegerType, T.LongType, T.TimestampType)):
            writer = writer.option(f"parquet.bloom.filter.enabled#{key}", True)
    writer.parquet(path)


ID_MARKS_SCHEMA = T.StructType(
    [
        T.StructField("load", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("max_id", T.LongType()),
    ]
)


def reserve_ids(spark: SparkSession, marks_path: str, load: str, rows: int, first: int) -> int:
    """Reserve ``rows`` consecutive ids for a load and return the id of its first row.

    Reservations are kept in a small table with one row per load, so no load reads
    the fact's ids.  A load that runs again with as many rows gets its old ids back.
    They are recorded before the rows are written, so a load that breaks off never
    leaves ids that another would use again.
    """
    marks = read_or_empty(spark, marks_path, ID_MARKS_SCHEMA)
    own = marks.where(F.col("load") == load).first()
    following = max_value(marks.where(F.col("load") != load), "max_id", first - 1) + 1
    start = following
    if own is not None and (own["start"] >= following or own["max_id"] - own["start"] + 1 == rows):
        start = own["start"]
    stage_batches(spark.createDataFrame([(load, start, start + rows - 1)], ID_MARKS_SCHEMA), marks_path, "load")
    return start


def max_value(df: DataFrame, column: str, default: int) -> int:
    """The largest value of a column, or ``default`` for an empty table (one aggregate row)."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)


def null_safe_anti(batch: DataFrame, stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` with no stored row equal on ``columns`` (null equal to null)."""
    cond = None
    for c in columns:
        term = batch[c].eqNullSafe(stored_df[c])
        cond = term if cond is None else cond & term
    return batch.join(stored_df.select(*columns), cond, "left_anti")
