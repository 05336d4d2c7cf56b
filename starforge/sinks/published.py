"""Catalog tables whose readers never see a half-written or unchecked load.

Files of a load are written to a folder of their own, where no reader looks.  Rows
and null keys are counted while they are written, so checks need no second scan.
Only then is the catalog pointed at the folder, which is a change of metadata.  A
load that breaks off or fails its checks leaves behind unused files, nothing else.

Every table is partitioned by ``load``.  A load adds a partition, or replaces the
one it wrote before, so a rerun changes nothing.  A table that is reloaded as a
whole has one partition, whose location is switched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.quality import REPORT_COLUMNS

LOAD = "load"
# The partition of tables that are reloaded as a whole.
WHOLE = "whole"


@dataclass(frozen=True)
class Written:
    """A load's rows of one table: where they are, and what was counted while writing them."""

    table: str
    path: str
    schema: T.StructType
    rows: int
    null_keys: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def write_aside(df: DataFrame, folder: str, table: str, keys: Sequence[str] = ()) -> Written:
    """Write the rows of one table below ``folder``, counting rows and those with a null key part."""
    counts = Observation()
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.lit(False))
    observed = df.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_keys"))
    path = f"{folder}/{table}"
    observed.write.parquet(path)
    found = counts.get
    return Written(table, path, df.schema, found["rows"], found["null_keys"])


def written_report(spark: SparkSession, written: Sequence[Written]) -> DataFrame:
    """The has-rows and null-key checks of written tables, from the counts taken while writing."""
    rows = []
    for w in written:
        rows.append((w.table, "has_rows", w.rows, w.rows > 0))
        rows.append((w.table, "key_not_null", w.null_keys, w.null_keys == 0))
    types = zip(REPORT_COLUMNS, ("string", "string", "long", "boolean"))
    return spark.createDataFrame(rows, ", ".join(f"{name} {kind}" for name, kind in types))


def published(spark: SparkSession, database: str, table: str, schema: T.StructType, but: str | None = None) -> DataFrame:
    """The rows readers see, or none before the first load; ``but`` leaves out one load's own."""
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], schema)
    rows = spark.table(name)
    return (rows if but is None else rows.where(F.col(LOAD) != but)).select(*schema.names)


def publish(spark: SparkSession, database: str, written: Written, load: str = WHOLE) -> None:
    """Show readers the written rows as the rows of ``load``, in place of those it had."""
    name = f"{database}.{written.table}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema.fields)
        # The table's own folder stays empty; every partition has a location of its own.
        spark.sql(
            f"CREATE TABLE {name} ({columns}, {LOAD} STRING) USING parquet PARTITIONED BY ({LOAD}) "
            f"LOCATION '{written.path}-table'"
        )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({LOAD} = '{load}') LOCATION '{written.path}'")
    spark.sql(f"ALTER TABLE {name} PARTITION ({LOAD} = '{load}') SET LOCATION '{written.path}'")
