"""Surrogate keys: consecutive sequences, unique ids and content hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize

# monotonically_increasing_id puts the partition index above bit 33 and the row's
# position inside its partition below it.
_ROW_BITS = 33


def sequence_key(
    df: DataFrame,
    name: str,
    order: Sequence[Column | str] | None = None,
    start: int | Column = 0,
    partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Number rows ``start + 1 … start + n`` without gaps, in ``order`` when given.

    A global ``row_number`` would pull every row into one task.  Instead rows are
    range-partitioned on the order (sampled boundaries split even a hot key range
    across tasks), sorted inside each partition and tagged with their position;
    a table with one count per partition, whose size is the partition count,
    gives each partition its offset.  With no order the existing partitioning is
    kept and only uniqueness and consecutiveness are guaranteed.

    The tagged rows are written once to the shared checkpoint folder: the counts
    and the rows must see the very same partitions, and two evaluations of a
    range shuffle may sample different boundaries.  Reading fixed files also
    keeps the numbering stable when executors are lost.  With ``keep`` only those
    columns are written and returned, so columns may serve the order alone.
    """
    if order:
        # Without a fixed count, adaptive execution sizes the ranges by bytes and
        # may merge neighbouring ones, which keeps them in order.
        ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
        df = ranged.sortWithinPartitions(*order)
    if keep:
        df = df.select(*keep)
    tagged = df.withColumn("_pos", F.monotonically_increasing_id())
    tagged = (
        tagged.withColumn("_part", F.shiftright("_pos", _ROW_BITS))
        .withColumn("_row", F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("_pos")
    )
    tagged = materialize(tagged, "sequence")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so an unpartitioned running sum over it is cheap.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + F.col("_row") + 1).cast("long")
    )
    return keyed.drop("_part", "_row", "_offset")


def unique_key(name: str = "id") -> Column:
    """Unique but non-consecutive 64-bit id; values depend on partitioning."""
    return F.monotonically_increasing_id().alias(name)


def hash_key(session: Column | str, ts: Column | str) -> Column:
    """Lowercase hex MD5 of the session id text followed by the second-grain time.

    ``concat`` (not ``concat_ws``) so that a null part gives a null key.
    """
    s = F.col(session) if isinstance(session, str) else session
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.md5(F.concat(s.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))
