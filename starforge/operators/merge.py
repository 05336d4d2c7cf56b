"""Keyed loads as pure ``(stored, batch) -> table`` functions.

Each returns the whole table after the load.  Winners are picked with ``min_by``
and ``max_by`` aggregates over an explicit ordering instead of windows: the
aggregates combine partially before the shuffle, so a key holding a large share
of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SRC = "_src"


def ascending_nulls_last(*cols: Column | str) -> Column:
    """A struct that compares like ``ORDER BY c1, c2, …`` with nulls last.

    Struct comparison puts null fields first, so each column is preceded by its
    null flag (false sorts before true).
    """
    fields = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        fields += [col.isNull().alias(f"_n{i}"), col.alias(f"_v{i}")]
    return F.struct(*fields)


def _order_struct(order: Sequence[Column | str]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def keys_not_null(keys: Sequence[str]) -> Column:
    """True when every key column is non-null."""
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def _values(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def insert_ignore_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The rows ``INSERT … ON CONFLICT DO NOTHING`` adds: the first batch row of
    every key that is not stored.

    ``order`` ranks batch rows; it may use batch columns that are not stored.
    """
    values = _values(stored, keys)
    firsts = (
        batch.where(keys_not_null(keys))
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*values), _order_struct(order)).alias("_w"))
        .select(*keys, "_w.*")
    )
    return firsts.join(stored.select(*keys), list(keys), "left_anti").select(*stored.columns)


def insert_ignore(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """``INSERT … ON CONFLICT DO NOTHING``: the stored row wins, else the first batch row."""
    return stored.unionByName(insert_ignore_rows(stored, batch, keys, order))


def upsert_columns(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keep_first: Sequence[str],
    take_last: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """``ON CONFLICT DO UPDATE`` of some columns only.

    ``keep_first`` columns come from the stored row, or from the first batch row
    of a new key; ``take_last`` columns come from the last batch row, or stay as
    stored when the batch has no row for the key.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    b = batch.select(
        *keys,
        *keep_first,
        *take_last,
        F.lit(1).alias(_SRC),
        F.struct(*order_cols).alias("_ord"),
    )
    s = stored.select(
        *keys,
        *keep_first,
        *take_last,
        F.lit(0).alias(_SRC),
        F.lit(None).cast(b.schema["_ord"].dataType).alias("_ord"),
    )
    rank = F.struct(F.col(_SRC), F.col("_ord"))
    merged = (
        s.unionByName(b)
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*keep_first), rank).alias("_f"),
            F.max_by(F.struct(*take_last), rank).alias("_l"),
        )
        .select(*keys, "_f.*", "_l.*")
    )
    return merged.select(*stored.columns)


def upsert_last(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """An insert on an existing key overwrites it: the last batch row wins, else the stored row."""
    values = _values(stored, keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    b = batch.select(*keys, *values, F.lit(1).alias(_SRC), F.struct(*order_cols).alias("_ord"))
    s = stored.select(*keys, *values, F.lit(0).alias(_SRC), F.lit(None).cast(b.schema["_ord"].dataType).alias("_ord"))
    return (
        s.unionByName(b)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct(F.col(_SRC), F.col("_ord"))).alias("_w"))
        .select(*keys, "_w.*")
        .select(*stored.columns)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """The values of the last row per key under ``order``: repeated inserts, the last one winning."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_w")).select(*keys, "_w.*")


def first_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """The values of the first row per key under ``order``."""
    return df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_w")).select(*keys, "_w.*")


def new_key_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct batch rows whose key is non-null and not stored (the rows to append)."""
    return join_not_in(batch.where(keys_not_null(keys)).select(*stored.columns).distinct(), stored, keys)


def insert_new_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append distinct batch rows whose key is non-null and not stored.

    Several rows may share a new key; rows of a stored key are never added.
    """
    return stored.unionByName(new_key_rows(stored, batch, keys))


def join_not_in(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose non-null key is not among the stored keys (an anti join)."""
    stored_keys = stored.select(*keys).where(keys_not_null(keys))
    return batch.join(stored_keys, list(keys), "left_anti")
