"""Keyed loads: winners, idempotence and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.functions.keys import sequence_key
from starforge.operators.merge import (
    ascending_nulls_last,
    insert_ignore,
    insert_new_keys,
    join_not_in,
    upsert_columns,
    upsert_last,
)


def _rows(df, order=None):
    return sorted(tuple(r) for r in df.collect()) if order is None else [tuple(r) for r in df.orderBy(*order).collect()]


def test_insert_ignore_keeps_stored_then_first_batch_row(spark):
    stored = spark.createDataFrame([("a", "stored-a")], "k string, v string")
    batch = spark.createDataFrame(
        [("a", "new-a", 1), ("b", "b-late", 5), ("b", "b-early", 2), (None, "no key", 0)], "k string, v string, o int"
    )
    once = insert_ignore(stored, batch, ["k"], ["o"])
    assert _rows(once) == [("a", "stored-a"), ("b", "b-early")]
    twice = insert_ignore(once, batch, ["k"], ["o"])
    assert _rows(twice) == _rows(once)
    for n in (1, 3, 7):
        assert _rows(insert_ignore(stored, batch.repartition(n), ["k"], ["o"])) == _rows(once)


def test_upsert_columns_first_names_last_level(spark):
    stored = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame(
        [(1, "Changed", "paid", 3), (1, "Changed", "free", 2), (2, "Bob", "free", 5), (2, "Bobby", "paid", 9)],
        "id int, name string, level string, o int",
    )
    got = upsert_columns(stored, batch, ["id"], ["name"], ["level"], ["o"])
    assert _rows(got) == [(1, "Ann", "paid"), (2, "Bob", "paid")]
    assert _rows(upsert_columns(got, batch, ["id"], ["name"], ["level"], ["o"])) == _rows(got)


def test_upsert_last_overwrites(spark):
    stored = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    batch = spark.createDataFrame([(1, "first", 1), (1, "second", 2)], "id int, v string, o int")
    assert _rows(upsert_last(stored, batch, ["id"], ["o"])) == [(1, "second"), (2, "y")]


def test_insert_new_keys_keeps_every_distinct_row_of_a_new_key(spark):
    stored = spark.createDataFrame([("a", "loc1")], "id string, loc string")
    batch = spark.createDataFrame(
        [("a", "loc2"), ("b", "x"), ("b", "y"), ("b", "y"), (None, "z")], "id string, loc string"
    )
    once = insert_new_keys(stored, batch, ["id"])
    assert _rows(once) == [("a", "loc1"), ("b", "x"), ("b", "y")]
    assert _rows(insert_new_keys(once, batch, ["id"])) == _rows(once)


def test_not_in_ignores_null_stored_keys(spark):
    batch = spark.createDataFrame([("a",), ("b",)], "id string")
    stored = spark.createDataFrame([("a",), (None,)], "id string")
    assert _rows(join_not_in(batch, stored, ["id"])) == [("b",)]


def test_nulls_last_ordering(spark):
    df = spark.createDataFrame([(None, 1), (2, 0), (1, 5)], "a int, b int")
    got = [r.a for r in df.orderBy(ascending_nulls_last("a", "b")).collect()]
    assert got == [1, 2, None]


def test_sequence_key_is_gap_free_in_order_even_with_a_hot_key(spark):
    # one timestamp holds most rows; ties broken by the second column
    rows = [(1000, i) for i in range(3000)] + [(i, -1) for i in range(500)]
    df = spark.createDataFrame(rows, "ts long, n long").repartition(5)
    keyed = sequence_key(df, "id", order=["ts", "n"], start=10, partitions=7)
    got = keyed.orderBy("id").collect()
    assert [r.id for r in got] == list(range(11, 11 + len(rows)))
    expected = sorted(rows)
    assert [(r.ts, r.n) for r in got] == expected


def test_sequence_key_without_order_is_unique_and_consecutive(spark):
    df = spark.range(0, 1234).repartition(6)
    ids = sorted(r.seq for r in sequence_key(df, "seq", start=-1).collect())
    assert ids == list(range(0, 1234))


def test_sequence_key_with_column_start(spark):
    stored = spark.createDataFrame([(41,), (7,)], "id long")
    df = spark.range(0, 5)
    start = stored.agg(F.max("id")).scalar()
    ids = sorted(r.seq for r in sequence_key(df, "seq", order=["id"], start=start).collect())
    assert ids == [42, 43, 44, 45, 46]


def test_sequence_key_follows_order_when_boundaries_are_sampled(spark):
    # large enough that range boundaries come from a sample, not from every row
    df = spark.range(0, 300_000, numPartitions=8).select(
        F.xxhash64("id").alias("k"), F.col("id")
    )
    keyed = sequence_key(df, "seq", order=["k", "id"])
    ks = [r.k for r in keyed.orderBy("seq").select("k").collect()]
    assert ks == sorted(ks)
    assert keyed.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first() == (1, 300_000, 300_000)
