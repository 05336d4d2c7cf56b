"""Properties of the keyed loads on random small batches: two ordered batches
give the same table as one combined batch, and partitioning never matters."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators.merge import insert_ignore, insert_new_keys, upsert_columns, upsert_last

ROW = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", "z", None]))
BATCH = st.lists(ROW, min_size=0, max_size=12)
SCHEMA = "k string, v string, o int"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, start=0):
    return spark.createDataFrame([(k, v, start + i) for i, (k, v) in enumerate(rows)], SCHEMA)


def _table(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _empty(spark):
    return spark.createDataFrame([], "k string, v string")


@SETTINGS
@given(first=BATCH, second=BATCH)
def test_insert_ignore_two_batches_equal_one(spark, first, second):
    a, b = _frame(spark, first), _frame(spark, second, start=100)
    stepwise = insert_ignore(insert_ignore(_empty(spark), a, ["k"], ["o"]), b, ["k"], ["o"])
    at_once = insert_ignore(_empty(spark), a.unionByName(b), ["k"], ["o"])
    assert _table(stepwise) == _table(at_once)
    assert _table(insert_ignore(_empty(spark), a.unionByName(b).repartition(5), ["k"], ["o"])) == _table(at_once)


@SETTINGS
@given(first=BATCH, second=BATCH)
def test_upsert_last_two_batches_equal_one(spark, first, second):
    a, b = _frame(spark, first), _frame(spark, second, start=100)
    stepwise = upsert_last(upsert_last(_empty(spark), a, ["k"], ["o"]), b, ["k"], ["o"])
    at_once = upsert_last(_empty(spark), a.unionByName(b), ["k"], ["o"])
    assert _table(stepwise) == _table(at_once)


@SETTINGS
@given(first=BATCH, second=BATCH)
def test_partial_upsert_two_batches_equal_one(spark, first, second):
    schema = "k string, name string, level string, o int"
    a = spark.createDataFrame([(k, v, v, i) for i, (k, v) in enumerate(first)], schema)
    b = spark.createDataFrame([(k, v, v, 100 + i) for i, (k, v) in enumerate(second)], schema)
    empty = spark.createDataFrame([], "k string, name string, level string")
    step = upsert_columns(upsert_columns(empty, a, ["k"], ["name"], ["level"], ["o"]), b, ["k"], ["name"], ["level"], ["o"])
    once = upsert_columns(empty, a.unionByName(b), ["k"], ["name"], ["level"], ["o"])
    assert _table(step) == _table(once)
    again = upsert_columns(once, b, ["k"], ["name"], ["level"], ["o"])
    assert _table(again) == _table(once) or not second


@SETTINGS
@given(first=BATCH, second=BATCH)
def test_new_keys_two_batches_and_idempotence(spark, first, second):
    a = spark.createDataFrame(first, "k string, v string")
    b = spark.createDataFrame(second, "k string, v string")
    once = insert_new_keys(insert_new_keys(_empty(spark), a, ["k"]), b, ["k"])
    assert _table(insert_new_keys(once, b, ["k"])) == _table(once)
    keys_a = {k for k, _ in first}
    expected = {r for r in first} | {r for r in second if r[0] not in keys_a}
    assert _table(once) == sorted(expected, key=repr)
