"""Loads of small batches read only the stored row groups that may hold their keys."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from starforge.jobs.common import append_sorted, stored, stored_near
from starforge.operators.merge import insert_ignore_rows, new_key_rows
from starforge.session import prepare, scratch_path


def rows_scanned(df):
    """Rows that the query's scans gave to its filters."""
    plan = df._jdf.queryExecution().executedPlan()
    df.toArrow()
    leaves = df._jdf.queryExecution().executedPlan()
    leaves = (leaves.finalPhysicalPlan() if "Adaptive" in plan.getClass().getName() else leaves).collectLeaves()
    return sum(leaves.apply(i).metrics().get("numOutputRows").get().value() for i in range(leaves.size()))


@pytest.fixture(scope="module")
def table(spark):
    prepare(spark)
    path = scratch_path(spark, "stored-keys")
    for load in range(20):
        rows = spark.range(load, 40_000, 20).select(
            F.md5(F.col("id").cast("string")).alias("name"),
            F.col("id").cast("int").alias("number"),
            F.timestamp_seconds(F.col("id") * 7919 % 40_009).alias("time"),
        )
        append_sorted(rows.coalesce(1), path, ["name", "number", "time"])
    return path


@pytest.mark.parametrize("key", ["name", "number", "time"])
def test_small_batch_skips_most_row_groups(spark, table, key):
    whole = spark.read.parquet(table)
    batch = whole.where("number in (3, 23)").unionByName(
        spark.createDataFrame([("new", -1, None), (None, None, None)], whole.schema).withColumn("time", F.lit("1960-01-01").cast("timestamp"))
    )
    near = stored_near(spark, table, batch, [key])
    assert rows_scanned(near) <= 4 * 2_000 < rows_scanned(whole) == 40_000
    for rows in (new_key_rows, lambda s, b, k: insert_ignore_rows(s, b, k, ["number"])):
        got = {tuple(r) for r in rows(near, batch, [key]).collect()}
        assert got == {tuple(r) for r in rows(whole, batch, [key]).collect()} and len(got) >= 1


def test_large_batch_and_missing_table(spark, table):
    whole = spark.read.parquet(table)
    assert stored_near(spark, table, whole, ["name"], max_keys=100).count() == 40_000
    missing = scratch_path(spark, "missing")
    assert stored_near(spark, missing, whole, ["name"]).count() == stored(spark, missing, whole).count() == 0


def test_table_no_larger_than_the_load_is_read_without_listing_keys(spark, table):
    batch = spark.read.parquet(table).where("number in (3, 23)")
    unread = batch.where(F.raise_error(F.lit("the batch was read")).isNull())
    assert stored_near(spark, table, unread, ["name"], source_rows=40_000).count() == 40_000
    assert stored_near(spark, table, batch, ["name"], source_rows=39_999).count() == 2
    assert stored_near(spark, table, batch, ["name"], source_rows=2).count() == 2


def test_thousands_of_keys_are_one_filter(spark, monkeypatch):
    """Keys of every type are found, without a call to the JVM for each of them."""
    day = datetime(2018, 11, 5, tzinfo=timezone.utc)
    keys = {
        "int": list(range(3000)),
        "string": ["", "it's", "a\\'b", "\\u0041", "Ána", *map(str, range(3000))],
        "timestamp": [day + timedelta(milliseconds=250 * n) for n in range(3000)],
    }
    monkeypatch.setattr(type(F.col("key")), "isin", None)
    for kind, values in keys.items():
        path = scratch_path(prepare(spark), "many-keys")
        table = spark.createDataFrame([(v,) for v in values], f"key {kind}")
        append_sorted(table, path, ["key"])
        assert stored_near(spark, path, table, ["key"]).count() == len(values)
        assert stored_near(spark, path, table.limit(7), ["key"]).count() == 7
        assert stored_near(spark, path, table.limit(0), ["key"]).count() == 0
