"""Readers and writers on small made-up files."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starforge.sinks.files import load_dimension, load_fact, reset_tables, sql_over_view

# Made-up song records for the tests.
SONG = {
    "song_id": "SOAAA",
    "num_songs": 1,
    "artist_id": "ARAAA",
    "artist_latitude": None,
    "artist_longitude": None,
    "artist_location": "",
    "artist_name": "Band",
    "title": "Tune",
    "duration": 123.45,
    "year": 0,
}


def _tmp(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{label}-")


def _write_json_tree(root: str) -> None:
    for sub, sid in (("A/B", "SO1"), ("A/C/D", "SO2")):
        os.makedirs(os.path.join(root, sub))
        with open(os.path.join(root, sub, f"{sid}.json"), "w") as fh:
            fh.write(json.dumps(dict(SONG, song_id=sid)) + "\n" + json.dumps(dict(SONG, song_id=sid + "b")) + "\n")
    with open(os.path.join(root, "A", "notes.txt"), "w") as fh:
        fh.write("not a song\n")


def test_fact_and_dimension_loads(spark):
    root = _tmp("loads")
    df = spark.createDataFrame([(1,)], "x int")
    load_fact(df, f"{root}/f")
    load_fact(df, f"{root}/f")
    assert spark.read.parquet(f"{root}/f").count() == 2
    load_dimension(df, f"{root}/d")
    load_dimension(df, f"{root}/d", truncate=True)
    assert spark.read.parquet(f"{root}/d").count() == 1


def test_reset_tables_and_sql_over_view(spark):
    root = _tmp("reset")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    reset_tables(spark, "starforge_reset_test", root, {"kv": schema})
    assert spark.table("starforge_reset_test.kv").count() == 0
    spark.createDataFrame([("a", 1)], schema).write.insertInto("starforge_reset_test.kv")
    reset_tables(spark, "starforge_reset_test", root, {"kv": schema})
    assert spark.table("starforge_reset_test.kv").count() == 0
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], schema)
    out = sql_over_view(df, "staged", "SELECT k, sum(v) AS total FROM staged GROUP BY k")
    assert sorted(map(tuple, out.collect())) == [("a", 3), ("b", 5)]
    assert not spark.catalog.tableExists("staged")


def test_replace_table_may_read_the_table_it_replaces(spark):
    from starforge.sinks.files import replace_table, table_exists

    path = os.path.join(_tmp("replace"), "t")
    assert not table_exists(spark, path)
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    assert table_exists(spark, path)
    current = spark.read.parquet(path)
    replace_table(current.withColumn("x", F.col("x") * 10).unionByName(current), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2, 10, 20]
