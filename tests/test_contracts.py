"""Rules that odd but valid input once broke: line ends, markers, repeated codes, empty reruns."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.functions.dates import sas_days_to_date
from starforge.plans import immigration, music
from starforge.schemas import LOG_EVENT
from starforge.sinks.files import write_clustered
from tests.conftest import DATA_DIR


def test_day_offsets_have_no_cap(spark):
    row = spark.range(1).select(sas_days_to_date(F.lit(3_000_001.0)).cast("string").alias("far"), sas_days_to_date(F.lit(1.0)).alias("near")).first()
    assert row.far is not None and row.near == dt.date(1960, 1, 2)


def test_codes_equal_after_trimming_are_one(spark):
    labels = spark.createDataFrame([("port", "NYC", "b"), ("port", "NYC ", "a"), ("port", "LAX", "c")], "domain string, code string, label string")
    assert {tuple(r) for r in immigration.code_list(labels, "port", "p").collect()} == {("NYC", "a"), ("LAX", "c")}


def test_nan_is_no_missing_measure(spark):
    raw = spark.read.parquet(os.path.join(DATA_DIR, "sf0.001", "city_demographics.parquet")).limit(1)
    row = immigration.clean_demographics(raw.withColumn("average_household_size", F.lit(math.nan))).first()
    assert math.isnan(row.avg_household_size)


def test_users_without_numeric_id_stay_apart(spark):
    events = [{"page": "NextSong", "userId": u, "ts": t, "level": v} for u, t, v in (("x", 1, "free"), ("y", 2, "paid"))]
    rows = spark.createDataFrame([tuple(e.get(f) for f in LOG_EVENT.fieldNames()) for e in events], LOG_EVENT)
    assert music.level_changes(rows).count() == 0


def test_a_bucket_is_one_file(spark):
    path = tempfile.mkdtemp(prefix="starforge-buckets-")
    write_clustered(spark.range(0, 1000, numPartitions=8), "one_file_per_bucket", f"{path}/t", ["id"], ["id"], buckets=4)
    assert len([f for f in os.listdir(f"{path}/t") if f.endswith(".parquet")]) == 4
