"""Column expressions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions import time as tf
from starforge.functions.conform import to_int_id
from starforge.functions.dates import parse_compact_date, sas_days_to_date
from starforge.functions.geo import split_coordinates
from starforge.functions.keys import hash_key


def test_time_forms_of_one_event(spark):
    df = spark.createDataFrame([(1541106106796,), (1541106107000,)], "ts long")
    rows = df.select(
        "ts",
        tf.millis_to_timestamp("ts").alias("exact"),
        tf.millis_to_second("ts").alias("second"),
        tf.millis_to_epoch_seconds("ts").alias("rounded"),
        tf.millis_to_text("ts").alias("text"),
    ).orderBy("ts").collect()
    assert rows[0].exact == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert rows[0].second == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert rows[0].rounded == 1541106107
    assert rows[0].text == "2018-11-01 21:01:46.796000"
    assert rows[1].text == "2018-11-01 21:01:47"
    assert rows[1].rounded == 1541106107


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1999,), (-1999,), (None,)], "ms long")
    got = [r[0] for r in df.select(tf.int_div("ms", 1000)).collect()]
    assert got == [1, -1, None]


def test_calendar_parts_and_weekdays(spark):
    # 2018-12-31 is a Monday in ISO week 1 of 2019, but its calendar year is 2018.
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 5, 0),), (dt.datetime(2018, 11, 4, 1, 0, 0),)], "t timestamp")
    parts = tf.calendar_parts("t")
    rows = df.select(
        *[v.alias(k) for k, v in parts.items()],
        tf.weekday_monday0("t").alias("mon0"),
        tf.weekday_sunday0("t").alias("sun0"),
        tf.weekday_name("t").alias("name"),
    ).collect()
    monday, sunday = rows
    assert (monday.hour, monday.day, monday.week, monday.month, monday.year) == (23, 31, 1, 12, 2018)
    assert (monday.mon0, monday.sun0, monday.name) == (0, 1, "Mon")
    assert (sunday.mon0, sunday.sun0, sunday.name) == (6, 0, "Sun")


def test_epoch_millis_load_option(spark):
    df = spark.createDataFrame([(1541106106796, "x")], "ts long, other string")
    out = tf.epoch_millis_columns(df, ["ts"]).first()
    assert out.ts == dt.datetime(2018, 11, 1, 21, 1, 46, 796000) and out.other == "x"


def test_split_coordinates_edge_cases(spark):
    values = ["-144.918811, -5.897622", "unknown", "", "1.5,2.5", "1.0, abc", "1e5, 2", "3, 4, 5", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    lon, lat = split_coordinates("c")
    got = [(r.lon, r.lat) for r in df.select(lon.alias("lon"), lat.alias("lat")).collect()]
    assert got == [
        (-144.918811, -5.897622),
        (None, None),
        (None, None),
        (None, None),
        (1.0, None),
        (None, 2.0),
        (3.0, None),
        (None, None),
    ]


def test_sas_days_and_compact_dates(spark):
    df = spark.createDataFrame(
        [(0.0, "20160724", "01182017"), (20657.0, "2016071", "D/S"), (1.9, None, "02302016"), (None, "x", None)],
        "d double, a string, b string",
    )
    rows = df.select(
        sas_days_to_date("d").alias("d"),
        parse_compact_date("a", "yyyyMMdd").alias("a"),
        parse_compact_date("b", "MMddyyyy").alias("b"),
    ).collect()
    assert rows[0] == (dt.date(1960, 1, 1), dt.date(2016, 7, 24), dt.date(2017, 1, 18))
    assert rows[1].d == dt.date(1960, 1, 1) + dt.timedelta(days=20657) and rows[1].b is None
    assert rows[2].d == dt.date(1960, 1, 2) and rows[2].a is None and rows[2].b is None
    assert rows[3] == (None, None, None)


def test_hash_key_is_null_when_a_part_is_null(spark):
    import hashlib

    df = spark.createDataFrame([(123, dt.datetime(2018, 11, 1, 21, 1, 46)), (None, dt.datetime(2018, 11, 1))], "s long, t timestamp")
    got = [r[0] for r in df.select(hash_key("s", "t")).collect()]
    assert got[0] == hashlib.md5(b"1232018-11-01 21:01:46").hexdigest()
    assert got[1] is None


def test_text_ids(spark):
    df = spark.createDataFrame([("12",), ("",), ("abc",), (None,), ("99999999999",)], "u string")
    assert [r[0] for r in df.select(to_int_id("u")).collect()] == [12, None, None, None, None]


def test_no_python_udf_in_time_expressions(spark):
    df = spark.createDataFrame([(1541106106796,)], "ts long").select(tf.millis_to_text("ts"), F.col("ts"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
