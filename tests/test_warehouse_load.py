"""Loads of the warehouse fact: only new rows, numbered on, with one write for building and one for numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.functions import keys
from starforge.jobs import warehouse
from starforge.session import materialize, prepare, scratch_path

FACT = "songplay_id long, start_time timestamp, user_id int, level string, song_id string, artist_id string, session_id int, location string, user_agent string"


def _fact(spark, seconds):
    """Fact rows made up for the test, one for each start time."""
    rows = spark.createDataFrame([(s,) for s in seconds], "s long")
    like = spark.createDataFrame([], FACT)
    values = {"start_time": F.timestamp_seconds("s"), "level": F.lit("free")}
    return rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema])


def test_fact_load_stores_new_rows_once_before_they_are_appended(spark, monkeypatch):
    stored = []

    def noted(df, label):
        stored.append(label)
        return materialize(df, label)

    monkeypatch.setattr(keys, "materialize", noted)
    monkeypatch.setattr(warehouse, "materialize", noted)
    target = f"{scratch_path(prepare(spark), 'fact')}/songplays"
    known = {}
    for seconds, new in [([5, 5, 7, None], {5, 7, None}), ([7, None, 6, 900, 900], {6, 900}), ([None], set()), ([], set())]:
        stored.clear()
        warehouse.load_fact(spark, _fact(spark, seconds), target, "a")
        assert stored == ["warehouse-batch", "sequence"]
        rows = {r.songplay_id: r.s for r in spark.read.parquet(target).select("songplay_id", F.unix_seconds("start_time").alias("s")).collect()}
        added = {i: s for i, s in rows.items() if i not in known}
        assert sorted(added) == [*range(len(known), len(known) + len(new))] and {*added.values()} == new
        assert known.items() <= rows.items()
        known = rows
