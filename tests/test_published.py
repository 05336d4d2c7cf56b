"""Published tables: readers keep what they had until a load is complete and checked."""

import pytest
from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.published import STAR_TABLES, publish_star
from starforge.plans import star
from starforge.plans.checked import hashed_star
from starforge.session import scratch_path
from starforge.sinks import published
from tests.conftest import assert_same_rows


def seen(spark, database):
    return {name: sorted(map(tuple, spark.table(f"{database}.{name}").collect()), key=repr) for name in STAR_TABLES}


@pytest.fixture(scope="module")
def halves(spark, sf01):
    events, songs = tables.load(spark, sf01, "log_events"), tables.load(spark, sf01, "song_records")
    late = F.col("ts") >= 1542326400000
    return events.where(~late).limit(900), events.where(late).limit(700), songs


def test_runs_add_up_and_a_repeated_run_changes_nothing(spark, halves):
    first, second, songs = halves
    output = scratch_path(spark, "published")
    publish_star(first, songs, output, "1")
    database = publish_star(second, songs, output, "2")
    before = seen(spark, database)
    both = hashed_star(first.unionByName(second), songs)
    for name in STAR_TABLES:
        assert_same_rows([row[:-1] for row in before[name]], getattr(both, name).collect())
    publish_star(second, songs, output, "2")
    assert [[r[:-1] for r in t] for t in seen(spark, database).values()] == [[r[:-1] for r in t] for t in before.values()]


def test_dimensions_only_added_to(spark, halves):
    first, second, songs = halves
    output = scratch_path(spark, "published")
    few = songs.where(F.col("song_id").rlike("[0-9]$"))
    publish_star(first, songs, output, "1", reloaded=())
    database = publish_star(second, few, output, "2", reloaded=())
    assert_same_rows(spark.table(f"{database}.songs").drop("load").collect(), star.dim_songs(songs).collect())
    assert_same_rows(
        spark.table(f"{database}.time").drop("load").collect(), hashed_star(first.unionByName(second), songs).time.collect()
    )


def test_counts_taken_while_writing(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k int, v string")
    written = published.write_aside(df, scratch_path(spark, "aside"), "t", ["k", "v"])
    assert (written.rows, written.null_keys) == (3, 2)
    assert [tuple(r) for r in published.written_report(spark, [written]).collect()] == [
        ("t", "has_rows", 3, True),
        ("t", "key_not_null", 2, False),
    ]
