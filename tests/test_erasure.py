"""Erased users leave every stored file; all other rows keep their values."""

from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.erasure import erase_cancelled_users, erase_users
from starforge.jobs.lake import run_lake_star
from starforge.session import scratch_path


def test_only_rows_of_the_users_go(spark, odd):
    output = scratch_path(spark, "erasure")
    run_lake_star(spark, tables.table_path(odd, "song_records"), tables.table_path(odd, "log_events"), output)

    def stored(name):
        return sorted(map(tuple, spark.read.parquet(f"{output}/{name}").collect()), key=repr)

    before = {name: stored(name) for name in ("users", "songplays", "songs", "time")}
    by_month = spark.read.parquet(f"{output}/songplays").groupBy("year", "month").agg(F.collect_set("user_id").alias("ids"), F.count("*").alias("n"))
    # Everyone in the smallest month goes, which leaves that month without rows of users.
    gone = [97, *by_month.orderBy("n").first().ids]
    nobody = spark.createDataFrame([(None,), (-5,)], "user_id int")
    erase_users(nobody, output)
    assert stored("songplays") == before["songplays"]
    for _ in range(2):
        erase_users(spark.createDataFrame([(i,) for i in gone], "user_id int"), output)
        assert stored("users") == [r for r in before["users"] if r[0] not in gone]
        assert stored("songplays") == [r for r in before["songplays"] if r[2] not in gone]
    assert stored("songs") == before["songs"] and stored("time") == before["time"]


def test_cancelled_users(spark, sf01):
    cancelled = {int(r.userId) for r in tables.load(spark, sf01, "log_events").where("page = 'Cancellation Confirmation' AND userId <> ''").collect()}
    plays = erase_cancelled_users(spark, sf01)
    left = {r.user_id for r in plays.select("user_id").distinct().collect()}
    assert cancelled and not cancelled & left and len(left) > 10
