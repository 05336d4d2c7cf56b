"""End-to-end jobs: reruns change nothing, layouts are as promised, checks stop bad runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.immigration import run_immigration_lake
from starforge.jobs.keyed import run_keyed_star
from starforge.jobs.lake import run_lake_star
from starforge.jobs.warehouse import run_warehouse_star
from starforge.plans import music
from starforge.sinks.files import stage_batches
from tests.conftest import DATA_DIR

ROOT = os.path.join(DATA_DIR, "sf0.001")
SONGS = tables.table_path(ROOT, "song_records")
LOGS = tables.table_path(ROOT, "log_events")
STAR = ["songplays", "users", "songs", "artists", "time"]


def _out(label: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"run-{label}-"), "out")


def _snapshot(spark, out, names):
    return {n: sorted(map(repr, spark.read.parquet(f"{out}/{n}").collect())) for n in names}


def test_keyed_star_rerun_changes_nothing(spark):
    out = _out("keyed")
    ids = [r.songplay_id for r in run_keyed_star(spark, SONGS, LOGS, out).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    before = _snapshot(spark, out, STAR)
    run_keyed_star(spark, SONGS, LOGS, out)
    assert _snapshot(spark, out, STAR) == before
    users = spark.read.parquet(f"{out}/users")
    assert sorted(map(tuple, users.collect())) == sorted(map(tuple, music.users_current(spark, ROOT).collect()))


def test_keyed_star_rerun_of_an_earlier_load(spark):
    split = os.path.join(tempfile.mkdtemp(prefix="run-split-"), "events")
    events = spark.read.parquet(LOGS)
    middle = events.approxQuantile("ts", [0.5], 0.01)[0]
    events.where(F.col("ts") < middle).write.parquet(f"{split}/early")
    events.where(F.col("ts") >= middle).write.parquet(f"{split}/late")
    out = _out("keyed-loads")
    run_keyed_star(spark, SONGS, f"{split}/early", out)
    rows = run_keyed_star(spark, SONGS, f"{split}/late", out).collect()
    assert sorted(r.songplay_id for r in rows) == list(range(1, len(rows) + 1))
    before = _snapshot(spark, out, STAR)
    run_keyed_star(spark, SONGS, f"{split}/early", out)
    assert _snapshot(spark, out, STAR) == before
    users = spark.read.parquet(f"{out}/users")
    assert sorted(map(tuple, users.collect())) == sorted(map(tuple, music.users_current(spark, ROOT).collect()))


def test_warehouse_star_rerun_adds_no_rows(spark):
    out = _out("warehouse")
    ids = sorted(r.songplay_id for r in run_warehouse_star(spark, SONGS, LOGS, out).collect())
    assert ids == list(range(len(ids)))
    before = _snapshot(spark, out, STAR)
    run_warehouse_star(spark, SONGS, LOGS, out)
    assert _snapshot(spark, out, STAR) == before


def test_lake_star_layout(spark):
    out = _out("lake")
    fact = run_lake_star(spark, SONGS, LOGS, out)
    assert any(d.startswith("year=") for d in os.listdir(f"{out}/songs"))
    year_dir = [d for d in os.listdir(f"{out}/songplays") if d.startswith("year=")][0]
    assert any(d.startswith("month=") for d in os.listdir(f"{out}/songplays/{year_dir}"))
    assert fact.select("songplay_id").distinct().count() == fact.count()


def test_immigration_lake_reports_eight_checks(spark):
    out = _out("immigration")
    report = run_immigration_lake(spark, ROOT, out)
    rows = report.collect()
    assert len(rows) == 8 and all(r.passed for r in rows)
    assert spark.read.parquet(f"{out}/immi_fact").columns[:3] == ["cic_id", "i94_year", "i94_month"]


def test_staged_batches_replace_only_their_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-stage-"), "staging")
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "batch int, v string")
    stage_batches(df, path, "batch")
    stage_batches(spark.createDataFrame([(1, "z")], "batch int, v string"), path, "batch")
    assert sorted(map(tuple, spark.read.parquet(path).select("batch", "v").collect())) == [(1, "z"), (2, "c")]


def test_command_line_runs_a_job(spark):
    from starforge.jobs.cli import main

    out = _out("cli")
    summary = main(["lake", "--songs", SONGS, "--logs", LOGS, "--output", out])
    assert summary["rows"] == spark.read.parquet(f"{out}/songplays").count() > 0


def test_warehouse_second_load_adds_only_new_rows_after_the_stored_ids(spark):
    out = _out("warehouse-two")
    first_input = os.path.join(tempfile.mkdtemp(prefix="run-first-"), "events")
    spark.read.parquet(LOGS).where(F.col("ts") < 1542326400000).write.parquet(first_input)
    first = sorted(r.songplay_id for r in run_warehouse_star(spark, SONGS, first_input, out).collect())
    both = run_warehouse_star(spark, SONGS, LOGS, out).collect()
    ids = sorted(r.songplay_id for r in both)
    assert ids == list(range(len(ids))) and ids[: len(first)] == first
    natural = [tuple(r)[1:] for r in both]
    assert len(natural) == len(set(natural))


def test_keyed_second_load_continues_the_ids(spark):
    out = _out("keyed-two")
    first_input = os.path.join(tempfile.mkdtemp(prefix="run-first-"), "events")
    spark.read.parquet(LOGS).where(F.col("ts") < 1542326400000).write.parquet(first_input)
    n1 = run_keyed_star(spark, SONGS, first_input, out).count()
    second_input = os.path.join(tempfile.mkdtemp(prefix="run-second-"), "events")
    spark.read.parquet(LOGS).where(F.col("ts") >= 1542326400000).write.parquet(second_input)
    ids = sorted(r.songplay_id for r in run_keyed_star(spark, SONGS, second_input, out).collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > n1


def test_json_path_load_reports_skipped_lines(spark):
    from starforge.jobs.staging import copy_log_lines

    out = _out("copy")
    root = os.path.join(DATA_DIR, "odd")
    staged = copy_log_lines(spark, tables.table_path(root, "log_lines"), out)
    report = {r.measure: r.lines for r in spark.read.parquet(f"{out}/load_report").collect()}
    total = spark.read.parquet(tables.table_path(root, "log_lines")).count()
    assert report["loaded_lines"] == staged.count() and report["loaded_lines"] + report["skipped_lines"] == total
    assert report["skipped_lines"] > 0


def test_validation_quarantines_and_stages_the_rest(spark):
    from starforge.jobs.staging import stage_valid_events

    out = _out("validate")
    root = os.path.join(DATA_DIR, "odd")
    bad = stage_valid_events(spark, tables.table_path(root, "log_events"), out).count()
    staged = spark.read.parquet(f"{out}/staging_events").count()
    assert bad > 0 and bad + staged == spark.read.parquet(tables.table_path(root, "log_events")).count()
