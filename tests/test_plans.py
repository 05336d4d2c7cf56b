"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row,
and no window puts fact rows into a single task."""

from __future__ import annotations

import os

import pytest

from starforge.plans import immigration, music, warehouse
from tests.conftest import DATA_DIR

ROOT = os.path.join(DATA_DIR, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_location_pattern_reaches_the_scan(spark):
    plan = _plan(warehouse.top_songs_by_location_query(spark, ROOT))
    assert "StringEndsWith(location,PA)" in plan
    assert "EqualTo(page,NextSong)" in plan


def test_state_list_reaches_the_scan(spark):
    plan = _plan(immigration.arrivals_by_state(spark, ROOT))
    assert "In(state_code" in plan


def test_projection_prunes_columns(spark):
    plan = _plan(music.plays_by_weekday_hour(spark, ROOT))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "userAgent" not in scan and "registration" not in scan


@pytest.mark.parametrize(
    "query",
    [
        music.users_current,
        music.level_changes_query,
        music.session_summary,
        music.calendar_parts,
        immigration.arrivals_clean,
        immigration.airports_clean,
        warehouse.play_details_query,
    ],
)
def test_no_python_in_plans(spark, query):
    plan = _plan(query(spark, ROOT))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [music.level_changes_query, music.users_current])
def test_no_single_partition_window_over_plays(spark, query):
    plan = _plan(query(spark, ROOT))
    for line in plan.splitlines():
        if line.strip().startswith("+- Window") or line.strip().startswith("Window"):
            assert "windowspecdefinition(" in line and not line.split("windowspecdefinition(")[1].startswith("_o")
    assert "Exchange SinglePartition" not in plan


def test_reports_skip_surrogate_ids(spark):
    for query in (warehouse.top_songs_by_location_query, warehouse.top_users_by_level_query, warehouse.play_details_query):
        assert "monotonically_increasing_id" not in _plan(query(spark, ROOT))
