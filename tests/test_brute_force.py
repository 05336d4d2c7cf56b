"""Queries checked against independent brute-force versions in plain Python or DuckDB."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from starforge import tables
from starforge.jobs.lake import run_lake_star
from starforge.jobs.warehouse import run_warehouse_star
from starforge.plans import music, warehouse
from starforge.schemas import LOG_EVENT
from tests.conftest import DATA_DIR, assert_same_rows, duck_connection

NUMERIC = {f.name: f.dataType.simpleString() for f in LOG_EVENT.fields if f.dataType.simpleString() != "string"}


def _to_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def _to_number(text, kind):
    if text is None:
        return None
    t = text.strip()
    if kind == "bigint":
        if t.lstrip("+-").isdigit():
            v = int(t)
            return v if -(2**63) <= v < 2**63 else None
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return v if not math.isnan(v) else v


def _parse(line: str):
    """A line as (fields) when it is one complete JSON object, else None."""
    try:
        obj = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for f in LOG_EVENT.fields:
        text = _to_text(obj.get(f.name))
        out.append(_to_number(text, NUMERIC[f.name]) if f.name in NUMERIC else text)
    return out


def test_warehouse_job_matches_reference_without_open_ids(spark, tmp_path):
    root = os.path.join(DATA_DIR, "sf0.01")
    fact = run_warehouse_star(
        spark, tables.table_path(root, "song_records"), tables.table_path(root, "log_events"), str(tmp_path / "w")
    )
    got = fact.drop("songplay_id").collect()
    expected = duck_connection(root).execute("WITH " + warehouse.WAREHOUSE_STAR_SQL + " SELECT * FROM songplays").fetchall()
    assert_same_rows(got, expected)


def test_lake_job_matches_reference_without_open_ids(spark, tmp_path):
    root = os.path.join(DATA_DIR, "sf0.01")
    fact = run_lake_star(
        spark, tables.table_path(root, "song_records"), tables.table_path(root, "log_events"), str(tmp_path / "l")
    )
    sql = """
    WITH p AS (SELECT * FROM log_events WHERE page = 'NextSong'),
    s AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_records),
    j AS (SELECT DISTINCT p.*, s.song_id, s.artist_id FROM p LEFT JOIN s
          ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
    SELECT CASE WHEN ts % 1000 <> 0 THEN strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%f')
                ELSE strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') END,
           TRY_CAST(NULLIF(userId, '') AS INTEGER), level, song_id, artist_id, TRY_CAST(sessionId AS INTEGER),
           location, userAgent, CAST(year(make_timestamp(ts * 1000)) AS INTEGER),
           CAST(month(make_timestamp(ts * 1000)) AS INTEGER)
    FROM j
    """
    got = fact.drop("songplay_id").collect()
    assert_same_rows(got, duck_connection(root).execute(sql).fetchall())
    assert fact.select("songplay_id").distinct().count() == fact.count()


def test_immigration_checks_match_sql(spark, tmp_path):
    from starforge.jobs.immigration import LAKE_CHECKS_SQL, run_immigration_lake

    root = os.path.join(DATA_DIR, "odd")
    got = run_immigration_lake(spark, root, str(tmp_path / "lake")).collect()
    assert_same_rows(got, duck_connection(root).execute(LAKE_CHECKS_SQL).fetchall())


def test_distinct_listeners_report_agrees_with_pandas(spark):
    root = os.path.join(DATA_DIR, "odd")
    ev = pd.read_parquet(os.path.join(root, "log_events.parquet"))
    p = ev[(ev.page == "NextSong") & ev.ts.notna()]
    t = pd.to_datetime(p.ts, unit="ms")
    users = p.userId.where(p.userId != "")
    grouped = pd.DataFrame({"w": t.dt.strftime("%a"), "h": t.dt.hour, "l": p.level, "u": users}).groupby(
        ["w", "h", "l"], dropna=False
    )
    expected = [(w, int(h), l, len(g), g.u.nunique()) for (w, h, l), g in grouped]
    assert_same_rows(music.plays_by_weekday_hour(spark, root).collect(), expected)


def _to_int(text, bits):
    if text is None:
        return None
    t = text.strip()
    if not t.lstrip("+-").isdigit():
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
