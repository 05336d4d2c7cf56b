"""Reports without exact reference SQL, checked against brute force or their stated bounds."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge import tables
from starforge.plans import checked, music
from starforge.plans.warehouse import Star
from tests.conftest import DATA_DIR

ORDER = ["ts", "sessionId", "itemInSession"]


def _events_pd(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "log_events.parquet"))


def _plays_pd(root: str) -> pd.DataFrame:
    ev = _events_pd(root)
    p = ev[(ev.page == "NextSong") & (ev.userId != "") & ev.userId.notna()].copy()
    p["user_id"] = pd.to_numeric(p.userId, errors="coerce")
    return p.sort_values(ORDER, kind="mergesort")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_changes_match_a_sequential_scan(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    p = _plays_pd(root)
    p = p[p.ts.notna()]
    expected = []
    for uid, g in p.groupby("userId", sort=False):
        prev = None
        for ts, level in zip(g.ts, g.level):
            if prev is not None and level != prev:
                expected.append((int(uid) if uid.isdigit() else None, int(ts), prev, level))
            prev = level
    got = [
        (r.user_id, int(r.changed_at.timestamp() * 1000 + 0.5), r.from_level, r.to_level)
        for r in music.level_changes_query(spark, root).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_level_history_ends_with_current_users(spark):
    root = os.path.join(DATA_DIR, "sf0.01")
    hist = music.user_level_history_query(spark, root)
    last = hist.where(F.col("as_of") == hist.agg(F.max("as_of")).scalar()).drop("as_of")
    current = music.users_current(spark, root)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, current.collect()))
    # one row per user and day from the user's first play day to the last day
    p = _plays_pd(root)
    p["day"] = pd.to_datetime(p.ts, unit="ms").dt.date
    first = p.groupby("user_id").day.min()
    last_day = p.day.max()
    expected_rows = sum((last_day - d).days + 1 for d in first)
    assert hist.count() == expected_rows


def test_listener_estimates_within_five_percent(spark):
    root = os.path.join(DATA_DIR, "sf0.01")
    est = {(r.song, r.artist): r.listeners_estimate for r in music.approx_listeners_per_song(spark, root).collect()}
    ev = _events_pd(root)
    p = ev[(ev.page == "NextSong") & ev.song.notna() & ev.artist.notna()]
    exact = p.assign(u=p.userId.where(p.userId != "")).groupby(["song", "artist"]).u.nunique()
    assert set(est) == set(exact.index)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_session_quantiles_within_rank_bounds(spark):
    root = os.path.join(DATA_DIR, "sf0.01")
    row = music.approx_session_length_quantiles(spark, root).first()
    ev = _events_pd(root)
    counts = sorted((ev.page == "NextSong").groupby(ev.sessionId).sum().astype(int).tolist())
    n = len(counts)
    for qv, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = counts.index(value)
        hi = len(counts) - counts[::-1].index(value) - 1
        assert lo - 0.01 * n <= qv * n <= hi + 1 + 0.01 * n


def test_constraint_checks_fail_on_bad_rows(spark):
    songplays = spark.createDataFrame(
        [("k1", 1, "s1", "a1", 1), ("k1", 2, "s9", "a1", None), (None, 9, None, None, 2)],
        "songplay_id string, user_id int, song_id string, artist_id string, start_time int",
    )
    star = Star(
        songplays=songplays,
        users=spark.createDataFrame([(1,), (1,)], "user_id int"),
        songs=spark.createDataFrame([("s1",)], "song_id string"),
        artists=spark.createDataFrame([("a1",), (None,)], "artist_id string"),
        time=spark.createDataFrame([(1,), (2,)], "start_time int"),
    )
    report = {(r.table_name, r.check_name): (r.observed, r.passed) for r in checked.star_constraints(star).collect()}
    assert report[("songplays", "key_unique")] == (3 - 1 + 1, False)
    assert report[("users", "key_unique")] == (1, False)
    assert report[("artists", "key_unique")] == (2 - 1 + 1, False)
    assert report[("time", "key_unique")] == (0, True)
    assert report[("songplays", "start_time_not_null")] == (1, False)
    assert report[("songplays", "user_ref")] == (2, False)
    assert report[("songplays", "song_ref")] == (1, False)
    assert report[("songplays", "artist_ref")] == (0, True)
    assert len(report) == 9


def test_top_songs_break_ties_by_name(spark):
    from starforge.plans.warehouse import top_songs_by_location

    fact = spark.createDataFrame(
        [(1, "s1", "X, PA"), (2, "s2", "X, PA"), (3, "s3", "X, NY-NJ-PA"), (4, "s3", "X, pa"), (5, "s1", "X, PA-NJ")],
        "start_time int, song_id string, location string",
    )
    songs = spark.createDataFrame([("s1", "b", "a1"), ("s2", "a", "a1"), ("s3", "c", "a2")], "song_id string, title string, artist_id string")
    artists = spark.createDataFrame([("a1", "Art"), ("a2", "Zed"), ("a2", "Zed2")], "artist_id string, name string")
    star = Star(fact, None, songs, artists, None)
    got = [tuple(r) for r in top_songs_by_location(star, "%PA", 10).collect()]
    assert got == [("a", "Art", 1), ("b", "Art", 1), ("c", "Zed", 1), ("c", "Zed2", 1)]
    assert [tuple(r) for r in top_songs_by_location(star, "%PA", 2).collect()] == got[:2]


def test_songs_load_tables_exist(spark):
    root = os.path.join(DATA_DIR, "sf0.001")
    assert tables.load(spark, root, "song_records").count() > 0
