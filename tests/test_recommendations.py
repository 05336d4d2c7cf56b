"""Recommendations on made-up listeners, and against plain popularity on held-out plays."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from starforge.plans.recommendations import LEARN_BEFORE_MS, best_new_songs, recommend_songs, song_recommendations

EVENT = "page string, userId string, song string, artist string, ts long"


def test_listeners_get_new_songs_of_their_own_taste(spark):
    # Two circles of listeners; everyone has yet to hear two songs of their circle's eight.
    plays = [
        ("NextSong", f"{circle}{n}", f"{circle} song {s}", circle, 1)
        for circle in ("folk", "punk")
        for n in range(8)
        for s in range(8)
        if s not in (n, (n + 1) % 8)
    ]
    left_out = [
        ("NextSong", None, "x", "x", 1),
        ("NextSong", "", "x", "x", 1),
        ("NextSong", "folk0", None, "x", 1),
        ("Home", "folk0", "x", "x", 1),
        ("NextSong", "folk0", "x", "x", LEARN_BEFORE_MS),
        ("NextSong", "late", "folk song 1", "folk", None),
    ]
    rows = recommend_songs(spark.createDataFrame(plays + plays[:5] + left_out, EVENT)).collect()
    heard, got = defaultdict(set), defaultdict(list)
    for _, user, song, _, _ in plays:
        heard[user].add(song)
    for row in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        got[row.user_id].append(row)
    assert got.keys() == heard.keys()
    for user, given in got.items():
        # Ten songs are left of sixteen: the two of the own circle come first.
        assert [r.rank for r in given] == list(range(1, 11))
        assert not heard[user] & {r.song for r in given} and len({r.song for r in given}) == 10
        assert {r.artist for r in given[:2]} == {user[:4]}
        assert [r.score for r in given] == sorted((r.score for r in given), reverse=True)


def test_no_plays_give_no_recommendations(spark):
    result = recommend_songs(spark.createDataFrame([], EVENT))
    assert result.collect() == [] and result.columns == ["user_id", "rank", "song", "artist", "score"]


def test_hits_compare_with_popularity(spark, sf01):
    """Among plays after the learning period, at least half as many hits as the most played new songs reach."""
    plays = (
        spark.read.parquet(f"{sf01}/log_events.parquet")
        .where("page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND userId <> ''")
        .select("userId", F.struct("song", "artist").alias("what"), (F.col("ts") < LEARN_BEFORE_MS).alias("early"))
        .collect()
    )
    popularity, early, late = defaultdict(int), defaultdict(set), defaultdict(set)
    for row in plays:
        (early if row.early else late)[row.userId].add(tuple(row.what))
        popularity[tuple(row.what)] += row.early
    ranked = sorted((s for s, n in popularity.items() if n), key=lambda s: (-popularity[s], s))
    popular_hits = sum(len(late[u] & set([s for s in ranked if s not in known][:10])) for u, known in early.items())
    given = song_recommendations(spark, sf01).collect()
    assert len(given) == 10 * len(early)
    assert 2 * sum((r.song, r.artist) in late[r.user_id] for r in given) >= popular_hits


def test_songs_too_short_to_win_are_skipped_without_loss(spark):
    """Small blocks give the same best songs as scoring everything; one block is enough for most listeners."""
    rng = np.random.default_rng(3)
    tastes = rng.normal(size=(30, 4)).astype("float32")
    songs = (rng.normal(size=(60, 4)) * np.geomspace(1, 1e-4, 60)[:, None]).astype("float32")
    # One listener knows all songs but three, so no floor helps them.
    known = {(u, int(s)) for u in range(29) for s in rng.choice(60, 3, replace=False)} | {(29, s) for s in range(57)}
    factors = "id int, features array<float>"
    found = best_new_songs(
        spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(tastes)], factors),
        spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(songs)], factors),
        spark.createDataFrame(sorted(known), "listener long, song_no long"),
        top=2,
        block_size=15,
    ).collect()
    got = defaultdict(list)
    for row in found:
        got[row.listener].append((-row.rating, row.song_no))
    for u, taste in enumerate(tastes):
        scores = songs @ taste
        best = sorted((s for s in range(60) if (u, s) not in known), key=lambda s: -scores[s])[:2]
        assert [s for _, s in sorted(got[u])[:2]] == best
    assert sum(len(rows) == 2 for rows in got.values()) > 20
