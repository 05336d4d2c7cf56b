"""Listening reports on small made-up inputs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from starforge.plans.listening import nearest_titles, played_together

SONGS = [("S1", "Blue Moon", "Ána"), ("S2", "Blue Noon", "Ána"), ("S0", "Red Sun", "ána "), ("S3", "Blue Moon", "Bo")]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_nearest_title_among_the_artists_songs(spark):
    songs = spark.createDataFrame(SONGS, "song_id string, title string, artist_name string")
    played = [("blue moon ", "Ána", 3), ("Blué Loon", " ÁNA", 1), ("Blue Moon", "Cy", 2), ("", "Bo", 4)]
    unmatched = spark.createDataFrame(played, "song string, artist string, plays long")
    expected = []
    for song, artist, plays in played:
        same = [s for s in SONGS if s[2].strip().lower() == artist.strip().lower()]
        if same:
            distance, song_id, title = min((_edits(song.strip().lower(), s[1].lower()), s[0], s[1]) for s in same)
            expected.append((song, artist, song_id, title, distance, plays))
    assert sorted(map(tuple, nearest_titles(unmatched, songs).collect())) == sorted(expected)


def test_songs_together_shuffle_no_pairs(spark):
    """Sessions of 40 songs hold 1,560 ordered pairs each; what is shuffled is their songs' lists."""
    heard = {session: [(f"song {(session * 7 + n) % 60:02}", "Ána" if n % 2 else "Bo") for n in range(40)] for session in range(6)}
    rows = [("NextSong", session, *song) for session, songs in heard.items() for song in songs + songs[:3]]
    rows += [("NextSong", 0, None, "Bo"), ("NextSong", 0, "x", None), ("NextSong", None, "x", "Bo"), ("Home", 0, "x", "Bo")]
    result = played_together(spark.createDataFrame(rows, "page string, sessionId long, song string, artist string"), top=3)
    shared = Counter(pair for songs in heard.values() for pair in permutations(set(songs), 2))
    expected = []
    for one in {song for songs in heard.values() for song in songs}:
        ranked = sorted((-count, other) for (song, other), count in shared.items() if song == one)[:3]
        expected += [(*one, rank, *other, -count) for rank, (count, other) in enumerate(ranked, 1)]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    # The counts of pairs are final where they are built: no shuffle is keyed by a pair.
    assert not re.search(r"hashpartitioning\(one#\w+, two#", result._jdf.queryExecution().executedPlan().toString())
