"""The keyed star keeps its rows while its loads move as little as they can."""

from __future__ import annotations

from datetime import datetime, timezone

from starforge.functions import keys
from starforge.jobs import keyed
from starforge.plans import star
from starforge.schemas import LOG_EVENT
from starforge.session import materialize, prepare, scratch_path

SONGS = "title string, artist_name string, duration double, song_id string, artist_id string"


def _events(spark, rows):
    """Log events made up for the test; fields that a row leaves out are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in LOG_EVENT.names) for row in rows], LOG_EVENT)


def _millis(*parts):
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp() * 1000)


def test_time_batch_has_one_row_a_second_with_the_first_plays_parts(spark):
    eleven = _millis(2018, 11, 5, 11)
    times = [eleven + 200, eleven - 400, eleven - 400, eleven + 7000, None]
    events = _events(prepare(spark), [{"ts": t, "page": "NextSong", "userId": "8"} for t in times] + [{"ts": eleven - 500, "page": "Home"}])
    rows = keyed._time_batch(events).drop("_o").collect()
    assert sorted(map(tuple, rows)) == [
        (eleven // 1000, 10, 5, 45, 11, 2018, "0"),
        (eleven // 1000 + 7, 11, 5, 45, 11, 2018, "0"),
    ]
    output = scratch_path(spark, "time")
    keyed.load_logs(spark, events, spark.createDataFrame([], SONGS), output, "a")
    assert sorted(map(tuple, spark.read.parquet(f"{output}/time").collect())) == sorted(map(tuple, rows))


def test_plays_are_numbered_before_their_songs_are_looked_up(spark, monkeypatch):
    """Fields that only decide the order are neither stored nor shuffled for the lookup."""
    stored = []
    monkeypatch.setattr(keys, "materialize", lambda df, label: stored.append(df) or materialize(df, label))
    play = {"ts": 1500, "sessionId": 1, "itemInSession": 0, "page": "NextSong", "userId": "8", "song": "S", "artist": "A", "length": 2.0}
    rows = [
        play | {"ts": None, "level": "no time"},
        play | {"level": "no agent"},
        play | {"userAgent": "b", "level": "no agent"},
        play | {"auth": "x", "userId": "", "level": "auth"},
        play | {"auth": "x", "userId": "", "level": "auth"},
        play | {"itemInSession": None, "level": "no item"},
        play | {"ts": 1499, "song": None, "level": "first"},
        play | {"page": "Home"},
    ]
    songs = spark.createDataFrame([("S", "A", 2.0, "s2", "a2"), ("S", "A", 2.0, "s1", "a1"), (None, "A", 2.0, "s0", "a0")], SONGS)
    fact = star.fact_keyed(_events(prepare(spark), rows), songs, start=10)
    assert fact.columns == star.FACT_COLUMNS
    got = sorted((r.songplay_id, r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.user_agent) for r in fact.collect())
    assert got == [
        (11, 1, 8, "first", None, None, None),
        (12, 2, None, "auth", "s1", "a1", None),
        (13, 2, None, "auth", "s1", "a1", None),
        (14, 2, 8, "no agent", "s1", "a1", "b"),
        (15, 2, 8, "no agent", "s1", "a1", None),
        (16, 2, 8, "no item", "s1", "a1", None),
        (17, None, 8, "no time", "s1", "a1", None),
    ]
    assert len(stored) == 1 and not {"_o", "auth", "itemInSession", "registration"} & {*stored[0].columns}
    assert "Join" not in stored[0]._jdf.queryExecution().optimizedPlan().toString()
