"""Loads from delivered files: CSV lines, JSON song files and the log files of run dates."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import types as T
from starforge.jobs.lake import run_lake_from_files

LINES = "file_name string, line_no long, line string"


def _folder(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{label}-")


def test_lake_from_song_and_log_files(spark):
    songs, logs, out = _folder("songs"), _folder("logs"), _folder("lake")
    song = '{"song_id": "S", "title": "T\\u00e9", "artist_id": "A", "artist_name": "N", "duration": 2.5, "year": "1999"%s}'
    for name, text in {"a.json": "\n" + song % ',\n "extra": 1' + "\n", "b.json": (song % "")[:-5], "c.json": (song % "") * 2}.items():
        with open(f"{songs}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    play = '{"page": "NextSong", "song": "Té", "artist": "N", "length": 2.5, "ts": %s, "userId": "1", "sessionId": 1}'
    with open(f"{logs}/d.json", "w", encoding="utf-8") as file:
        file.write("\n".join([play % 1541000000000, play % "null", '{"cut']))
    rows = run_lake_from_files(spark, songs, logs, out).collect()
    assert [(r.song_id, r.artist_id, r.year) for r in rows] == [("S", "A", 2018)]
    assert sorted(r.file_name for r in spark.read.parquet(f"{out}/unreadable/song_files").collect()) == ["b.json", "c.json"]
    assert [r.line_no for r in spark.read.parquet(f"{out}/unreadable/log_lines").collect()] == [3]
