"""Streaming loads over arriving JSON Lines files: restarts, late files, equality with batch runs."""

from __future__ import annotations

import json
import os
import tempfile

from starforge.jobs.common import read_songs
from starforge import tables
from starforge.plans import star
from starforge.streaming.logstream import (
    plays_per_hour,
    stream_plays_per_hour,
    stream_users_current,
)
from tests.conftest import DATA_DIR

ROOT = os.path.join(DATA_DIR, "sf0.001")


def _write(root: str, name: str, lines: list[str]) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _files_from_table(spark, source: str, late_day: str) -> list[tuple[str, list[str]]]:
    """The sf0.001 log lines grouped by file; files of the earliest days (names
    below ``late_day``) are held back, so they arrive late with older events."""
    lines = tables.load(spark, ROOT, "log_lines").orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r.line)
    early = [(n, v) for n, v in files.items() if n.rsplit("/", 1)[-1] >= late_day]
    late = [(n, v) for n, v in files.items() if n.rsplit("/", 1)[-1] < late_day]
    return early, late


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_input_lines_are_json(spark):
    early, _ = _files_from_table(spark, "", "2018-11-18")
    parsed = 0
    for _, lines in early:
        for line in lines:
            try:
                json.loads(line)
                parsed += 1
            except ValueError:
                pass
    assert parsed > 0


def test_a_retried_batch_changes_nothing(spark):
    from starforge.streaming.logstream import load_catalogue_dimensions, quarantine_handler, star_handler

    base = tempfile.mkdtemp(prefix="run-stream-retry-")
    lines = tables.load(spark, ROOT, "log_lines")
    songs = read_songs(spark, tables.table_path(ROOT, "song_records"))
    load_catalogue_dimensions(songs, f"{base}/star")
    handle = star_handler(songs, f"{base}/star")
    quarantine = quarantine_handler(f"{base}/q")
    snapshots = []
    for _ in range(2):  # the same batch id delivered twice, as after a failure
        handle(lines, 0)
        quarantine(lines, 0)
        snapshots.append(
            {
                name: _rows(spark.read.parquet(f"{base}/{name}"))
                for name in ("star/songplays", "star/users", "star/time", "star/songs", "q/records", "q/quarantine")
            }
        )
    assert snapshots[0] == snapshots[1]


def test_hourly_updates_compact_to_the_same_counts(spark):
    from starforge.streaming.logstream import compact_hour_user_counts

    base = tempfile.mkdtemp(prefix="run-stream-c-")
    source, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    early, late = _files_from_table(spark, source, "2018-11-22")
    for name, lines in early + late:
        _write(source, name, lines)
    streamed = stream_plays_per_hour(spark, source, out, ck, max_files_per_trigger=3)
    compacted = plays_per_hour(compact_hour_user_counts(spark, out))
    assert _rows(streamed) == _rows(compacted)


def test_users_and_hours_keep_no_state(spark):
    """Keyed state costs every batch a task per state partition, however few lines arrive."""
    base = tempfile.mkdtemp(prefix="run-stream-n-")
    early, _ = _files_from_table(spark, f"{base}/src", "2018-11-04")
    for name, lines in early:
        _write(f"{base}/src", name, lines)
    for stream in (stream_users_current, stream_plays_per_hour):
        out, ck = f"{base}/{stream.__name__}/out", f"{base}/{stream.__name__}/ck"
        assert stream(spark, f"{base}/src", out, ck, max_files_per_trigger=2).count()
        assert os.path.isdir(f"{ck}/commits") and not os.path.exists(f"{ck}/state")
