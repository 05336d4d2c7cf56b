"""Lake star build: rebuild five Parquet tables from song and log inputs.

Every table is replaced on each run.  Songs are partitioned by year, time and
songplays by year and month, so reports over a period prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.common import read_events, read_songs
from starforge.plans import star
from starforge.schemas import LOG_EVENT_FIELDS
from starforge.session import prepare, scratch_path
from starforge.sinks.files import write_overwrite, write_partitioned
from starforge.sources.json_lines import read_lines_with_numbers, read_text_files, split_quarantine, split_song_files


def run_lake_star(spark: SparkSession, song_input: str, log_input: str, output: str) -> DataFrame:
    """Write songs, artists, users, time and songplays under ``output``; return songplays."""
    prepare(spark)
    return write_lake_star(read_songs(spark, song_input), read_events(spark, log_input), output)


def write_lake_star(songs: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """Replace the five tables with those of these records; return songplays."""
    write_partitioned(star.dim_songs(songs), f"{output}/songs", ["year"])
    write_overwrite(star.dim_artists(songs), f"{output}/artists")
    write_overwrite(star.users_distinct(events, plays_only=True), f"{output}/users")
    write_partitioned(star.time_lake(events), f"{output}/time", ["year", "month"])
    write_partitioned(star.fact_lake(events, songs), f"{output}/songplays", ["year", "month"])
    return songs.sparkSession.read.parquet(f"{output}/songplays")


def load_delivered_files(song_files: DataFrame, log_lines: DataFrame, output: str) -> DataFrame:
    """Build the lake from the text of JSON song files and JSON Lines log files.

    Unreadable song files and log lines are kept under ``output/unreadable``.  The
    parsed records are stored once, because every table reads them.  Plays without
    a time are left out.
    """
    spark = prepare(song_files.sparkSession)
    songs, bad_files = split_song_files(song_files)
    events, bad_lines = split_quarantine(log_lines)
    write_overwrite(bad_files, f"{output}/unreadable/song_files")
    write_overwrite(bad_lines, f"{output}/unreadable/log_lines")
    write_overwrite(songs, f"{output}/records/songs")
    write_overwrite(events.where(F.col("ts").isNotNull()), f"{output}/records/events", LOG_EVENT_FIELDS)
    return run_lake_star(spark, f"{output}/records/songs", f"{output}/records/events", output)


def run_lake_from_files(spark: SparkSession, song_folder: str, log_folder: str, output: str) -> DataFrame:
    """Build the lake from folders of delivered song and log files."""
    return load_delivered_files(read_text_files(spark, song_folder), read_lines_with_numbers(spark, log_folder), output)


def lake_star_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake from the delivered texts in ``root`` into a fresh location."""
    files, lines = tables.load(spark, root, "song_files"), tables.load(spark, root, "log_lines")
    return load_delivered_files(files, lines, scratch_path(spark, "lake-files"))


def lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the lake build over the raw tables in ``root`` into a fresh location."""
    return run_lake_star(
        spark, tables.table_path(root, "song_records"), tables.table_path(root, "log_events"), scratch_path(spark, "lake")
    )
