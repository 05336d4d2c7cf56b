"""Staging loads: conform raw inputs to the staging tables' types, set aside the
rows or lines that break record rules, and report what was skipped.

Every staging and quarantine table is replaced on each run, never appended to,
so a rerun leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import tables
from starforge.functions.conform import conform
from starforge.jobs.common import read_events, read_songs
from starforge.operators.quality import union_reports
from starforge.plans import immigration as im
from starforge.plans.music import validate_events
from starforge.schemas import EVENT_JSON_PATHS, STAGING_EVENTS, STAGING_EVENTS_BY_PATH, STAGING_SONGS
from starforge.session import prepare, scratch_path
from starforge.sinks.files import write_overwrite
from starforge.sources.json_lines import bind_json_keys, extract_json_paths, split_quarantine


def stage_events(spark: SparkSession, log_input: str, output: str) -> DataFrame:
    """Replace the events staging table with every log event, typed; return it read back."""
    prepare(spark)
    write_overwrite(conform(read_events(spark, log_input), STAGING_EVENTS), f"{output}/staging_events")
    return spark.read.parquet(f"{output}/staging_events")


def stage_songs(spark: SparkSession, song_input: str, output: str) -> DataFrame:
    """Replace the songs staging table with every song record, typed; return it read back."""
    prepare(spark)
    write_overwrite(conform(read_songs(spark, song_input), STAGING_SONGS), f"{output}/staging_songs")
    return spark.read.parquet(f"{output}/staging_songs")


def stage_valid_events(spark: SparkSession, log_input: str, output: str) -> DataFrame:
    """Passing events to staging, breaking ones (with their reason) to quarantine;
    return the quarantine read back."""
    prepare(spark)
    good, bad = validate_events(read_events(spark, log_input))
    write_overwrite(conform(good, STAGING_EVENTS), f"{output}/staging_events")
    write_overwrite(bad, f"{output}/quarantine_events")
    return spark.read.parquet(f"{output}/quarantine_events")


def stage_log_lines(spark: SparkSession, lines_input: str, output: str) -> DataFrame:
    """Good log lines as typed records, bad lines (file, line number, raw text) to
    quarantine; return the records read back."""
    prepare(spark)
    good, bad = split_quarantine(spark.read.parquet(lines_input))
    write_overwrite(good, f"{output}/log_records")
    write_overwrite(bad, f"{output}/quarantine_lines")
    return spark.read.parquet(f"{output}/log_records")


def copy_log_lines(spark: SparkSession, lines_input: str, output: str) -> DataFrame:
    """Bulk-load log lines through the event JSON paths into a replaced staging
    table, report loaded and skipped line counts in ``load_report`` as
    (measure, lines) rows, and return the staging table read back."""
    prepare(spark)
    loaded, skipped = extract_json_paths(spark.read.parquet(lines_input), EVENT_JSON_PATHS, STAGING_EVENTS_BY_PATH)
    write_overwrite(loaded, f"{output}/staging_events")
    staged = spark.read.parquet(f"{output}/staging_events")
    report = staged.agg(F.lit("loaded_lines").alias("measure"), F.count(F.lit(1)).alias("lines")).unionByName(
        skipped.agg(F.lit("skipped_lines").alias("measure"), F.count(F.lit(1)).alias("lines"))
    )
    write_overwrite(report, f"{output}/load_report")
    return staged


def copy_song_files(files: DataFrame, output: str) -> DataFrame:
    """Bulk-load delivered song files ``(file_name, text)`` into a replaced staging table.

    Malformed files are kept as they are, ``load_report`` gives the number of loaded
    and malformed files, and the staging table is returned read back.
    """
    spark = prepare(files.sparkSession)
    columns = T.StructType(sorted(STAGING_SONGS.fields, key=lambda field: field.name))
    loaded, malformed = bind_json_keys(files.select("file_name", "text"), columns, keep=["file_name"])
    write_overwrite(loaded, f"{output}/staging_songs")
    write_overwrite(malformed, f"{output}/malformed_files")
    counts = [
        spark.read.parquet(f"{output}/{table}").agg(F.lit(measure).alias("measure"), F.count(F.lit(1)).alias("files"))
        for measure, table in (("loaded_files", "staging_songs"), ("malformed_files", "malformed_files"))
    ]
    write_overwrite(union_reports(counts), f"{output}/load_report")
    return spark.read.parquet(f"{output}/staging_songs")


def quarantine_arrivals(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Every cleaned arrival to the fact table, each broken rule (cic_id, reason) to
    quarantine; return the quarantine read back."""
    prepare(spark)
    arrivals = im.clean_arrivals_with_raw_dates(tables.load(spark, root, "arrivals"))
    write_overwrite(arrivals.drop("dtaddto_raw"), f"{output}/immi_fact")
    reasons = im.validate_arrivals(arrivals, tables.load(spark, root, "code_labels"))
    write_overwrite(reasons, f"{output}/quarantine_arrivals")
    return spark.read.parquet(f"{output}/quarantine_arrivals")


# --------------------------------------------------------------- named queries


def stage_log_events(spark: SparkSession, root: str) -> DataFrame:
    return stage_events(spark, tables.table_path(root, "log_events"), scratch_path(spark, "staging"))


def stage_song_records(spark: SparkSession, root: str) -> DataFrame:
    return stage_songs(spark, tables.table_path(root, "song_records"), scratch_path(spark, "staging"))


def log_events_validation(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "validation")
    q = stage_valid_events(spark, tables.table_path(root, "log_events"), out)
    return q.select("sessionId", "itemInSession", "ts", "userId", "page", "reason")


def log_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return stage_log_lines(spark, tables.table_path(root, "log_lines"), scratch_path(spark, "lines"))


def log_lines_json_paths(spark: SparkSession, root: str) -> DataFrame:
    return copy_log_lines(spark, tables.table_path(root, "log_lines"), scratch_path(spark, "copy"))


def song_files_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    return copy_song_files(tables.load(spark, root, "song_files"), scratch_path(spark, "song-files"))


def arrivals_validation(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_arrivals(spark, root, scratch_path(spark, "arrivals-validation"))
