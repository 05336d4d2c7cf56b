"""Streams of arriving log files and the incremental loads built on them.

Each source file is one JSON Lines log file.  The file source's checkpoint
records which files were taken, so a restarted query neither skips nor reloads a
file; every batch writes its output under its batch id with dynamic partition
overwrite, so a retried batch replaces its own output and nothing else.
Dimensions append the rows of keys they do not hold yet, so a retried batch
adds nothing twice.  Users and hourly counts
keep what each batch adds, under its batch id, and are put together when read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import time as tf
from starforge.jobs.common import append_sorted, stored, stored_near
from starforge.operators.merge import new_key_rows
from starforge.plans import star
from starforge.plans.checked import time_distinct_from_fact
from starforge.plans.events import plays
from starforge.plans.logfiles import RUN_DATE_TEMPLATE
from starforge.schemas import LOG_EVENT_FIELDS
from starforge.session import checkpoint_root, prepare
from starforge.sinks.files import replace_table, stage_batches
from starforge.sources.files import templated_path
from starforge.sources.json_lines import number_lines, parse_log_lines, split_parsed, split_quarantine

BATCH = "batch_id"


def log_file_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, prefix: str = ""
) -> DataFrame:
    """A stream of (file_name, line_no, line) over JSON Lines files arriving under ``source``.

    With ``prefix`` only files whose name starts so are listed and read.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{source}/{prefix}*" if prefix else source).select(F.col("_metadata.file_path").alias("_path"), "value")
    return number_lines(files, source)


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Good records and bad lines of a batch, kept while its outputs are written, so that files are read and parsed once."""
    parsed = parse_log_lines(lines).persist()
    try:
        yield split_parsed(parsed)
    finally:
        parsed.unpersist()


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("long"))


# ----------------------------------------------------------- quarantine


def quarantine_handler(output: str) -> Callable[[DataFrame, int], None]:
    """Per batch: good records to ``records``, bad lines to ``quarantine``."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        with parsed_once(lines) as (good, bad):
            stage_batches(_with_batch(good, batch_id), f"{output}/records", BATCH)
            stage_batches(_with_batch(bad, batch_id), f"{output}/quarantine", BATCH)

    return handle


def stream_quarantine(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse arriving log files; return all good records so far."""
    prepare(spark)
    run_to_end(log_file_stream(spark, source, max_files_per_trigger), quarantine_handler(output), checkpoint)
    return spark.read.parquet(f"{output}/records").drop(BATCH)


def stream_run_date(
    spark: SparkSession, source: str, output: str, checkpoint: str, run_date: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse the log files of one run date as they arrive; return all its good records so far.

    Files of other dates may lie in the same place; they are not opened.
    """
    prepare(spark)
    lines = log_file_stream(spark, source, max_files_per_trigger, templated_path(RUN_DATE_TEMPLATE, run_date))
    run_to_end(lines, quarantine_handler(output), checkpoint)
    none, _ = split_quarantine(spark.createDataFrame([], "file_name string, line_no long, line string"))
    return stored(spark, f"{output}/records", none).select(*none.columns)


# ------------------------------------------------------------ users


USER_STATE_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def users_seen(events: DataFrame) -> DataFrame:
    """Per user: names from the first play and level from the last, with the places of both in event order."""
    rows = star.user_play_rows(events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull()))
    return rows.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), "_o").alias("names"),
        F.min("_o").alias("first"),
        F.max_by("level", "_o").alias("level"),
        F.max("_o").alias("last"),
    )


def users_handler(output: str) -> Callable[[DataFrame, int], None]:
    """Write the users seen in a batch under the batch's id.

    No earlier file is touched, so a batch that breaks off loses no user and its
    retry replaces what it left.
    """

    def handle(events: DataFrame, batch_id: int) -> None:
        stage_batches(_with_batch(users_seen(events), batch_id), f"{output}/users_seen", BATCH)

    return handle


def current_users(batches: DataFrame) -> DataFrame:
    """The current users: names from the first play of all batches, level from the last.

    Files arriving late, with older plays, still move a user's first play back.
    """
    users = batches.groupBy("user_id").agg(F.min_by("names", "first").alias("names"), F.max_by("level", "last").alias("level"))
    return users.select("user_id", "names.*", "level")


def stream_users_current(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the one-row-per-user table current as log files arrive; return it."""
    prepare(spark)
    good, _ = split_quarantine(log_file_stream(spark, source, max_files_per_trigger))
    run_to_end(good, users_handler(output), checkpoint)
    return current_users(spark.read.parquet(f"{output}/users_seen")).select(*USER_STATE_COLUMNS)


# ----------------------------------------------------------- hourly plays


def hourly_user_plays(events: DataFrame) -> DataFrame:
    """Plays per UTC hour and user ('' for no user)."""
    p = plays(events).where(F.col("ts").isNotNull())
    return p.groupBy(
        F.date_trunc("hour", tf.millis_to_timestamp("ts")).alias("hour_start"),
        F.coalesce(F.col("userId"), F.lit("")).alias("user_key"),
    ).agg(F.count(F.lit(1)).alias("plays"))


def hourly_handler(output: str) -> Callable[[DataFrame, int], None]:
    """Write the (hour, user) counts of a batch's own plays under the batch's id.

    The stream keeps no state: a key's count is the sum over its batches, and a
    batch costs its own size.
    """

    def handle(events: DataFrame, batch_id: int) -> None:
        stage_batches(_with_batch(hourly_user_plays(events), batch_id), f"{output}/hour_user_plays", BATCH)

    return handle


def hour_user_counts(batches: DataFrame) -> DataFrame:
    """The current (hour, user) counts: each key's plays over all batches."""
    return batches.groupBy("hour_start", "user_key").agg(F.sum("plays").alias("plays"))


def compact_hour_user_counts(spark: SparkSession, output: str) -> DataFrame:
    """Fold the per-batch counts into one current (hour, user) table.

    The stream keeps writing counts under new batch ids; a compaction between
    runs bounds how many files a reader has to merge.  The result is written
    beside them and returned read back.
    """
    current = hour_user_counts(spark.read.parquet(f"{output}/hour_user_plays"))
    replace_table(current, f"{output}/hour_user_current")
    return spark.read.parquet(f"{output}/hour_user_current")


def plays_per_hour(hour_user: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour from the (hour, user) table."""
    return hour_user.groupBy("hour_start").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count_if(F.col("user_key") != "").alias("listeners"),
    )


def stream_plays_per_hour(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count plays and listeners per event-time hour as log files arrive; return the counts.

    Events count in their own hour however late they arrive.
    """
    prepare(spark)
    good, _ = split_quarantine(log_file_stream(spark, source, max_files_per_trigger))
    run_to_end(good, hourly_handler(output), checkpoint)
    return plays_per_hour(hour_user_counts(spark.read.parquet(f"{output}/hour_user_plays")))


# ------------------------------------------------------------ star load


EVENT_DIMENSION_KEYS = {"users": ["user_id"], "time": ["start_time"]}
CATALOGUE_DIMENSION_KEYS = {"songs": ["song_id"], "artists": ["artist_id"]}


def load_catalogue_dimensions(songs: DataFrame, output: str) -> None:
    """Songs and artists: new keys of the catalogue, appended once per run, not per batch."""
    spark = songs.sparkSession
    dims = {"songs": star.dim_songs(songs), "artists": star.dim_artists(songs)}
    for name, keys in CATALOGUE_DIMENSION_KEYS.items():
        target = f"{output}/{name}"
        append_sorted(new_key_rows(stored_near(spark, target, dims[name], keys), dims[name], keys), target, keys)


def star_handler(songs: DataFrame, output: str) -> Callable[[DataFrame, int], None]:
    """Per batch: quarantine bad lines, write the batch's songplays under its id,
    then merge users and time by key."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        with parsed_once(lines) as (good, bad):
            stage_batches(_with_batch(bad, batch_id), f"{output}/quarantine", BATCH)
            events = good.select(*LOG_EVENT_FIELDS)
            fact = star.fact_hashed(events, songs)
            stage_batches(_with_batch(fact, batch_id), f"{output}/songplays", BATCH)
            batch_fact = spark.read.parquet(f"{output}/songplays").where(F.col(BATCH) == batch_id).drop(BATCH)
            dims = {
                "users": star.users_distinct(events, plays_only=True),
                "time": time_distinct_from_fact(batch_fact),
            }
            for name, keys in EVENT_DIMENSION_KEYS.items():
                target = f"{output}/{name}"
                append_sorted(new_key_rows(stored_near(spark, target, dims[name], keys), dims[name], keys), target, keys)

    return handle


def stream_star_load(
    spark: SparkSession,
    source: str,
    songs: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load newly arrived log files into the star; return all songplays so far."""
    prepare(spark)
    checkpoint_root(spark)
    load_catalogue_dimensions(songs, output)
    # Every batch joins its plays to the catalogue: keep the join columns cached
    # for the run instead of reading the catalogue again per batch.
    lookup = songs.select("song_id", "artist_id", "title", "artist_name", "duration").persist()
    try:
        run_to_end(log_file_stream(spark, source, max_files_per_trigger), star_handler(lookup, output), checkpoint)
    finally:
        lookup.unpersist()
    return spark.read.parquet(f"{output}/songplays").drop(BATCH)

