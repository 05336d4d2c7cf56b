"""Distributed ingest of SAS7BDAT files into a Parquet staging table.

Tasks decode whole files in row chunks, from the bytes that Spark's ``binaryFile``
source read, so files may lie in any store.  A file that breaks off must leave no
rows, but whether it does is known only at its end.  So every file ends with a
status row, and only files whose status is good are staged.  Each file is one
batch of the staging table: ingesting it again replaces it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import materialize
from starforge.sinks.files import read_or_empty, stage_batches
from starforge.sources.json_lines import relative_name

SOURCE_COLUMN = "source_file"
STATUS_COLUMN = "decoding_status"
COMPLETE = "complete"

# Decoder: bytes of a file -> pandas frames of at most a chunk of rows each; raises when the file is broken.
Decoder = Callable[[bytes, int], Iterator[pd.DataFrame]]


def decode_sas(content: bytes, chunk_rows: int) -> Iterator[pd.DataFrame]:
    """The rows of one Latin-1 SAS7BDAT file, down to the last one it declares."""
    with pd.read_sas(io.BytesIO(content), format="sas7bdat", chunksize=chunk_rows, encoding="ISO-8859-1") as reader:
        rows = 0
        for chunk in reader:
            rows += len(chunk)
            yield chunk
        if rows != reader.row_count:
            raise ValueError(f"{rows} of {reader.row_count} rows found")


def read_sas_files(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` as (file_name, content), the name relative to ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.sas7bdat").load(path)
    return files.select(relative_name(F.col("path"), path.rstrip("/")).alias("file_name"), "content")


def decode_files(
    files: DataFrame, schema: T.StructType, decoder: Decoder = decode_sas, chunk_rows: int = 100_000
) -> DataFrame:
    """Rows of all files ``(file_name, content)`` with their source, and one status row per file.

    Columns are matched by name: others are ignored, missing ones are null.  Missing
    numbers and blank texts are null.  The status, null in all other rows, is
    ``complete`` or what is wrong with the file.
    """
    added = [T.StructField(SOURCE_COLUMN, T.StringType()), T.StructField(STATUS_COLUMN, T.StringType())]
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                status = COMPLETE
                try:
                    for chunk in decoder(content, chunk_rows):
                        frame = chunk.reindex(columns=schema.names)
                        for column in texts:
                            text = frame[column].astype(object).str.rstrip(" ")
                            frame[column] = text.where(text != "", None)
                        yield frame.assign(**{SOURCE_COLUMN: name, STATUS_COLUMN: None})
                except Exception as problem:  # a broken file can fail anywhere in the decoder
                    status = f"{type(problem).__name__}: {problem}"
                end = {column: [None] for column in schema.names}
                yield pd.DataFrame(end | {SOURCE_COLUMN: [name], STATUS_COLUMN: [status]})

    # One file at a time in a task: a row holds a whole file.
    return files.select("file_name", "content").repartition("file_name").mapInPandas(run, T.StructType(schema.fields + added))


def ingest_sas(
    files: DataFrame,
    staging_path: str,
    schema: T.StructType,
    decoder: Decoder = decode_sas,
    chunk_rows: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """Stage the rows of all files that decode to their end, one batch per file.

    Returns the staging table and the other files as (file_name, problem).  ``files``
    holds (file_name, content), as ``read_sas_files`` gives them.
    """
    decoded = materialize(decode_files(files, schema, decoder, chunk_rows), "decoded-sas")
    ends = decoded.where(F.col(STATUS_COLUMN).isNotNull()).select(SOURCE_COLUMN, STATUS_COLUMN)
    complete = ends.where(F.col(STATUS_COLUMN) == COMPLETE).select(SOURCE_COLUMN)
    rows = decoded.where(F.col(STATUS_COLUMN).isNull()).drop(STATUS_COLUMN).join(complete, SOURCE_COLUMN, "left_semi")
    stage_batches(rows.select(*schema.names, SOURCE_COLUMN), staging_path, SOURCE_COLUMN)
    staged = T.StructType(schema.fields + [T.StructField(SOURCE_COLUMN, T.StringType())])
    problems = ends.where(F.col(STATUS_COLUMN) != COMPLETE).toDF("file_name", "problem")
    return read_or_empty(files.sparkSession, staging_path, staged), problems
