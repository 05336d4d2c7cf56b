"""SAS files of arrivals, decoded from the bytes as delivered."""

import base64
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.immigration import arrivals_from_sas, run_arrivals_from_sas, run_immigration_lake, stage_sas_arrivals
from starforge.plans.immigration import clean_arrivals
from starforge.schemas import RAW_ARRIVALS
from starforge.session import scratch_path
from starforge.sources.sas import decode_files
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def folder(spark, sf01):
    """The delivered files as a folder, decoded here one by one for comparison."""
    made = tempfile.mkdtemp(prefix="sas-")
    frames = []
    for row in tables.load(spark, sf01, "sas_files").collect():
        path = os.path.join(made, os.path.basename(row.file_name))
        with open(path, "wb") as file:
            file.write(base64.b64decode(row.content))
        if "_try_" not in row.file_name:
            frames.append(pd.read_sas(path, encoding="ISO-8859-1").reindex(columns=RAW_ARRIVALS.names))
    records = pd.concat(frames).astype(object)
    return made, spark.createDataFrame(records.where(records.notna(), None).values.tolist(), RAW_ARRIVALS)


def test_fact_from_folder_and_from_table(spark, sf01, folder):
    path, records = folder
    expected = clean_arrivals(records).collect()
    assert len(expected) > 300
    output = scratch_path(spark, "sas")
    assert_same_rows(run_arrivals_from_sas(spark, path, output).collect(), expected)
    assert_same_rows(arrivals_from_sas(spark, sf01).collect(), expected)
    unreadable = spark.read.parquet(f"{output}/unreadable_files").collect()
    assert [r.file_name for r in unreadable] == ["i94_feb16_00000_try_sub.sas7bdat"] and unreadable[0].problem
    report = run_immigration_lake(spark, sf01, scratch_path(spark, "sas-lake"), path)
    assert report.where("table_name = 'immi_fact' AND check_name = 'has_rows'").first().observed == len(expected)


def test_redelivered_file_replaces_its_rows(spark, sf01):
    files = tables.load(spark, sf01, "sas_files").select("file_name", F.unbase64("content").alias("content"))
    january = files.where(F.col("file_name").contains("jan16"))
    output = scratch_path(spark, "sas")
    first = sorted(map(str, stage_sas_arrivals(january, output).collect()))
    assert sorted(map(str, stage_sas_arrivals(january, output).collect())) == first
    assert stage_sas_arrivals(files.where(F.col("file_name").contains("dec16")), output).count() > len(first)


def test_file_that_breaks_off_leaves_no_rows(spark):
    def decoder(content, chunk_rows):
        # Made up for the test: blank and missing values, then a file that ends too early.
        yield pd.DataFrame({"i94port": ["NYC  ", "   ", None], "cicid": [1.0, None, 3.0], "other": [1, 2, 3]})
        if content == b"short":
            raise ValueError("breaks off")

    files = spark.createDataFrame([("good", b"all"), ("bad", b"short")], "file_name string, content binary")
    rows = decode_files(files, RAW_ARRIVALS, decoder).where("source_file = 'good' AND decoding_status IS NULL")
    assert sorted(map(tuple, rows.select("cicid", "i94port").collect()), key=repr) == [(1.0, "NYC"), (3.0, None), (None, None)]
    status = decode_files(files, RAW_ARRIVALS, decoder).where("decoding_status IS NOT NULL")
    assert {(r.source_file, r.decoding_status) for r in status.collect()} == {("good", "complete"), ("bad", "ValueError: breaks off")}


def test_no_files(spark, sf01):
    files = tables.load(spark, sf01, "sas_files").limit(0).withColumn("content", F.unbase64("content"))
    assert stage_sas_arrivals(files, scratch_path(spark, "sas")).count() == 0
