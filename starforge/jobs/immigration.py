"""Immigration lake build: ingest, clean, write four tables, read them back and
report checks.

Raw arrivals are staged as Parquet before cleaning, so the expensive decode of
the delivered files happens once; the four tables are written in a fixed column
order, replacing earlier output.  Failed checks are reported, not raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import tables
from starforge.operators.quality import check_has_rows, check_key_not_null, union_reports
from starforge.plans import immigration as im
from starforge.schemas import AIRPORT_CODES, CITY_DEMOGRAPHICS, CITY_TEMPERATURES, RAW_ARRIVALS
from starforge.session import prepare, scratch_path
from starforge.sinks.files import write_overwrite
from starforge.sources.csv_lines import split_csv_quarantine
from starforge.sources.json_lines import read_lines_with_numbers
from starforge.sources.sas import SOURCE_COLUMN, ingest_sas, read_sas_files

# Lake table -> key checked for nulls.
LAKE_KEYS = {
    "immi_fact": ["cic_id"],
    "demog_dim": ["city", "state"],
    "worldtemp_dim": ["date_stamp"],
    "arptcodes_dim": ["airport_id"],
}


# Name of a delivered file's kind -> its fields and their separator, in the order the lake takes them.
SIDE_DATA_FILES = {
    "city-demographics": (CITY_DEMOGRAPHICS, ";"),
    "city-temperatures": (CITY_TEMPERATURES, ","),
    "airport-codes": (AIRPORT_CODES, ","),
}


def run_immigration_lake(
    spark: SparkSession,
    input_root: str,
    output: str,
    sas_folder: str | None = None,
) -> DataFrame:
    """Build the lake under ``output`` from the raw tables in ``input_root``; return the check report.

    Arrivals come from the ``arrivals`` table of ``input_root``, or, given
    ``sas_folder``, from monthly SAS files staged one batch per file.
    """
    prepare(spark)
    staging = f"{output}/staging/arrivals"
    if sas_folder is None:
        write_overwrite(tables.load(spark, input_root, "arrivals"), staging)
        staged = spark.read.parquet(staging)
    else:
        staged = stage_sas_arrivals(read_sas_files(spark, sas_folder), output)
    side_data = (tables.load(spark, input_root, n) for n in ("city_demographics", "city_temperatures", "airport_codes"))
    return write_immigration_lake(staged, *side_data, output)


def stage_sas_arrivals(files: DataFrame, output: str) -> DataFrame:
    """Stage the records of SAS files ``(file_name, content)``; return all that are staged.

    A file delivered again replaces its records.  Files that don't decode to their
    end are listed under ``output/unreadable_files`` with what is wrong.
    """
    staged, unreadable = ingest_sas(files, f"{output}/staging/arrivals", RAW_ARRIVALS)
    write_overwrite(unreadable, f"{output}/unreadable_files")
    return staged.drop(SOURCE_COLUMN)


def load_sas_arrivals(files: DataFrame, output: str) -> DataFrame:
    """Stage SAS files of arrivals, rebuild the cleaned fact from all staged records and return it."""
    spark = prepare(files.sparkSession)
    write_overwrite(im.clean_arrivals(stage_sas_arrivals(files, output)), f"{output}/immi_fact")
    return spark.read.parquet(f"{output}/immi_fact")


def run_arrivals_from_sas(spark: SparkSession, sas_folder: str, output: str) -> DataFrame:
    """Build the arrivals fact from a folder of monthly SAS files."""
    return load_sas_arrivals(read_sas_files(spark, sas_folder), output)


def arrivals_from_sas(spark: SparkSession, root: str) -> DataFrame:
    """Build the arrivals fact from the delivered SAS files in ``root`` into a fresh location."""
    files = tables.load(spark, root, "sas_files").select("file_name", F.unbase64("content").alias("content"))
    return load_sas_arrivals(files, scratch_path(spark, "sas-arrivals"))


def write_immigration_lake(
    arrivals: DataFrame, demographics: DataFrame, temperatures: DataFrame, airports: DataFrame, output: str
) -> DataFrame:
    """Clean the raw records, replace the four lake tables and return the check report over them."""
    spark = arrivals.sparkSession
    cleaned = {
        "immi_fact": im.clean_arrivals(arrivals),
        "demog_dim": im.clean_demographics(demographics),
        "worldtemp_dim": im.clean_temperatures(temperatures),
        "arptcodes_dim": im.clean_airports(airports),
    }
    for name, df in cleaned.items():
        write_overwrite(df, f"{output}/{name}", df.columns)
    reports = []
    for name, keys in LAKE_KEYS.items():
        back = spark.read.parquet(f"{output}/{name}")
        reports.append(check_has_rows(back, name))
        reports.append(check_key_not_null(back, name, keys))
    return union_reports(reports)


def load_side_data_csv(arrivals: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Build the lake from arrival records and lines of delivered CSV files; return one profile per state.

    The kind of a file follows from its name.  Malformed lines are kept under
    ``output/bad_lines``, the check report under ``output/checks``.
    """
    spark = prepare(arrivals.sparkSession)
    records, bad = [], []
    for name, (schema, separator) in SIDE_DATA_FILES.items():
        of_kind = lines.where(F.col("file_name").contains(name))
        good, malformed = split_csv_quarantine(of_kind, schema, separator)
        records.append(good.drop("file_name", "line_no"))
        bad.append(malformed)
    write_overwrite(reduce(DataFrame.unionByName, bad), f"{output}/bad_lines")
    write_overwrite(write_immigration_lake(arrivals, *records, output), f"{output}/checks")
    stored = {name: spark.read.parquet(f"{output}/{name}") for name in LAKE_KEYS}
    return im.state_profiles(stored["demog_dim"], stored["immi_fact"], stored["arptcodes_dim"])


def run_immigration_from_csv(spark: SparkSession, arrivals_input: str, csv_folder: str, output: str) -> DataFrame:
    """Build the lake from stored arrival records and a folder of delivered CSV files."""
    arrivals = spark.read.schema(RAW_ARRIVALS).parquet(arrivals_input)
    return load_side_data_csv(arrivals, read_lines_with_numbers(spark, csv_folder), output)


def immigration_lake_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake from the arrivals and the delivered side data in ``root`` into a fresh location."""
    lines = tables.load(spark, root, "csv_lines").where(F.col("file_name").startswith("side_data/"))
    return load_side_data_csv(tables.load(spark, root, "arrivals"), lines, scratch_path(spark, "csv-immigration"))


def immigration_lake_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the immigration lake from the raw tables in ``root`` into a fresh location."""
    return run_immigration_lake(spark, root, scratch_path(spark, "immigration"))


def _lake_checks_sql() -> str:
    parts = []
    for name, (sql, keys) in {
        "immi_fact": (im.CLEAN_ARRIVALS_SQL, ["cic_id"]),
        "demog_dim": (im.CLEAN_DEMOGRAPHICS_SQL, ["city", "state"]),
        "worldtemp_dim": (im.CLEAN_TEMPERATURES_SQL, ["date_stamp"]),
        "arptcodes_dim": (im.CLEAN_AIRPORTS_SQL, ["airport_id"]),
    }.items():
        null_key = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(
            f"SELECT '{name}' AS table_name, 'has_rows' AS check_name, count(*) AS observed, count(*) > 0 AS passed "
            f"FROM ({sql})"
        )
        parts.append(
            f"SELECT '{name}', 'key_not_null', count(*) FILTER (WHERE {null_key}), "
            f"count(*) FILTER (WHERE {null_key}) = 0 FROM ({sql})"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): the eight checks of the lake tables.
LAKE_CHECKS_SQL = _lake_checks_sql()
