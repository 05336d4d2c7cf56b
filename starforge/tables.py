"""Reading the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs, as delivered: the song catalogue, the listening-app log (parsed
# and as raw JSON Lines text), visitor arrivals and their side data.
RAW_TABLES = (
    "song_records",
    "log_events",
    "log_lines",
    "arrivals",
    "city_demographics",
    "city_temperatures",
    "airport_codes",
    "code_labels",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Parquet carries its own schema."""
    return spark.read.parquet(table_path(root, name))
