"""The corpus pipeline: from raw documents to a mixed training corpus.

Each stage takes what the one before kept, written as Parquet.  All but the last
return the columns of ``documents``; the last repeats rows that the mix takes twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import decontaminate, exact_dedup, language_id, mixing, simhash
from starforge.session import materialize
from starforge.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.drop_undetermined(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, load(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to their target shares."""
    return mixing.repeat_by_mix(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, each to the stored result of the one before."""

    def store(docs: DataFrame, stage) -> DataFrame:
        name, function = stage
        return materialize(function(spark, docs, root), name.replace(" ", "-"))

    return reduce(store, STAGES, load(spark, root, "documents"))
