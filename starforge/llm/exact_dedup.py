"""Exact deduplication with a Bloom filter that finds the texts worth comparing.

The first pass marks every filter bit that at least two documents set.  In the
second pass a document whose bits are all marked may have a copy; any other
document is surely unique.  Only the possible copies are shuffled and compared,
and the unique ones pass straight through.

Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of
equal texts the row with the largest ``doc_id`` stays (a null id counts as
smallest).  When that row is repeated, exactly one of its repeats stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.text import ascii_lower
from starforge.session import materialize
from starforge.tables import load

# Spark's bitmap functions work on maps of this many bits (4 KiB).
_BITMAP_BITS = 32_768
_BITS_PER_ROW = 16
# The filter is broadcast, so its size is bounded: 16,384 bitmaps are 64 MiB. Beyond
# some 30 million documents it fills up and lets more unique rows through to the
# exact comparison; the result stays the same.
_MAX_BITMAPS = 16_384


def text_sha256(text: Column) -> Column:
    """SHA-256 of the normalised text, as lower-case hex."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def _bitmap_of(digest: Column, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(bitmaps))


def _bits_of(digest: Column) -> list[Column]:
    """The two bits a digest sets within its bitmap, from two independent hashes."""
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(_BITMAP_BITS)) for seed in (1, 2)]


def repeated_bits(digests: DataFrame, bitmaps: int) -> DataFrame:
    """First pass: per bitmap, the bits that two or more rows of ``digest`` set."""
    digest = F.col("digest")
    return (
        digests.select(_bitmap_of(digest, bitmaps).alias("bitmap"), F.explode(F.array(*_bits_of(digest))).alias("bit"))
        .groupBy("bitmap", "bit")
        .count()
        .where("count > 1")
        .groupBy("bitmap")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def flag_possible_copies(rows: DataFrame, repeated: DataFrame, bitmaps: int) -> DataFrame:
    """Second pass: add ``may_repeat`` to rows that hold a ``digest``."""
    digest = F.col("digest")

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1

    first, second = _bits_of(digest)
    return (
        rows.withColumn("bitmap", _bitmap_of(digest, bitmaps))
        .join(F.broadcast(repeated), "bitmap", "left")
        .withColumn("may_repeat", F.coalesce(is_set(first) & is_set(second), F.lit(False)))
        .drop("bitmap", "bits")
    )


def _bitmaps_for(rows: int) -> int:
    return min(_MAX_BITMAPS, max(1, rows * _BITS_PER_ROW // _BITMAP_BITS))


def label_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  An empty
    table gives an empty result.
    """
    digests = materialize(docs.select("doc_id", text_sha256(F.col("text")).alias("digest")), "digests")
    bitmaps = _bitmaps_for(digests.count())
    flagged = flag_possible_copies(digests, repeated_bits(digests, bitmaps), bitmaps)
    unique = flagged.where("not may_repeat").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest AS text_sha256"
    )
    # Repeated rows of one document are counted, then restored with an explode, so
    # that exactly one of them can be marked as kept.
    possible = flagged.where("may_repeat").groupBy("digest", "doc_id").agg(F.count("*").alias("repeats"))
    # Stored, so that the join below may split or broadcast around a text that very many rows share.
    groups = materialize(
        possible.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")), "copy-groups"
    )
    compared = (
        possible.join(groups, "digest")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )
    return unique.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    digests = materialize(docs.select(text_sha256(F.col("text")).alias("digest")), "digests")
    bitmaps = _bitmaps_for(digests.count())
    rows = docs.select(F.struct("*").alias("row"), text_sha256(F.col("text")).alias("digest"))
    flagged = flag_possible_copies(rows, repeated_bits(digests, bitmaps), bitmaps)
    unique = flagged.where("not may_repeat").select("row.*")
    # An aggregate keeps one row per group and task before the shuffle, so a text
    # that fills a third of the table does not meet in one task. The id is wrapped
    # because max_by skips null orderings.
    kept = (
        flagged.where("may_repeat")
        .groupBy("digest")
        .agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
        .select("row.*")
    )
    return unique.unionByName(kept)


def copies_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Label every document with the exact copy that stays."""
    return label_copies(load(spark, root, "documents"))
