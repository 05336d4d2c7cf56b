"""Near-duplicate detection with SimHash fingerprints and a byte-position index.

A fingerprint has 64 bits, or eight bytes.  Two fingerprints that differ in at
most four bits share at least four of the eight bytes at the same positions.
The index lists fingerprints under triples of positional bytes, chosen so that
any four shared bytes contain at least one listed triple.  Each list then
tallies the shared bytes of its pairs, keeps pairs that reach the guaranteed
minimum, and verifies the bit distance.

Equal fingerprints collapse to one before indexing.  Within a list only links
that join new members are emitted, so a large group of near copies yields links
in proportion to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.components import connected_components
from starforge.llm.text import utf8
from starforge.session import materialize
from starforge.tables import load

_BYTES = 8
_SEED = 42
_CHUNK = 65_536
# Rows of one index list that a task compares at once; longer lists are split.
LIST_BLOCK_ROWS = 20_000


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one of them.

    The eight positions form three parts in a ring.  Chosen are the triples inside
    one part, and those with two positions in a part and one in the next.
    """
    part = [p % 3 for p in range(_BYTES)]

    def chosen(triple) -> bool:
        counts = [sum(part[p] == k for p in triple) for k in range(3)]
        return any(counts[k] == 3 or counts[k] == 2 and counts[(k + 1) % 3] == 1 for k in range(3))

    return [t for t in combinations(range(_BYTES), 3) if chosen(t)]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles: a bit is 1 if set in over half their hashes.

    Words are runs of non-blank bytes, A-Z lower-cased; repeated shingles count
    each time.  A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    shingles = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        if len(part) <= shingle_words:
            joined = [b" ".join(part)]
        else:
            joined = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long; null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", simhash(utf8(F.col("text"))).alias("fingerprint"))


def _near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    differing = others ^ one
    shared_bytes = (differing.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
    near = shared_bytes >= _BYTES - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members reachable from each other over near pairs, one per joined member."""
    links, left = [], np.unique(members)
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            one = reached.pop()
            near = _near(one, left, max_bits)
            if near.any():
                found, left = left[near], left[~near]
                links += [(one, other) for other in found]
                reached += list(found)
    return links


def near_links(distinct: DataFrame, max_bits: int, block_rows: int = LIST_BLOCK_ROWS) -> DataFrame:
    """Links ``(low, high)`` that connect every pair of fingerprints within ``max_bits`` bits.

    A pair is linked directly or through others that are as near.  ``max_bits`` is
    at most 4, the distance the index guarantees to find.  A list longer than
    ``block_rows`` is cut into blocks, and each pair of blocks is compared by itself.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs up to 4 differing bits")

    def entry(number: int, triple: tuple[int, int, int]):
        value = F.lit(number).cast("long")
        for position in triple:
            byte = F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))
            value = F.shiftleft(value, 8).bitwiseOR(byte)
        return value

    entries = distinct.select(
        "fingerprint", F.explode(F.array(*(entry(n, t) for n, t in enumerate(position_triples())))).alias("entry")
    )
    blocks = entries.groupBy("entry").count().where(F.col("count") > block_rows).select(
        "entry", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    dealt = (
        entries.join(blocks, "entry", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("entry", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fingerprint")
        .repartition("entry", "a", "b")
        .sortWithinPartitions("entry", "a", "b")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lists arrive one after the other; the last one of a batch may go on in the next.
        def linked(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            found = [
                pair
                for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1])
                for pair in spanning_links(rows[start:end, 3].view(np.uint64), max_bits)
            ]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch({"low": pairs.min(axis=1), "high": pairs.max(axis=1)})

        waiting: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            if not len(rows):
                continue
            last = int(np.argmax((rows[:, :3] == rows[-1, :3]).all(axis=1)))
            if waiting and last == 0 and (waiting[-1][-1, :3] == rows[0, :3]).all():
                waiting.append(rows)
                continue
            yield linked(np.concatenate([*waiting, rows[:last]]) if waiting or last else rows[:0])
            waiting = [rows[last:]]
        if waiting:
            yield linked(np.concatenate(waiting))

    return dealt.mapInArrow(link, "low long, high long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints, the document's own included (null if all ids of a component are
    null).  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  An empty
    table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = materialize(rooted, "roots")
    components = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` stay or go together, and rows without one stay.
    """
    dropped = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id <> component_id")
    return docs.join(materialize(dropped.select("doc_id").distinct(), "near-copies"), "doc_id", "left_anti").select(
        *docs.columns
    )


def near_copies_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most four bits."""
    return near_duplicate_groups(load(spark, root, "documents"))
