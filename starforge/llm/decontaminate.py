"""Finding benchmark passages in training documents by greedy string tiling.

Runs of words that a document shares with a benchmark item are found by their
rolling Karp-Rabin hashes.  The longest run is marked as a tile, then the longest
one that overlaps no tile, and so on.  An item counts as leaked when tiles cover
enough of its words.  As tiles may stand in any order, a passage is caught when its
sentences were moved around.  Short items share most of their words with other
texts of their kind ("What is the capital of …"), so they must stand there whole.

Words are lower-cased runs of letters and digits, so punctuation and layout do not
matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.text import alphanumeric_words, utf8
from starforge.tables import load

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.5
# Items with fewer words must be covered whole.
WHOLE_BELOW_WORDS = 10
# Items with fewer words ("yes") are no evidence that a text leaks a benchmark, so no text is dropped for them.
MIN_EVIDENCE_WORDS = 5
# The benchmark is sent to all workers in blocks of about this many bytes of text.
_BLOCK_BYTES = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(text: bytes) -> list[bytes]:
    """Words with letters of all alphabets lower-cased, as leaked passages may come in capitals."""
    return alphanumeric_words(text.decode(errors="replace").lower().encode())


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word numbers, modulo 2**64."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        hashes = hashes * _BASE + words[i : i + len(hashes)]
    return hashes


def greedy_tiles(
    runs: list[tuple[int, int, int]], document: np.ndarray, item: np.ndarray, min_words: int
) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles (words, start in document, start in item), longest first.

    ``runs`` are the maximal shared runs in the same form.  A run that overlaps a tile
    is cut to what is still free, and its pieces wait for their turn.
    """
    waiting = [(-words, at, start) for words, at, start in runs]
    heapq.heapify(waiting)
    document_free, item_free = np.ones(len(document), bool), np.ones(len(item), bool)
    tiles = []
    while waiting:
        words, at, start = heapq.heappop(waiting)
        in_document, in_item = slice(at, at - words), slice(start, start - words)
        # Comparing the words guards against equal hashes of different runs.
        free = document_free[in_document] & item_free[in_item] & (document[in_document] == item[in_item])
        if free.all():
            document_free[in_document] = item_free[in_item] = False
            tiles.append((-words, at, start))
            continue
        edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - first >= min_words:
                heapq.heappush(waiting, (first - end, at + first, start + first))
    return tiles


class BenchmarkIndex:
    """The runs of ``min_words`` words of some benchmark items, by hash, and the items that are shorter."""

    def __init__(self, items: list[tuple[int | None, bytes]], min_words: int):
        self.min_words = min_words
        self.numbers: dict[bytes, int] = {}
        self.items = [
            (item_id, np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text)], np.uint64))
            for item_id, text in items
        ]
        # Number of words -> words -> items.
        self.short: dict[int, dict[tuple[int, ...], list[int | None]]] = {}
        for item_id, words in self.items:
            if 0 < len(words) < min_words:
                self.short.setdefault(len(words), {}).setdefault(tuple(words.tolist()), []).append(item_id)
        self.short_hashes = {n: np.concatenate([rolling_hashes(np.array(w, np.uint64), n) for w in of]) for n, of in self.short.items()}
        hashes = [rolling_hashes(words, min_words) for _, words in self.items]
        every = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.start = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        self.hashes, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)

    def leaks(self, text: bytes, min_coverage: float) -> Iterator[dict]:
        """The items that tiles of the text cover to at least ``min_coverage``."""
        if not len(self.hashes) and not self.short:
            return
        words = _words(text)
        # Words that no item has are numbered 0.
        document = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        for length, items in self.short.items():
            places = np.flatnonzero(np.isin(rolling_hashes(document, length), self.short_hashes[length]))
            for run in {tuple(document[at : at + length].tolist()) for at in places}:
                for item_id in items.get(run, ()):
                    yield {"item_id": item_id, "coverage": 1.0, "tiles": 1}
        if not len(self.hashes):
            return
        hashes = rolling_hashes(document, self.min_words)
        found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[found] == hashes)
        if not len(at):
            return
        # One row for each place of the run in an item.
        places = self.count[found[at]]
        within = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
        posting = np.repeat(self.first[found[at]], places) + within
        at, item, start = np.repeat(at, places), self.item[posting], self.start[posting]
        # Consecutive places at the same distance join to a maximal run.
        order = np.lexsort((at, at - start, item))
        at, item, start = at[order], item[order], start[order]
        begins = np.r_[True, (np.diff(item) != 0) | (np.diff(at - start) != 0) | (np.diff(at) != 1)]
        begins = np.flatnonzero(begins)
        lengths = np.diff(np.r_[begins, len(at)]) + self.min_words - 1
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for number, *run in zip(item[begins].tolist(), lengths.tolist(), at[begins].tolist(), start[begins].tolist()):
            runs.setdefault(number, []).append(tuple(run))
        for number, of_item in runs.items():
            item_id, item_words = self.items[number]
            tiles = greedy_tiles(of_item, document, item_words, self.min_words)
            covered = sum(tile[0] for tile in tiles)
            if covered >= (1 if len(item_words) < WHOLE_BELOW_WORDS else min_coverage) * len(item_words):
                yield {"item_id": item_id, "coverage": covered / len(item_words), "tiles": len(tiles)}


def _leaks_of(index: Broadcast, min_coverage: float) -> Column:
    leak = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])

    @F.arrow_udf("array<struct<item_id: bigint, coverage: double, tiles: int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        found = [list(index.value.leaks(text.as_buffer().to_pybytes(), min_coverage)) for text in texts]
        return pa.array(found, pa.list_(leak))

    return leaks(utf8(F.col("text")))


def _leak_columns(benchmark: DataFrame, min_words: int, min_coverage: float, min_item_words: int = 1) -> Iterator[Column]:
    """For each block of the benchmark, the column of its items of ``min_item_words`` words or more that ``text`` leaks."""
    items = benchmark.select("item_id", utf8(F.col("text")).alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items_of_block = [(row["item_id"], bytes(row["text"])) for row in rows]
        index = BenchmarkIndex([item for item in items_of_block if len(_words(item[1])) >= min_item_words], min_words)
        yield _leaks_of(benchmark.sparkSession.sparkContext.broadcast(index), min_coverage)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_TILE_WORDS, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per document and leaked item: doc_id, item_id, coverage (share of the item's words) and tiles.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Null texts count as empty.  Items with fewer than ``WHOLE_BELOW_WORDS``
    words are reported where they stand whole, and items without words never.  An
    empty table of either kind gives an empty result, and repeated rows are reported
    each.
    """
    found = None
    for leaks in _leak_columns(benchmark, min_words, min_coverage):
        block = docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))
        found = block if found is None else found.unionByName(block)
    return found


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    min_evidence_words: int = MIN_EVIDENCE_WORDS,
) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item of at least ``min_evidence_words`` words."""
    for leaks in _leak_columns(benchmark, min_words, min_coverage, min_evidence_words):
        docs = docs.where(F.size(leaks) == 0)
    return docs


def benchmark_leaks_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find all benchmark passages in all documents."""
    return benchmark_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))
