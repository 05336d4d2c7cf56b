"""Removing text that stands in the corpus more than once, byte by byte, with suffix arrays.

A string of ``length`` bytes that starts at two places is a repeat; all bytes that
repeats cover are removed.  Every such string holds an anchor: the spot whose next
bytes have the smallest hash in it.  Equal strings have equal anchors at the same
distance, so only stretches around equal anchors need comparing.

1. Each text is cut into stretches, one per anchor, that together hold every string
   of ``length`` bytes once.  Anchors found once in the corpus are done.
2. Where all stretches around an anchor are equal, all their strings are repeats.
3. The other stretches are fetched once each and sorted with suffix arrays.  Their
   bytes are read eight at a time, in step with the anchor, so an array is an eighth
   as long.  It finds what eight-byte words have in common; the bytes in front and
   behind decide the rest.
4. An anchor with very many different stretches (the edge of a passage that
   everybody quotes) would not fit one array; there, strings are counted by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.suffix_order import suffix_order
from starforge.llm.text import utf8
from starforge.session import materialize
from starforge.tables import load

LENGTH = 200
# Different stretches of one anchor that are sorted together; beyond, strings are counted by digest.
MAX_STRETCHES = 20_000
# Anchors are sorted together until they have so many bytes; short arrays stay in the processor's cache.
_ARRAY_BYTES = 160_000

_BYTE_HASHES = np.random.default_rng(64).integers(0, 2**64, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH_HALF, _LOW_HALF = np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF)


def _string_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each position on."""
    hashes, done = _BYTE_HASHES[text], 1
    while done < size:
        hashes = hashes[:-done] * _MIX + hashes[done:]
        hashes ^= hashes >> np.uint64(29)
        done *= 2
    return hashes


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, from running minima of blocks in both directions."""
    filler = np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)
    blocks = np.concatenate([values, filler]).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(values) - width + 1
    return np.minimum(onwards[:strings], up_to[width - 1 : width - 1 + strings])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per stretch of a text: its start, number of strings, distance of the anchor and the anchor's hash."""
    strings = len(text) - length + 1
    if strings < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    size = 1 << ((length // 3).bit_length() - 1)
    hashes = _string_hashes(np.frombuffer(text, np.uint8), size)
    # The first of equal hashes wins, so the choice depends on the string alone.
    numbered = (hashes & _HIGH_HALF) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_smallest_ahead(numbered, length - size + 1) & _LOW_HALF).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return starts, np.diff(starts, append=strings), anchors[starts] - starts, hashes[anchors[starts]]


def repeated_strings(texts: list[bytes], anchors: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings of ``length`` bytes also start elsewhere in these stretches.

    ``anchors`` are the distances of the anchors, with which equal strings are in step.
    """
    before = -anchors % 8
    sizes = np.array([len(text) for text in texts])
    starts = np.concatenate([[0], np.cumsum((before + sizes + 7) // 8 * 8)])
    padded = np.zeros(starts[-1], np.uint8)
    for start, text in zip(starts[:-1] + before, texts):
        padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
    words = padded.view("<u8")

    # Suffixes that share this many words stand next to each other and get the same number.
    shared = length // 8 - 1
    symbols = np.unique(words, return_inverse=True)[1]
    order = suffix_order(symbols)
    ended = np.concatenate([symbols, np.full(shared, -1)])
    alike = np.arange(len(order) - 1)
    for step in range(shared):
        alike = alike[ended[order[alike] + step] == ended[order[alike + 1] + step]]
    new = np.ones(len(order), np.int64)
    new[alike + 1] = 0
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new)

    # A string is up to seven bytes, the shared words, and the rest of eight bytes behind them.
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), strings)
    ends = np.cumsum(strings)
    places = np.arange(ends[-1]) - (ends - strings)[owner] + (starts[:-1] + before)[owner]
    word = (places + 7) >> 3
    front = 8 * word - places
    shift = (8 * front).astype(np.uint64)
    ahead = words[word - 1] >> (np.uint64(56) - shift) >> np.uint64(8)
    outer = ahead | (words[word + shared] << shift)
    inner = 8 * numbers[word] + front
    by_value = np.lexsort((outer, inner))
    equal = (np.diff(inner[by_value]) == 0) & (outer[by_value][1:] == outer[by_value][:-1])
    repeated = np.zeros(len(places), bool)
    repeated[by_value[1:][equal]] = True
    repeated[by_value[:-1][equal]] = True
    return np.split(repeated, ends[:-1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and behind-last positions of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _sorted_runs(length: int):
    """Finds the runs of repeated strings in stretches that arrive anchor by anchor."""

    def found(rows: list[dict]) -> pa.RecordBatch:
        flags = repeated_strings([r["bytes"] for r in rows], np.array([r["anchor"] for r in rows]), length)
        columns = {"core": [], "stretch": [], "first": [], "last": []}
        for row, repeated in zip(rows, flags):
            for first, last in zip(*runs(repeated | (row["times"] > 1))):
                for name, value in zip(columns, (row["core"], row["stretch"], first, last)):
                    columns[name].append(value)
        return pa.record_batch([pa.array(v, pa.int64()) for v in columns.values()], names=list(columns))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= _ARRAY_BYTES and row["core"] != waiting[-1]["core"]:
                    yield found(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["bytes"])
        if waiting:
            yield found(waiting)

    return find


def _counted_runs(edge: DataFrame, length: int) -> DataFrame:
    """The same runs for anchors with too many stretches to sort: strings are counted by digest."""
    position = F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
    strings = edge.select("core", "stretch", "times", "bytes", position.alias("first")).select(
        "core", "stretch", "times", "first", F.md5(F.substring("bytes", F.col("first") + 1, F.lit(length))).alias("digest")
    )
    repeated = strings.groupBy("digest").agg(F.sum("times").alias("all_times")).where("all_times > 1")
    return strings.join(repeated, "digest").select(
        "core", "stretch", F.col("first").cast("long"), (F.col("first") + 1).cast("long").alias("last")
    )


def repeat_spans(docs: DataFrame, length: int, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """``(doc, spans)``: where repeated strings start in each text, as ranges ``(first, last)``, last excluded.

    ``docs`` needs a key ``doc`` and UTF-8 ``bytes``; rows with equal keys hold equal bytes.
    """

    @F.arrow_udf("array<struct<start:long,strings:long,anchor:long,core:long,stretch:long>>")
    def cut(texts: pa.Array) -> pa.Array:
        names = ["start", "strings", "anchor", "core", "stretch"]
        columns, sizes = [[] for _ in names], [0]
        for text in texts:
            text = text.as_buffer().to_pybytes()
            starts, strings, anchors, cores = stretches(text, length)
            ends = starts + strings + length - 1
            digests = [xxhash.xxh3_64_intdigest(text[s:e]) for s, e in zip(starts.tolist(), ends.tolist())]
            found = (starts, strings, anchors, cores.view(np.int64), np.array(digests, np.uint64).view(np.int64))
            for column, values in zip(columns, found):
                column.append(values)
            sizes.append(len(starts))
        flat = [pa.array(np.concatenate(column)) if column else pa.array([], pa.int64()) for column in columns]
        return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), pa.StructArray.from_arrays(flat, names))

    cuts = materialize(docs.select("doc", cut("bytes").alias("cuts")), "stretches").select("doc", F.inline("cuts"))
    # Stored, so that the join can split an anchor that very many texts share.
    shared = materialize(
        cuts.groupBy("core")
        .agg(F.count("*").alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike"))
        .where("n > 1")
        .select("core", "alike"),
        "shared-anchors",
    )
    hits = materialize(cuts.join(shared, "core"), "shared-stretches")

    one_each = (
        hits.where("not alike")
        .groupBy("core", "stretch")
        .agg(F.count("*").alias("times"), F.min(F.struct("doc", "start", "strings", "anchor")).alias("at"))
        .select("core", "stretch", "times", "at.*")
    )
    content = F.substring("bytes", F.col("start") + 1, F.col("strings") + length - 1)
    fetched = materialize(
        one_each.join(docs.select("doc", "bytes"), "doc").select(
            "core", "stretch", "times", "anchor", content.alias("bytes")
        ),
        "different-stretches",
    )
    crowded = fetched.groupBy("core").count().where(F.col("count") > max_stretches).select("core")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        fetched.join(crowded, "core", "left_anti")
        .repartition(parts, "core")
        .sortWithinPartitions("core")
        .mapInArrow(_sorted_runs(length), "core long, stretch long, first long, last long")
        .unionByName(_counted_runs(fetched.join(crowded, "core", "left_semi"), length))
    )
    start = F.col("start")
    spans = (
        hits.where("alike")
        .select("doc", start.alias("first"), (start + F.col("strings")).alias("last"))
        .unionByName(
            hits.where("not alike")
            .join(found, ["core", "stretch"])
            .select("doc", (start + F.col("first")).alias("first"), (start + F.col("last")).alias("last"))
        )
    )
    return spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_spans(text: bytes, spans: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without the bytes covered by strings that start in ``spans``, and the number of gaps."""
    spans = spans[np.argsort(spans[:, 0])]
    firsts, ends = spans[:, 0], np.maximum.accumulate(spans[:, 1] + length - 1)
    opens = np.concatenate([[True], firsts[1:] > ends[:-1]])
    gap_starts, gap_ends = firsts[opens], ends[np.concatenate([opens[1:], [True]])]
    kept = zip([0, *gap_ends.tolist()], [*gap_starts.tolist(), len(text)])
    return b"".join(text[start:end] for start, end in kept), len(gap_starts)


def remove_repeats(docs: DataFrame, length: int = LENGTH, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes).

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another; the input decides, not what is left.  So all
    copies of a long passage go, the first one included, and a cut may fall inside a
    character.  ``length`` is a multiple of 8, 24 at least.  Null text counts as
    empty, shorter texts stay whole, and repeated rows are copies of each other.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    if length < 24 or length % 8:
        raise ValueError("length must be a multiple of 8, and 24 at least")
    keyed = docs.select("doc_id", utf8(F.col("text")).alias("bytes")).select(
        F.struct("doc_id", F.xxhash64("bytes").alias("text_hash")).alias("doc"), "bytes"
    )

    @F.arrow_udf("kept binary, n_spans long")
    def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, gaps = [], []
        for text, found in zip(texts, spans):
            text = text.as_buffer().to_pybytes()
            if found.is_valid:
                ranges = np.stack([found.values.field(name).to_numpy() for name in ("first", "last")], axis=1)
                text, count = without_spans(text, ranges, length)
            kept.append(text)
            gaps.append(count if found.is_valid else 0)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(gaps, pa.int64())], ["kept", "n_spans"])

    size: Column = F.length("bytes").cast("long")
    return (
        keyed.join(repeat_spans(keyed, length, max_stretches), "doc", "left")
        .select("doc.doc_id", size.alias("n_bytes"), cut_out("bytes", "spans").alias("cut"))
        .select(
            "doc_id", "n_bytes", (F.col("n_bytes") - F.length("cut.kept")).alias("n_removed"), "cut.n_spans", "cut.kept"
        )
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove strings of 200 bytes that start twice in the documents, with a digest of what remains."""
    return remove_repeats(load(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
