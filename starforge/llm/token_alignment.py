"""Aligning the tokens of two tokenizers over the same bytes.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same text at
different places.  Where both end a token, a group ends; inside a group every pair
of tokens that share a byte is linked.  Over a corpus, the number of documents that
link two ids tells which B id stands for an A id, for instance to carry embeddings
over from one model to another.

Most links join ids that stand for the same bytes.  For these, an array computed
once maps each A id to its B id, so they are counted in vectors as long as the
vocabulary.  Only the other links are counted as pairs in a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.session import materialize
from starforge.tables import load

BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# The most frequent pairs are looked up in memory (16 bytes each), the others by a join.
KNOWN_PAIRS = 1 << 19

# The split pattern that the byte vocabulary was made with; runs of blanks at the end match without backtracking.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Up to the last blank of a very long run, which the encoder can only take at the end of a text.
_LONG_BLANKS = re.compile(r"\s{1000,}(?=\s\S)")
_NO_TOKENS = np.zeros(0, np.int64)


class Tokenizers:
    """Both tokenizers, the bytes of their ids, and the B id with the same bytes as each A id."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [self._piece_bytes(b) for b in range(self.pieces.get_piece_size())]
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, a in ranks.items():
            self.a_bytes[a] = token
        # Single bytes are encoded as pieces where there is one, so pieces come last and win.
        by_bytes = {self.b_bytes[b]: b for b in sorted(range(len(self.b_bytes)), key=lambda b: not self.pieces.is_byte(b))}
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.a_bytes])
        self.a_lengths = np.array([len(token) for token in self.a_bytes])
        self.b_lengths = np.array([len(token) for token in self.b_bytes])

    def _piece_bytes(self, b: int) -> bytes:
        if self.pieces.is_control(b) or self.pieces.is_unknown(b):
            return b""
        piece = self.pieces.id_to_piece(b)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(b) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A ids and B ids of a blank and the text; none for empty texts or where the bytes differ."""
        if not text:
            return _NO_TOKENS, _NO_TOKENS
        spaced, a_ids, start = " " + text, [], 0
        for blanks in _LONG_BLANKS.finditer(spaced):
            a_ids += self.encoding.encode_ordinary(spaced[start : blanks.end()])
            start = blanks.end()
        a_ids += self.encoding.encode_ordinary(spaced[start:])
        b_ids = self.pieces.encode(text, num_threads=1)
        expected = spaced.encode()
        for ids, token_bytes in ((a_ids, self.a_bytes), (b_ids, self.b_bytes)):
            if b"".join(map(token_bytes.__getitem__, ids)) != expected:
                return _NO_TOKENS, _NO_TOKENS
        return np.array(a_ids), np.array(b_ids)


@lru_cache(maxsize=1)
def tokenizers(byte_vocabulary: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_vocabulary, piece_model)


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> str:
    """The groups in order as ``a1,a2|b1;a3|b2,b3``, given the number of each token's group."""
    if not len(a_ids):
        return ""
    side = np.concatenate([2 * a_groups, 2 * b_groups + 1])
    order = np.argsort(side, kind="stable")
    step = np.diff(side[order])
    # The next token is of the same side, of the other one, or of the next group.
    signs = np.where(step == 0, ",", np.where(side[order][:-1] % 2 == 0, "|", ";"))
    parts = [""] * (2 * len(order) - 1)
    parts[::2] = map(str, np.concatenate([a_ids, b_ids])[order].tolist())
    parts[1::2] = signs.tolist()
    return "".join(parts)


def link_documents(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and its distinct links.

    ``same`` lists the A ids linked with the B id of equal bytes, ``same_times`` how
    often.  ``other_a``, ``other_b`` and ``other_times`` do so for all other links.
    Texts that are null, empty or not encoded byte by byte have zeros, an empty
    digest and no links.  An empty table gives an empty result.
    """
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    lists = ["same", "same_times", "other_a", "other_b", "other_times"]

    def align(text: str, both: Tokenizers) -> tuple[list[int], str, list[np.ndarray]]:
        a_ids, b_ids = both.encode(text)
        if not len(a_ids):
            return [0] * 4, "", [_NO_TOKENS] * 5
        a_ends, b_ends = np.cumsum(both.a_lengths[a_ids]), np.cumsum(both.b_lengths[b_ids])
        # Each place where either ends a token ends one overlap, and so one link.
        ends = np.union1d(a_ends, b_ends)
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        groups = groups_text(a_ids, b_ids, np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends))
        a, b = a_ids[np.searchsorted(a_ends, ends)], b_ids[np.searchsorted(b_ends, ends)]
        same = both.same[a] == b
        same_ids, same_times = np.unique(a[same], return_counts=True)
        pairs, other_times = np.unique(a[~same] * len(both.b_bytes) + b[~same], return_counts=True)
        found = [same_ids, same_times, *np.divmod(pairs, len(both.b_bytes)), other_times]
        return [len(a_ids), len(b_ids), len(shared), len(ends)], hashlib.sha256(groups.encode()).hexdigest(), found

    @F.arrow_udf(
        ", ".join([f"{c} long" for c in counts] + ["groups_sha256 string"] + [f"{c} array<int>" for c in lists])
    )
    def links(texts: pa.Array) -> pa.Array:
        both = tokenizers(byte_vocabulary, piece_model)
        numbers, digests, found = [], [], [[] for _ in lists]
        for text in texts:
            row, digest, columns = align(text.as_py(), both)
            numbers.append(row)
            digests.append(digest)
            for column, values in zip(found, columns):
                column.append(values.astype(np.int32))

        def listed(values: list[np.ndarray]) -> pa.Array:
            offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, np.concatenate([*values, _NO_TOKENS.astype(np.int32)]))

        columns = [pa.array(c) for c in np.array(numbers, np.int64).reshape(-1, len(counts)).T]
        return pa.StructArray.from_arrays(
            [*columns, pa.array(digests, pa.string()), *map(listed, found)], [*counts, "groups_sha256", *lists]
        )

    linked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return linked.select("doc_id", links("text").alias("links")).select("doc_id", "links.*")


def pair_counts(linked: DataFrame, same: np.ndarray) -> DataFrame:
    """``(a, b, documents, equal)``: how many documents link two ids, and whether these stand for the same bytes."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(same), np.int64)
        for batch in batches:
            documents += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(same))
        a = np.flatnonzero(documents)
        yield pa.record_batch({"a": a.astype(np.int32), "b": same[a].astype(np.int32), "documents": documents[a]})

    equal = linked.select("same").mapInArrow(tally, "a int, b int, documents long")
    other = linked.select(F.inline(F.arrays_zip("other_a", "other_b"))).toDF("a", "b")
    return (
        equal.groupBy("a", "b")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("equal", F.lit(True))
        .unionByName(other.groupBy("a", "b").agg(F.count("*").alias("documents")).withColumn("equal", F.lit(False)))
    )


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def score_links(linked: DataFrame, pairs: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """``linked`` with ``count_sum`` and ``n_best`` instead of its lists; both arguments are stored tables.

    ``count_sum`` adds up the document counts of a document's links, repeats
    included.  ``n_best`` counts the links whose count is the highest of their A id.
    Only vectors as long as the vocabulary and ``known_pairs`` pairs are held in
    memory.  Links of rarer pairs are joined with their counts.
    """
    best_rows = pairs.groupBy("a").agg(
        F.max("documents").alias("best"), F.coalesce(F.max(F.when(F.col("equal"), F.col("documents"))), F.lit(0)).alias("same")
    )
    vectors = best_rows.toArrow()
    ids = _column(vectors, "a")
    best, same_documents = np.zeros((2, ids.max(initial=0) + 1), np.int64)
    best[ids], same_documents[ids] = _column(vectors, "best"), _column(vectors, "same")

    code = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    others = pairs.where("not equal").select("a", "documents", code.alias("code"))
    frequent = others.select("code", "documents").orderBy(F.desc("documents")).limit(known_pairs).toArrow()
    codes, documents = _column(frequent, "code"), _column(frequent, "documents")
    # Pairs as rare as the last one may have been left out, so all of them are joined.
    rare_up_to = int(documents.min()) if len(documents) == known_pairs else 0
    codes, documents = codes[documents > rare_up_to], documents[documents > rare_up_to]
    order = np.argsort(codes)
    codes, documents = codes[order], documents[order]

    @F.arrow_udf("count_sum long, n_best long, rare array<struct<code:long,times:int>>")
    def look_up(same: pa.Array, same_times: pa.Array, a: pa.Array, b: pa.Array, times: pa.Array) -> pa.Array:
        def sums(lists: pa.Array, values: np.ndarray) -> np.ndarray:
            running = np.concatenate([[0], np.cumsum(values)])
            ends = np.cumsum(lists.value_lengths().to_numpy())
            return running[ends] - running[np.concatenate([[0], ends[:-1]])] if len(ends) else running[:0]

        def flat(lists: pa.Array) -> np.ndarray:
            return lists.flatten().to_numpy().astype(np.int64)

        ids, repeats = flat(same), flat(same_times)
        count_sum = sums(same, same_documents[ids] * repeats)
        n_best = sums(same, (same_documents[ids] == best[ids]) * repeats)
        a_ids, repeats = flat(a), flat(times)
        wanted = (a_ids << 32) + flat(b)
        place = np.searchsorted(codes, wanted)
        known = np.zeros(len(wanted), bool)
        inside = place < len(codes)
        known[inside] = codes[place[inside]] == wanted[inside]
        held = np.zeros(len(wanted), np.int64)
        held[known] = documents[place[known]]
        count_sum += sums(a, held * repeats)
        n_best += sums(a, (known & (held == best[a_ids])) * repeats)
        offsets = np.concatenate([[0], np.cumsum(sums(a, ~known))]).astype(np.int32)
        rare = pa.StructArray.from_arrays(
            [pa.array(wanted[~known]), pa.array(repeats[~known].astype(np.int32))], ["code", "times"]
        )
        return pa.StructArray.from_arrays(
            [pa.array(count_sum), pa.array(n_best), pa.ListArray.from_arrays(offsets, rare)], ["count_sum", "n_best", "rare"]
        )

    lists = ["same", "same_times", "other_a", "other_b", "other_times"]
    scored = materialize(
        linked.withColumn("row", F.monotonically_increasing_id())
        .withColumn("looked_up", look_up(*lists))
        .select("*", "looked_up.*")
        .drop("looked_up", *lists),
        "scored-links",
    )
    rare_pairs = others.where(F.col("documents") <= rare_up_to).join(best_rows.select("a", "best"), "a")
    rare = (
        scored.select("row", F.inline("rare"))
        .join(rare_pairs, "code")
        .groupBy("row")
        .agg(
            F.sum(F.col("documents") * F.col("times")).alias("rare_sum"),
            F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        )
    )
    return (
        scored.join(rare, "row", "left")
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
        .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
        .drop("row", "rare", "rare_sum", "rare_best")
    )


def align_tokens(docs: DataFrame, folder: str | None = None, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``folder`` holds the two vocabularies and is read by the driver; by default it is
    the one that ``TOKENIZER_DIR`` names.  See ``link_documents`` for texts without
    tokens and ``score_links`` for the counts over the corpus.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_VOCABULARY_FILE, PIECE_MODEL_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    linked = materialize(link_documents(docs, *files), "token-links")
    pairs = materialize(pair_counts(linked, tokenizers(*files).same), "token-pairs")
    return score_links(linked, pairs, known_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of all documents in the two vocabularies of ``TOKENIZER_DIR``."""
    return align_tokens(load(spark, root, "documents"))
