"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, counted over
sample texts.  A byte is coded in the longest context that has been seen.  If the
byte has not followed there, an escape leads to the next shorter context.  The
counts stay frozen, so the code length of a byte depends on its context alone and
is worked out once, when the trees are built.  A text belongs to the language that
codes it in the fewest bits.

Letters are lower-cased (A-Z) and everything in ASCII but letters counts as blank.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.text import utf8
from starforge.tables import load

UNDETERMINED = "und"
# Bounds of the training sample: texts per language (on average) and characters per text.
SAMPLE_TEXTS = 1_000
SAMPLE_CHARS = 20_000
# Contexts kept, those with the largest shares of their languages' samples first.
MAX_CONTEXTS = 20_000
_DEPTH = 3
_BLOCK = 1 << 20

_LETTERS = set(string.ascii_lowercase.encode()) | set(range(0x80, 0x100))
_FOLDED = bytes(b if b in _LETTERS else 0x20 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths of every byte after every context, for all languages at once."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol
    size: int  # number of symbols
    context: np.ndarray  # last three symbols -> longest known context
    bits: np.ndarray  # context * size + symbol -> bits per language

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language takes for the whole text."""
        symbols = self.symbols[np.frombuffer(b" " * _DEPTH + text, np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(_DEPTH, len(symbols), _BLOCK):
            part = symbols[start - _DEPTH : start + _BLOCK]
            recent = (part[:-3] * self.size + part[1:-2]) * self.size + part[2:-1]
            total += self.bits[self.context[recent] * self.size + part[3:]].sum(axis=0, dtype=np.float64)
        return total


def _grams(symbols: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` symbols as base-``size`` numbers, with their counts."""
    codes = np.zeros(len(symbols) - length + 1, np.int64)
    for i in range(length):
        codes = codes * size + symbols[i : i + len(codes)]
    return np.unique(codes, return_counts=True)


def build_trees(texts: dict[str, list[bytes]], max_contexts: int = MAX_CONTEXTS) -> ContextTrees:
    """Count contexts in sample texts per language and freeze their code lengths."""
    languages, gap = sorted(texts), b" " * _DEPTH
    samples = [np.frombuffer((gap + gap.join(texts[lang])).translate(_FOLDED), np.uint8) for lang in languages]
    folded = np.frombuffer(_FOLDED, np.uint8)
    # Symbol 0 stands for bytes that no sample has.
    symbols = np.zeros(256, np.int64)
    for symbol, byte in enumerate(np.unique(np.concatenate(samples)), 1):
        symbols[folded == byte] = symbol
    size = int(symbols.max()) + 1

    context = np.zeros(size**_DEPTH, np.int64)
    bits = np.empty((0, size, len(languages)))
    for depth in range(_DEPTH + 1):
        counted = [_grams(symbols[sample], depth + 1, size) for sample in samples]
        seen, which = np.unique(np.concatenate([grams // size for grams, _ in counted]), return_inverse=True)
        # Shares of each language's own sample, so that one with little text keeps its contexts beside larger ones.
        frequency = np.bincount(which, np.concatenate([counts / counts.sum() for _, counts in counted]))
        known = np.sort(seen[np.argsort(-frequency, kind="stable")[: max_contexts - len(bits)]])
        if not len(known):
            break
        # Each context starts from the code lengths of the next shorter one, which an
        # escape leads to. The empty context starts from equal ones.
        if depth:
            new = bits[context[known % size ** (depth - 1)]]
        else:
            new = np.full((1, size, len(languages)), np.log2(size))
        for number, (grams, counts) in enumerate(counted):
            at = np.minimum(np.searchsorted(known, grams // size), len(known) - 1)
            kept = known[at] == grams // size
            at, symbol, counts = at[kept], grams[kept] % size, counts[kept]
            followers = np.bincount(at, minlength=len(known))
            total = np.bincount(at, counts, len(known)) + followers
            escapes = followers > 0
            new[escapes, :, number] += np.log2(total[escapes] / followers[escapes])[:, None]
            new[at, symbol, number] = np.log2(total[at] / counts)
        context.reshape(-1, size**depth)[:, known] = np.arange(len(bits), len(bits) + len(known))
        bits = np.concatenate([bits, new])
    return ContextTrees(languages, symbols, size, context, bits.reshape(-1, len(languages)).astype(np.float32))


def sample_by_language(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, list[bytes]]:
    """About ``texts`` texts per non-null ``lang``, none longer than ``chars``.

    Languages with fewer texts of that length also give stretches of their longer ones.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    short = F.length("text") <= chars
    counted = labelled.groupBy("lang").agg(F.count("*").alias("rows"), F.count_if(short).alias("short")).collect()
    sizes = {row["lang"]: row["short"] if row["short"] >= texts else row["rows"] for row in counted}
    scarce = [row["lang"] for row in counted if row["short"] < texts]
    if not sizes:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, rows in sizes.items() for x in (lang, texts / rows)))
    # Rows are drawn by a hash, so reruns draw the same.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    drawn = (
        labelled.where((draw < F.try_element_at(shares, F.col("lang"))) & (short | F.col("lang").isin(scarce)))
        .select("lang", utf8(F.col("text").substr(start.cast("int"), F.lit(chars))).alias("text"))
        .limit(2 * texts * len(sizes))
    )
    samples: dict[str, list[bytes]] = {}
    for row in drawn.collect():
        samples.setdefault(row["lang"], []).append(bytes(row["text"]))
    return samples


def predict_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learned from ``labelled (doc_id, text, lang)``.

    The score is the probability of the language if all were equally likely before.
    Texts that are null or have no letter get ``und`` and score 0, and so do all
    texts if nothing is labelled.  Columns of these two names are replaced.
    """
    samples = sample_by_language(labelled)
    trees = docs.sparkSession.sparkContext.broadcast(build_trees(samples) if samples else None)
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        def one(text: bytes) -> dict:
            if trees.value is None or not any(map(str.isalpha, text.decode(errors="replace"))):
                return {"lang_pred": UNDETERMINED, "score": 0.0}
            bits = trees.value.code_lengths(text)
            best = int(bits.argmin())
            return {"lang_pred": trees.value.languages[best], "score": 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()}

        return pa.array([one(text.as_buffer().to_pybytes()) for text in texts], result)

    predicted = docs.withColumn("lang_pred", predict(utf8(F.col("text"))))
    return predicted.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def _remainder(doc_id: Column, folds: int) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the labelled rows among them teach."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return predict_languages(rows, docs).where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them."""
    docs = load(spark, root, "documents").withColumn("held_out", _remainder(F.col("doc_id"), 3) == 1)
    return predict_languages(docs.select("doc_id", "text", "held_out"), docs.where("NOT held_out")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
