"""Fill-in-the-middle training texts: move the middle lines of a text to its end.

A text is cut at two line ends into prefix, middle and suffix, which come back in
another order behind markers, so that a model learns to fill gaps.

The cut points are found in all texts of a batch at once.  The batch's UTF-8 is
viewed as 64-bit words.  Arithmetic marks the bytes that end a line, eight at a
time, and a bit count gives the marks per word.  The k-th line end is then a
search in the running counts and a selection inside one word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.text import utf8
from starforge.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH_BYTE = np.uint64(0x0101010101010101)
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH_BITS = np.uint64(0x8080808080808080)
_ONE = np.uint64(1)


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The high bit of every byte in ``words`` that equals ``byte``."""
    differing = words ^ (_EACH_BYTE * np.uint64(byte))
    return ~(((differing & _LOW_BITS) + _LOW_BITS) | differing | _LOW_BITS)


def inner_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte in ``words`` that continues a UTF-8 character."""
    return words & ~(words << _ONE) & _HIGH_BITS


class Marks:
    """Counting and finding marked bytes by position."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, ends: np.ndarray) -> np.ndarray:
        """Marks in front of each byte position."""
        word, bits = ends >> 3, (8 * (ends & 7)).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((_ONE << bits) - _ONE))

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Byte positions of the marks with these numbers, counted from 1."""
        word = np.searchsorted(self.before, numbers) - 1
        left, marks = numbers - self.before[word], self.marks[word]
        for _ in range(7):
            marks = np.where(left > 1, marks & (marks - _ONE), marks)
            left = left - 1
        lowest = marks & (~marks + _ONE)
        return 8 * word + (np.bitwise_count(lowest - _ONE) >> 3)


def cut_at_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines, characters of the prefix and characters of the middle of each UTF-8 text.

    The numbers ``first`` and ``second``, modulo the lines plus one, say after how
    many lines the text is cut; the smaller one ends the prefix.
    """
    if not len(texts):
        return (np.zeros(0, np.int64),) * 3
    texts = texts.cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    padded = np.zeros(size // 8 * 8 + 8, np.uint8)
    if size:
        padded[:size] = np.frombuffer(values, np.uint8, size, base)
    words = padded.view("<u8")
    starts, ends = offsets[:-1] - base, offsets[1:] - base

    line_ends, inner = Marks(equal_bytes(words, ord("\n"))), Marks(inner_bytes(words))
    ended_before = line_ends.count(starts)
    unended = (ends > starts) & (padded[ends - 1] != ord("\n"))
    lines = line_ends.count(ends) - ended_before + unended

    def cut(after: np.ndarray) -> np.ndarray:
        place = np.where(after == 0, starts, ends)
        inside = (after > 0) & (after < lines)
        place[inside] = line_ends.find((ended_before + after)[inside]) + 1
        return place

    one, other = first % (lines + 1), second % (lines + 1)
    cuts = [starts, cut(np.minimum(one, other)), cut(np.maximum(one, other))]
    characters = [place - inner.count(place) for place in cuts]
    return lines, characters[1] - characters[0], characters[2] - characters[1]


def middle_last(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, text, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the text's lines.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``, where the output is the text.
    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these with
    the suffix first.  Empty texts and texts that hold a marker stay plain; their
    ``prefix_chars`` and ``middle_chars`` are null.  Cuts and form depend only on
    ``seed`` and ``doc_id``, so reruns agree, and rows that share an id (or have
    none) are cut by the same numbers.  Null text counts as empty.  An empty table
    gives an empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    names = ["lines", "prefix_chars", "middle_chars"]

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = cut_at_lines(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in found], names)

    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")

    text = F.col("text")
    held = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | held | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.substring(text, F.lit(1), F.col("prefix_chars"))
    middle = F.substring(text, F.col("prefix_chars") + 1, F.col("middle_chars"))
    suffix = F.substring(text, F.col("prefix_chars") + F.col("middle_chars") + 1, F.length(text))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    arranged = F.col("form") != "plain"
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", form.alias("form"), cuts(utf8(text), draw(0), draw(1)).alias("cuts"))
        .select("doc_id", "text", "form", "cuts.*")
        .withColumn("output", output)
        .select(
            "doc_id",
            "text",
            F.col("lines").alias("n"),
            "form",
            F.when(arranged, F.col("prefix_chars")).alias("prefix_chars"),
            F.when(arranged, F.col("middle_chars")).alias("middle_chars"),
            "output",
        )
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``middle_last`` rearranged into ``output``."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents, with digests of the output and of the text rebuilt from it."""
    return middle_last(load(spark, root, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
