"""Finding licence notices with a positional index of rare words.

The index holds the rarest words of each licence notice with their positions;
rareness is measured over all documents.  A document's rare licence words vote for
the places where a notice would start.  Places with enough votes are compared with
the whole notice, and its key phrase must stand there word for word.

Fixed phrases are reported wherever their words stand one after the other.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import licence_texts
from starforge.llm.text import alphanumeric_words, utf8
from starforge.tables import load

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_RARE_WORDS = 4
# Share of a notice's word weights that must match in place.
MIN_SCORE = 0.8


def _split(text: str) -> list[bytes]:
    return alphanumeric_words(text.encode())


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many rows of ``docs`` each word of the (small) vocabulary stands, and the number of rows."""

    @F.arrow_udf("array<string>")
    def known_words(texts: pa.Array) -> pa.Array:
        found = (vocabulary.intersection(alphanumeric_words(t.as_buffer().to_pybytes())) for t in texts)
        return pa.array([[""] + [word.decode() for word in words] for words in found], pa.list_(pa.string()))

    counts = docs.select(F.explode(known_words(utf8(F.col("text")))).alias("word")).groupBy("word").count().collect()
    by_word = {row["word"].encode(): row["count"] for row in counts}
    return by_word, by_word.pop(b"", 0)


class NoticeIndex:
    """Postings of each notice's rarest words, and all word weights."""

    def __init__(self, frequencies: dict[bytes, int], rows: int, notices=None, phrases=PHRASES):
        self.notices = [(label, _split(notice), _split(key)) for label, notice, key in notices or licence_texts.notices()]
        self.phrases = [(_split(phrase), label) for phrase, label in phrases.items()]
        self.weight = {
            word: math.log((rows + 2) / (frequencies.get(word, 0) + 1)) for _, words, _ in self.notices for word in words
        }
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.notices):
            rarest = sorted(set(words), key=lambda w: (-self.weight[w], w))[:_RARE_WORDS]
            for position, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((number, position))
        self.keys: dict[bytes, list[list[bytes]]] = defaultdict(list)
        for key in sorted({tuple(key) for _, _, key in self.notices if key}):
            self.keys[key[0]].append(list(key))
        self.looked_up = set(self.postings) | {words[0] for words, _ in self.phrases} | set(self.keys)

    def scan(self, text: bytes) -> dict:
        """Number of words, places of fixed phrases, and matching notices with their start and score."""
        words = alphanumeric_words(text)
        known = [(at, word) for at, word in enumerate(words) if word in self.looked_up]
        places = [
            {"label": label, "start": at}
            for at, word in known
            for phrase, label in self.phrases
            if word == phrase[0] and words[at : at + len(phrase)] == phrase
        ]
        # Where each key phrase stands. A notice whose phrase is nowhere in the text gets no votes.
        key_starts = defaultdict(list)
        for at, word in known:
            for key in self.keys.get(word, ()):
                if words[at : at + len(key)] == key:
                    key_starts[tuple(key)].append(at)
        postings = {
            word: [(n, position) for n, position in self.postings[word] if not self.notices[n][2] or tuple(self.notices[n][2]) in key_starts]
            for word in {word for _, word in known if word in self.postings}
        }
        votes = Counter((number, at - position) for at, word in known for number, position in postings.get(word, ()))
        notices = []
        for (number, start), count in votes.items():
            label, notice, key = self.notices[number]
            if count < 2:
                continue
            starts = key_starts.get(tuple(key), ())
            following = bisect_left(starts, start)
            if key and (following == len(starts) or starts[following] >= start + len(notice)):
                continue
            matching = sum(
                self.weight[word] for at, word in enumerate(notice, start) if 0 <= at < len(words) and words[at] == word
            )
            score = min(1.0, matching / sum(self.weight[word] for word in notice))
            if score >= MIN_SCORE:
                notices.append({"label": label, "start": start, "score": score})
        return {"n_words": len(words), "phrases": places, "notices": notices}


def licence_notices(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, phrases (label, start) and notices (label, start, score).

    Starts count words from 0.  Null text counts as empty.  Columns other than
    ``doc_id`` and ``text`` are ignored.  Repeated rows are judged alike, and an empty
    table gives an empty result.
    """
    vocabulary = {word for _, notice, _ in licence_texts.notices() for word in _split(notice)}
    index = NoticeIndex(*document_frequencies(docs, vocabulary))
    place = [("label", pa.string()), ("start", pa.int64())]
    found = pa.struct(
        [
            ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct(place))),
            ("notices", pa.list_(pa.struct([*place, ("score", pa.float64())]))),
        ]
    )

    @F.arrow_udf(
        "struct<n_words: bigint, phrases: array<struct<label: string, start: bigint>>, "
        "notices: array<struct<label: string, start: bigint, score: double>>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(text.as_buffer().to_pybytes()) for text in texts], found)

    return docs.select("doc_id", scan(utf8(F.col("text"))).alias("found")).select("doc_id", "found.*")


def licences_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the fixed phrases."""

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licence_notices(load(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )
