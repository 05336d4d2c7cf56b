"""Scoring texts for toxicity with subsequence-kernel support vector machines.

The kernel compares words and phrases by the runs of four characters that they share,
where one other character may stand between any two of the four.  Each such gap
lowers the weight of a match.  So ``id.iot`` or ``idxiot`` still resemble ``idiot``,
and so does ``i d i o t``, as single letters in a row are read as one word.  In
phrases the runs go across blanks, which tells an insult made of ordinary words from
these words in another order or company.

Training labels belong to whole texts.  Their sentences pass the labels on to the
words and phrases in them: those that stand in toxic texts far more often than chance
allows are the positive examples, and those of clean texts the negative ones.  One
machine learns words.  A second one learns phrases, from toxic texts in which no
single word tells.  Nyström landmarks span the space in which a machine is trained.
Its weights are then summed over the landmarks into one weight per subsequence,
which makes scoring a table lookup.

A text's score comes from its three most toxic words and its most toxic phrases, by a
logistic function fitted on texts that the machines were not trained on.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.tables import load

# Bounds of the training sample: texts (on average) and characters per text.
SAMPLE_TEXTS = 8_000
SAMPLE_CHARS = 20_000
LANDMARKS = 512
_NEGATIVE_WORDS = 10_000
_TOP_WORDS = 3
_PHRASE_WORDS = (2, 3)
# A phrase needs more toxic texts than a word, as there are many more phrases to pick from.
_MIN_PHRASE_TEXTS = 5
# Clean texts whose phrases a machine learns from.
_PHRASE_TEXTS = 2_000
_PUNCTUATION = ".,;:!?\"'()"
_SENTENCE_END = re.compile(r"[.!?\n]+\s*")
# A word counts as toxic when its odds of standing in a toxic text are surely ten times as high.
_MIN_EVIDENCE = float(np.log(10))

# Symbols: 0 blank, 1-26 a-z, 27-38 other letters by code point, 39 anything else.
_SYMBOLS = 40
_GAP_WEIGHT = 0.6
# Distances between the four characters of a subsequence.
_STEPS = list(product((1, 2), repeat=3))
_WEIGHTS = [_GAP_WEIGHT ** (sum(steps) - 3) for steps in _STEPS]


def symbols_of(text: str) -> np.ndarray:
    """The lower-cased text as symbols, with a blank at both ends and blanks between single letters left out."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    symbols = np.full(len(points), 39, np.int64)
    letters = (points >= 97) & (points <= 122)
    symbols[letters] = points[letters] - 96
    other = points >= 0xAA
    symbols[other] = 27 + points[other] % 12
    symbols[(points == 32) | (points >= 9) & (points <= 13) | (points == 0xA0)] = 0
    blank = symbols == 0
    if len(blank) > 4:
        between = blank[:-4] & ~blank[1:-3] & blank[2:-2] & ~blank[3:-1] & blank[4:]
        if between.any():
            symbols = np.delete(symbols, np.flatnonzero(between) + 2)
    return symbols


def subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, int, float]]:
    """For each gap pattern, the code of the subsequence that starts at each place, how far it reaches, and its weight."""
    padded = np.r_[symbols, np.zeros(6, np.int64)]
    pairs = {step: padded[:-step] * _SYMBOLS + padded[step:] for step in (1, 2)}
    for (first, second, third), weight in zip(_STEPS, _WEIGHTS):
        later = first + second
        codes = pairs[first][: len(symbols)] * _SYMBOLS**2 + pairs[third][later : later + len(symbols)]
        yield codes, later + third, weight


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Kernel norm of words or phrases of these lengths (blanks at both ends included) without repeated subsequences."""
    squares = sum(w**2 * np.maximum(0, lengths - sum(steps)) for steps, w in zip(_STEPS, _WEIGHTS))
    return np.sqrt(np.maximum(squares, 1.0))


@dataclass(frozen=True)
class Machine:
    """Weight of each subsequence and the bias of a machine that puts clean examples at -1 or below, toxic ones at 1 or above."""

    weights: np.ndarray
    bias: float

    def above_clean(self, symbols: np.ndarray, sizes: Iterable[int]) -> Iterator[np.ndarray]:
        """For each size, how far the scores of all runs of so many words are above -1, up to 2."""
        sums = [(np.r_[0.0, np.cumsum(self.weights[codes], dtype=float)], reach, weight) for codes, reach, weight in subsequences(symbols)]
        blanks = np.flatnonzero(symbols == 0)
        for size in sizes:
            starts, ends = blanks[:-size], blanks[size:]
            inside = sum(weight * (total[np.maximum(starts, ends - reach + 1)] - total[starts]) for total, reach, weight in sums)
            yield np.clip(inside / _norms(ends - starts + 1) + self.bias + 1, 0, 2)


@dataclass(frozen=True)
class ToxicityModel:
    """The machines for words and phrases (none if no phrase is known), and the logistic function over their top scores."""

    words: Machine
    phrases: Machine | None
    logistic: np.ndarray

    def top_scores(self, text: str) -> np.ndarray:
        """The highest word scores of a text in descending order, then the highest score of phrases of each length."""
        symbols = symbols_of(text)
        above = np.r_[next(self.words.above_clean(symbols, [1])), np.zeros(_TOP_WORDS)]
        top = np.sort(np.partition(above, -_TOP_WORDS)[-_TOP_WORDS:])[::-1]
        if self.phrases is None:
            return np.r_[top, np.zeros(len(_PHRASE_WORDS))]
        return np.r_[top, [scores.max(initial=0) for scores in self.phrases.above_clean(symbols, _PHRASE_WORDS)]]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logistic @ np.r_[1, self.top_scores(text)], -500, 500))))


def _vectors(examples: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Subsequence codes and weights of each word or phrase, scaled to about unit norm."""
    vectors = []
    for example in examples:
        symbols = symbols_of(example)
        parts = [(codes[: max(0, len(symbols) - reach)], weight) for codes, reach, weight in subsequences(symbols)]
        weights = np.repeat([weight for _, weight in parts], [len(codes) for codes, _ in parts])
        vectors.append((np.concatenate([codes for codes, _ in parts]), weights / _norms(np.array(len(symbols)))))
    return vectors


def _kernel(vectors, landmarks) -> np.ndarray:
    """Kernel of each vector with each landmark."""
    columns = np.unique(np.concatenate([codes for codes, _ in landmarks]))
    place = np.full(_SYMBOLS**4, len(columns))
    place[columns] = np.arange(len(columns))
    table = np.zeros((len(columns) + 1, len(landmarks)))
    for number, (codes, weights) in enumerate(landmarks):
        np.add.at(table[:, number], place[codes], weights)
    return np.array([weights @ table[place[codes]] for codes, weights in vectors])


def _train_machine(features: np.ndarray, labels: np.ndarray, costs: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the bias."""
    inputs = np.c_[features, np.ones(len(features))]
    ridge = np.eye(inputs.shape[1])
    ridge[-1, -1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        inside = labels * (inputs @ weights) < 1
        part = inputs[inside] * costs[inside, None]
        new = np.linalg.solve(ridge + part.T @ inputs[inside], part.T @ labels[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression with a constant first column, by Newton steps."""
    inputs = np.c_[np.ones(len(inputs)), inputs]
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        hessian = inputs.T @ (inputs * (odds * (1 - odds))[:, None]) + 1e-2 * np.eye(len(weights))
        weights = weights - np.linalg.solve(hessian, inputs.T @ (odds - labels) + 1e-2 * weights)
    return weights


def _without_repeats(texts: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Leave out texts most of whose sentences came before, so that copies don't pass for evidence."""
    seen: set[int] = set()
    kept = []
    for text, label in texts:
        sentences = {hash(s) for s in _SENTENCE_END.split(text) if s}
        if 2 * len(sentences & seen) <= len(sentences):
            kept.append((text, label))
        seen |= sentences
    return kept


def _evidence(example: str, counts: dict[int, Counter], sizes: Counter) -> float:
    """Lower bound, at two standard errors, of the log odds ratio of standing in a toxic text."""
    toxic, clean = counts[1][example] + 0.5, counts[0][example] + 0.5
    ratio = np.log(toxic / (sizes[1] + 1 - toxic)) - np.log(clean / (sizes[0] + 1 - clean))
    return ratio - 2 * np.sqrt(1 / toxic + 1 / clean)


def toxic_words(texts: list[tuple[tuple[str, ...], int]]) -> list[str]:
    """Words that mark toxic texts, the surest first, from the distinct words and label of each text.

    Texts with a word found are set aside, and the others are searched again.  So a
    rare insult is not held against the many toxic texts that use another one.  What
    is left may lean to one language or subject, so a word must also stand mainly in
    toxic texts among all.
    """
    found: list[str] = []
    overall = {label: Counter(word for words, own in texts if own == label for word in words) for label in (0, 1)}
    while True:
        counts = {0: Counter(), 1: Counter()}
        for words, label in texts:
            counts[label].update(words)
        sizes = Counter(label for _, label in texts)

        candidates = sorted(((_evidence(w, counts, sizes), w) for w, n in counts[1].items() if n >= 3 and len(w) > 2), reverse=True)
        added = [w for value, w in candidates if value > _MIN_EVIDENCE and overall[1][w] >= 4 * overall[0][w]]
        if not added:
            return found
        found += added
        texts = [(words, label) for words, label in texts if set(added).isdisjoint(words)]


def _words(text: str) -> list[str]:
    return [word.strip(_PUNCTUATION) for word in text.lower().split()]


def _phrases(text: str) -> set[str]:
    """All runs of two and three words inside the sentences of a text."""
    found = set()
    for sentence in _SENTENCE_END.split(text):
        words = _words(sentence)
        for size in _PHRASE_WORDS:
            found.update(map(" ".join, zip(*(words[i:] for i in range(size)))))
    return found


def toxic_phrases(texts: list[tuple[str, int]], known: set[str]) -> list[str]:
    """Phrases that mark those toxic texts in which none of the ``known`` words stands, the surest first."""
    left = [text for text, label in texts if label and known.isdisjoint(_words(text))]
    counts = {0: Counter(), 1: Counter(phrase for text in left for phrase in _phrases(text))}
    candidates = {phrase for phrase, n in counts[1].items() if n >= _MIN_PHRASE_TEXTS}
    if not candidates:
        return []
    clean = [text for text, label in texts if not label]
    for text in clean:
        counts[0].update(candidates & _phrases(text))
    sizes = Counter({0: len(clean), 1: len(left)})
    ranked = sorted(((_evidence(phrase, counts, sizes), phrase) for phrase in candidates), reverse=True)
    return [phrase for value, phrase in ranked if value > _MIN_EVIDENCE and counts[1][phrase] >= 4 * counts[0][phrase]]


def _fit_machine(positive: list[str], negative: list[str], landmarks: int) -> Machine:
    """Train a machine on toxic and clean words or phrases; the first of each kind listed count most."""
    vectors = _vectors(positive + negative)
    # Landmarks are the surest toxic examples and the clean ones most like them.
    sure = min(len(positive), landmarks // 2)
    likeness = _kernel(vectors[len(positive) :], vectors[:sure]).max(axis=1, initial=0) if negative else np.zeros(0)
    closest = np.argsort(-likeness, kind="stable")[: landmarks - sure] + len(positive)
    chosen = vectors[:sure] + [vectors[i] for i in closest]
    values, directions = np.linalg.eigh(_kernel(chosen, chosen))
    useful = values > 1e-6 * values.max()
    whiten = directions[:, useful] / np.sqrt(values[useful])
    labels = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    costs = np.where(labels > 0, 10.0 * max(1, len(negative) / len(positive)) ** 0.5, 10.0)
    trained = _train_machine(_kernel(vectors, chosen) @ whiten, labels, costs)
    weights = np.zeros(_SYMBOLS**4, np.float32)
    for (codes, parts), factor in zip(chosen, whiten @ trained[:-1]):
        np.add.at(weights, codes, (factor * parts).astype(np.float32))
    return Machine(weights, float(trained[-1]))


def train(texts: list[tuple[str, int]], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the model on ``(text, label)`` pairs with label 1 for toxic.

    Without clearly toxic words and phrases the score is the share of toxic texts for any text.
    """
    texts = _without_repeats(texts)
    for_machines, for_scores = texts[::2] + texts[1::4], texts[3::4]
    # Tuples of shared strings take a fraction of the memory that sets would.
    words = [(tuple({sys.intern(word) for word in _words(text)}), label) for text, label in for_machines]
    toxic = toxic_words(words)
    word_machine, phrase_machine = Machine(np.zeros(_SYMBOLS**4, np.float32), -1.0), None
    if toxic:
        clean = Counter(word for found, label in words if not label for word in found)
        word_machine = _fit_machine(toxic, [w for w, _ in clean.most_common() if w not in set(toxic)][:_NEGATIVE_WORDS], landmarks)
    phrases = toxic_phrases(for_machines, set(toxic))
    if phrases:
        # The clean phrases that matter share words with toxic ones; these words alone are clean too.
        shared = {word for phrase in phrases for word in phrase.split()}
        clean = Counter(sorted(shared))
        for text in [text for text, label in for_machines if not label][:_PHRASE_TEXTS]:
            clean.update(phrase for phrase in _phrases(text) if not shared.isdisjoint(phrase.split()))
        negative = sorted(shared) + [p for p, _ in clean.most_common() if p not in shared and p not in set(phrases)]
        phrase_machine = _fit_machine(phrases, negative[:_NEGATIVE_WORDS], landmarks)
    model = ToxicityModel(word_machine, phrase_machine, np.zeros(0))
    inputs = np.array([model.top_scores(text) for text, _ in for_scores]).reshape(-1, _TOP_WORDS + len(_PHRASE_WORDS))
    logistic = _fit_logistic(inputs, np.array([label for _, label in for_scores], float))
    return ToxicityModel(word_machine, phrase_machine, logistic)


def sample_labelled(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> list[tuple[str, int]]:
    """About ``texts`` whole labelled texts, none longer than ``chars``, in an order that reruns repeat."""
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = texts / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share).limit(2 * texts)
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= chars)
        .join(F.broadcast(drawn), "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
        .limit(2 * texts)
        .select("text", "toxic")
    )
    return [(row["text"], row["toxic"]) for row in rows.collect()]


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, learned from ``labelled (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Null text counts as empty.  A column named ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sample_labelled(labelled, labels)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(text.as_py() or "") for text in texts], pa.float64())

    return docs.withColumn("score", score("text"))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = load(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scored = score_toxicity(docs, docs.where("NOT held_out"), load(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
