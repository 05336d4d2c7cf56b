"""Language identification and toxicity on made-up languages, by held-out accuracy."""

import random

import numpy as np

from starforge.llm import language_id, toxicity

RNG = random.Random(5)
SYLLABLES = {"xx": ["ta", "ko", "mi", "ru"], "yy": ["str", "ein", "üb", "och"]}
INSULTS = ["zwerfix", "quampel"]


def words(lang, n):
    return ["".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 3))) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(words(lang, 20)), lang, "x") for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    asked = [(i, " ".join(words(lang, 6)), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    asked += [(100, None, "und"), (101, "12 -- 34", "und"), (102, "", "und")]
    questions = spark.createDataFrame(asked, "doc_id long, text string, expected string")
    found = language_id.predict_languages(questions, docs).collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in found)
    assert language_id.drop_undetermined(docs).columns == docs.columns
    assert {r.lang_pred for r in language_id.predict_languages(questions, docs.limit(0)).collect()} == {"und"}


def test_languages_with_long_texts_only_are_learned(spark):
    rows = [(i, " ".join(words(lang, 20 if lang == "xx" else 6_000)), lang) for i, lang in enumerate(["xx", "yy"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.sample_by_language(docs)
    assert {lang: len(texts) for lang, texts in samples.items()} == {"xx": 10, "yy": 10}
    assert {len(text.decode()) for text in samples["yy"]} == {language_id.SAMPLE_CHARS}
    assert all(r.lang_pred == r.lang for r in language_id.predict_languages(docs, docs).collect())


def test_code_lengths_follow_the_escape_rule():
    trees = language_id.build_trees({"aa": [b"ababab"]})
    known, unknown = trees.code_lengths(b"abab")[0], trees.code_lengths(b"bbaa")[0]
    assert known < unknown and np.isfinite(unknown)
    # Parts of a text add up, as the context reaches three bytes back.
    assert np.isclose(trees.code_lengths(b"ab   ab"), trees.code_lengths(b"ab   ") + trees.code_lengths(b"ab"), rtol=1e-5)


def test_toxic_texts_are_found_also_with_gaps(spark):
    def text(toxic):
        found = words("xx", 30)
        for _ in range(3 * toxic):
            found.insert(RNG.randrange(30), RNG.choice(INSULTS))
        return " ".join(found)

    rows = [(i, text(i % 2)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(300)] + [(None, 1, 1), (0, None, 1)], "doc_id long, toxic int, score int")
    hidden = [(500, "ta ko zwer.fix mi quamp-el z w e r f i x"), (501, None), (502, ""), (503, "takomi " * 3000)]
    asked = docs.where("doc_id >= 300").unionByName(spark.createDataFrame(hidden, docs.schema))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert scores[500] > 0.5 > max(scores[501], scores[502], scores[503])
    assert toxicity.score_toxicity(docs.limit(3), docs, labels.limit(0)).count() == 3


def test_insults_made_of_ordinary_words_are_found():
    # Made-up insults: phrases whose words also stand in clean texts, alone and in other company.
    rng = np.random.default_rng(8)
    ordinary = [*words("xx", 40), "old", "green", "lamp"]

    def text(toxic):
        found = list(rng.choice(ordinary, 40))
        at = int(rng.integers(40))
        return " ".join(found[:at] + ["old green lamp" if toxic else "lamp old green"] + found[at:])

    texts = [(text(label), int(label)) for label in rng.random(800) < 0.25]
    model = toxicity.train(texts[:600])
    found = [(model.score(text) >= 0.5) == bool(label) for text, label in texts[600:]]
    assert np.mean(found) > 0.97
    assert model.score("so old gre.en lamp") > 0.5 > model.score("green old lamp")


def test_a_language_with_little_text_keeps_its_contexts():
    """Made-up languages: a large one with many contexts, and a small one with few."""
    letters = "abcdefghijklmnop"
    large = [" ".join(a + b + c for b in letters for c in letters).encode() for a in letters] * 20
    samples = {"large": large, "small": [b"xyz zyx xyz zyx"]}
    everything = language_id.build_trees(samples).code_lengths(b"xyz zyx xyz")
    bounded = language_id.build_trees(samples, max_contexts=350).code_lengths(b"xyz zyx xyz")
    assert np.allclose(bounded[1], everything[1])
    # A bound that the short contexts use up leaves out the longer ones.
    few = language_id.build_trees(samples, max_contexts=18).code_lengths(b"xyz zyx xyz")
    assert few[1] < few[0]
