"""Suffix arrays against plain sorting, and removed repeats against comparing all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from starforge.llm.repeated_text import remove_repeats
from starforge.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, bytes int, spans string"
WORDS = "alpha beta gamma delta é 漢字 epsilon zeta eta theta".split()


def expected(rows, length):
    """What is left of each text, counting every string of the corpus."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    times = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    result = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result.append((doc_id, len(text), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), kept))
    return result


def made_up_rows(seed):
    """Made-up texts that quote shared passages, repeat themselves, and differ by single characters."""
    rng = random.Random(seed)

    def prose(words):
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "x1"]) for _ in range(words))

    passages = [prose(n) for n in (4, 9, 15, 40)]
    texts = [None, "", "short", "a" * 90, "ab" * 70, "a" * 23, passages[3], passages[3], passages[3][:-1] + "!"]
    for _ in range(40):
        texts.append(prose(rng.randrange(1, 12)) + rng.choice(passages) + prose(rng.randrange(12)) + rng.choice(passages))
    return list(enumerate(texts)) + [(3, "a" * 90), (None, passages[2]), (None, None)]


def by_text(rows):
    return sorted(((d, n, r, s, bytes(k)) for d, n, r, s, k in rows), key=repr)


@pytest.mark.parametrize("length, max_stretches", [(24, 20_000), (24, 3), (64, 20_000), (200, 20_000)])
def test_matches_counting_all_strings(spark, length, max_stretches):
    rows = made_up_rows(length)
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA).repartition(5)
    assert by_text(remove_repeats(docs, length, max_stretches).collect()) == by_text(expected(rows, length))


def test_empty_table_and_wrong_length(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(docs, 100)


def test_suffixes_in_order():
    rng = random.Random(5)
    for _ in range(2000):
        symbols = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        assert suffix_order(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
