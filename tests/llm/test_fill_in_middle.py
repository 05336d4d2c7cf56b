"""Fill-in-the-middle texts against a plain version with regular expressions."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.fill_in_middle import cut_at_lines, middle_last, restored

# Made-up texts: nulls, blank and unended lines, wide characters, markers, repeated rows.
TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "one line",
    "one\ntwo\nthree\nfour",
    "één\ntwee €\n\nvier 🙂🙂\n",
    "holds a <P> marker\nand more",
    "almost <P a marker\n> <S\nM>",
    "a\n" * 1000 + "é" * 9 + "\nend",
    "x" * 20_000,
]
ROWS = [(number, text, "clash", 1) for number, text in enumerate(TEXTS * 6)] + [(3, "a\nb", "c", 2)] * 2 + [(None, "a\nb\nc", None, None)]
SCHEMA = "doc_id long, text string, form string, n int"


def expected(doc_id, text, percent=100):
    text = text or ""
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return (doc_id, text, n, "plain", None, None, text)
    low, high = sorted(x % (n + 1) for x in h[:2])
    p, m, s = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return (doc_id, text, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
    return (doc_id, text, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("percent", [100, 40])
def test_matches_plain_version_and_is_restored(spark, percent):
    result = middle_last(spark.createDataFrame(ROWS, SCHEMA), percent)
    assert by_text(result.collect()) == by_text(expected(i, t, percent) for i, t, *_ in ROWS)
    assert result.where(restored(result.output, result.form) != result.text).count() == 0
    assert {r.form for r in result.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert middle_last(spark.createDataFrame([], SCHEMA)).collect() == []


def test_cuts_in_a_slice_of_a_batch():
    texts = ["skipped\n\n", "a\nb\nc", "", "é\n" * 20, "no end"]
    array = pa.array([t.encode() for t in texts]).slice(1)
    for first in range(23):
        for second in (0, 7, 20):
            got = cut_at_lines(array, np.full(4, first), np.full(4, second))
            for lines, prefix, middle, text in zip(*got, texts[1:]):
                parts = re.findall(r"[^\n]*\n|[^\n]+", text)
                low, high = sorted((first % (len(parts) + 1), second % (len(parts) + 1)))
                assert (lines, prefix, middle) == (len(parts), len("".join(parts[:low])), len("".join(parts[low:high])))
