"""Token alignment against a plain version that compares all byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from starforge.llm import token_alignment
from starforge.llm.token_alignment import align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the vocabularies")

# Made-up texts: nulls, copies, blanks, special strings, a piece marker, characters no vocabulary holds.
TEXTS = [
    None,
    "",
    " ",
    "The quick brown fox jumps over the lazy dogs.",
    "The quick brown fox jumps over the lazy dogs.",
    "banana bananas ananas",
    "naïve café über Straße\n\tеда 中文字符 🙂🙃",
    "price: 1234567.89  <|endoftext|> </s> <0x41>",
    "holds ▁ the piece marker",
    "​zero\x00width\r\n",
    "blanks" + " " * 3000 + "and" + "\n" * 2500 + "  more" + "\t" * 1500,
    "the dogs and the fox " * 300,
]
SCHEMA = "doc_id long, text string, n_a string, row int"


def expected():
    """Every A-B pair of overlapping tokens, by comparing byte ranges; A by another implementation."""
    level_a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    level_a.encode_special_tokens = True
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        both = token_alignment.Tokenizers(a.read(), b.read())
    rows, links = [], []
    for doc_id, text in enumerate(TEXTS):
        ids = [[], []]
        if text:
            ids = [level_a.encode(" " + text, add_special_tokens=False).ids, both.pieces.encode(text)]
        tokens = [[both.a_bytes[i] for i in ids[0]], [both.b_bytes[i] for i in ids[1]]]
        if any(b"".join(t) != (" " + (text or "")).encode() for t in tokens):
            rows.append((doc_id, 0, 0, 0, 0, ""))
            links.append([])
            continue
        ranges = []
        for side in (0, 1):
            end, spans = 0, []
            for i, token in zip(ids[side], tokens[side]):
                spans.append((end, end := end + len(token), i))
            ranges.append(spans)
        shared = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
        groups, last = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for s, e, i in side if last < e <= end) for side in ranges))
            last = end
        found, first = [], 0
        for s, e, a in ranges[0]:
            while ranges[1][first][1] <= s:
                first += 1
            for s2, e2, b in ranges[1][first:]:
                if s2 >= e:
                    break
                found.append((a, b))
        links.append(found)
        rows.append((doc_id, len(ids[0]), len(ids[1]), len(shared), len(found), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    documents = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (a, _), count in documents.items():
        best[a] = max(best[a], count)
    return [
        (*row[:5], sum(documents[p] == best[p[0]] for p in found), sum(documents[p] for p in found), row[5])
        for row, found in zip(rows, links)
    ]


@pytest.mark.parametrize("known_pairs", [token_alignment.KNOWN_PAIRS, 40, 1])
def test_matches_plain_version(spark, known_pairs):
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    assert sorted(map(tuple, align_tokens(docs, FOLDER, known_pairs).collect())) == expected()


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same text", None, None)] * 2 + [(None, "same text", None, None)], SCHEMA)
    rows = align_tokens(docs, FOLDER).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"]
    assert {(r.n_links == r.n_best, r.count_sum == 3 * r.n_links) for r in rows} == {(True, True)}


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), FOLDER).collect() == []
