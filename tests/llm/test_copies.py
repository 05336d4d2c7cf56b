"""Exact and near deduplication against brute force on small rows."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starforge.llm import exact_dedup, simhash
from starforge.llm.components import connected_components

DOCS = "doc_id long, text string, kept string, digest string"
# Made-up texts: nulls, blanks, ties in case, repeated rows and clashing column names.
ROWS = [
    (1, "Same TEXT here", "x", "y"),
    (2, "same text here", "x", None),
    (2, "same text here", "x", None),
    (3, "É stays as it is", None, None),
    (4, "é stays as it is", None, None),
    (5, None, None, None),
    (6, "", None, None),
    (None, "SAME text here", None, None),
    (7, "one of its kind " * 500, None, None),
]


def ascii_lower(text):
    return (text or "").encode().lower()


def test_exact_copies_match_brute_force(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = ids.index(keep)
        expected += [(i, keep, len(ids), n == stays, hashlib.sha256(text).hexdigest()) for n, i in enumerate(ids)]
    found = exact_dedup.label_copies(spark.createDataFrame(ROWS, DOCS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_dropping_copies_keeps_whole_rows_once(spark):
    kept = exact_dedup.drop_copies(spark.createDataFrame(ROWS, DOCS))
    assert kept.columns == ["doc_id", "text", "kept", "digest"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7]
    assert exact_dedup.label_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_any_four_shared_positions_hold_a_listed_triple():
    triples = simhash.position_triples()
    assert len(triples) == 20
    for shared in combinations(range(8), 4):
        assert any(set(triple) <= set(shared) for triple in triples)


def slow_fingerprint(text):
    words = ascii_lower(text).split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(prints))]


def test_near_copies_match_brute_force(spark):
    words = [f"w{i * i % 997}" for i in range(400)]
    texts = [None, "", "  ", "one two", "One\ttwo"]
    texts += [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(0, 400, 20)]
    texts += [" ".join(words[k : k + 9]) for k in range(0, 100, 10)]
    prints = [slow_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    components = slow_components(prints)
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components))}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(components)


@pytest.mark.parametrize("block_rows", [3, 20_000])
def test_links_join_chains_and_split_lists(spark, block_rows):
    rng = np.random.default_rng(7)
    prints = [0]
    for _ in range(120):  # a chain of neighbours, far apart at its ends, and some loners
        prints.append(prints[-1] ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    prints = sorted(set(prints) | {int(x) for x in rng.integers(0, 2**63, 50)})
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 4, block_rows)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for s, c in zip(signed, slow_components(prints)):
        groups[c].add(s)
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {
        frozenset({root} | {n for n, r in roots.items() if r == root}) for root in set(roots.values())
    }


def test_bit_distances_beyond_the_guarantee_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.range(1).selectExpr("id AS fingerprint"), 5)


def test_near_copies_of_repeated_rows_and_of_none(spark):
    rows = [(3, "one text", "x", "y"), (3, "one text", "x", "y"), (2, "One TEXT", None, None), (None, "one text", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted(map(repr, ((r.doc_id, r.component_id) for r in found))) == ["(2, 2)", "(3, 2)", "(3, 2)", "(None, 2)"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_components_around_a_node_with_many_links(spark):
    hub = [(500, n) for n in range(1000, 3000)]
    chain = [(n, n + 1) for n in range(20)]
    links = spark.createDataFrame([*hub, *chain, (7, 7), (1, 0), (20, 500)], "low long, high long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {n: 0 for n in [*range(1, 21), 500, *range(1000, 3000)]}
