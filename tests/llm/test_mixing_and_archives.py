"""Source mixing against its targets, and web archives by round trip."""

import base64
import gzip
import hashlib
from collections import defaultdict

from starforge.llm import mixing, warc

DOCS = "doc_id long, text string, source string, size string, copies string"


def slow_targets(sizes, weights, share):
    total, limit = share * sum(sizes.values()), {s: 2 * n for s, n in sizes.items()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = total - sum(limit[s] for s in full)
        level = left / max(1e-9, sum(w for s, w in weight.items() if s not in full))
        over = {s for s in sizes if s not in full and level * weight[s] > limit[s]}
        if not over:
            return {s: limit[s] if s in full else level * weight[s] for s in sizes}
        full |= over


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i * 37 % 90), ["b", "a", None, "c"][i % 7 % 4], None, None) for i in range(600)]
    rows += [(None, None, "empty", None, None), (1000, "long " * 5000, "a", None, None)]
    found = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    expected = slow_targets(sizes, (3, 1, 2), 1.5)
    assert len(found) == len(rows)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * max(1, expected[s])
        assert abs(taken[s] - target[s]) <= 50


def test_mixed_corpus_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x", None), (2, "c d", "s", "x", None)], DOCS)
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == 3
    assert mixing.repeat_by_mix(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    html = {1: "<p>one", 2: long, 3: "<p>one", 4: None, 5: "", 6: long, 7: "0\r\n\r\n"}
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\nX: y", v, 1) for k, v in html.items()], "page_id long, url string, html string, digest int")
    warc.write_archives(pages, str(tmp_path / "archives"), segment_bytes=10_000)
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None),
        5: ("revisit", 4), 6: ("revisit", 2), 7: ("response", None),
    }
    for k, r in found.items():
        payload = (html[k] or "").encode()
        assert r.complete and r.payload_bytes == len(payload)
        assert r.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if r.record_type == "response":
            assert bytes(r.payload) == payload


def test_a_lost_segment_is_noticed(spark, tmp_path):
    records = warc.page_records(1, "u", b"x" * 5000, None, 1000)
    assert len(records) > 3
    (tmp_path / "part.warc.gz").write_bytes(gzip.compress(b"".join(r + b"\r\n\r\n" for r in records[:2] + records[3:])))
    row = warc.read_archives(spark, str(tmp_path)).first()
    assert (row.page_id, row.complete, row.payload) == (1, False, None)


PAGES = "page_id long, url string, html string, first_id string, digest string"


def test_archives_match_brute_force(spark, tmp_path):
    """Payloads that many pages share, repeated rows, null ids and columns named like the operator's own."""
    html = [None if i % 11 == 0 else "shared" if i % 3 == 0 else f"<p>{i % 17}" for i in range(200)]
    rows = [(i, None, text, "x", "y") for i, text in enumerate(html)]
    rows += [rows[7], rows[7], (None, None, "shared", None, None), (None, None, "only one", None, None)]
    first = {}
    for page_id, _, text, *_ in rows:
        if page_id is not None:
            first[text or ""] = min(page_id, first.get(text or "", page_id))
    expected = []
    for page_id, _, text, *_ in rows:
        refers_to = first.get(text or "")
        refers_to = None if refers_to == page_id else refers_to
        expected.append((page_id, len(text or ""), "response" if refers_to is None else "revisit", refers_to))
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).select("page_id", "payload_bytes", "record_type", "refers_to")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_no_pages_give_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "archives"))
    assert warc.read_archives(spark, str(tmp_path / "archives")).count() == 0
