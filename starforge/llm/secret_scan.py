"""Finding secrets in texts by pattern and by how badly they compress into tokens.

Patterns find assigned passwords, access keys and long hexadecimal strings.  Other
secrets have no fixed form, but random characters rarely join into vocabulary
entries: a tokenizer needs a token for every one or two of them, against three or
more in words and names.  A name or path may be joined to such a secret, so the
parts of a long string are also judged on their own.  Known digests and identifiers
look random too and are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.tables import load

KINDS = ("assign", "access", "hex", "random")
# Characters per token up to which a string counts as random.
MAX_CHARS_PER_TOKEN = 1.7
_MIN_LENGTH = 20
# A secret with separators in it may hold short pieces that look like words, but
# together they are at most this many characters too long for their tokens.
_MAX_EXCESS = 5.0
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Keyword letters match in either case, ASCII only.
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# An equals sign ends a name or pads a value; no secret goes on behind it.
_LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{18,}={0,2}")
_PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]+")
_LETTER = re.compile(r"[A-Za-z]")
# Short capitals take many tokens too: HAVE_BROKEN_PIPE_BUF.
_CONSTANT_NAME = re.compile(r"[A-Z]+(?:_[A-Z]+)+")
# MD5, SHA-1 and SHA-2 in hex, subresource integrity digests, UUIDs.
_KNOWN = re.compile(
    r"(?i)(?<![0-9a-z])(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha256-[0-9a-z+/_-]{43}=?|sha384-[0-9a-z+/_-]{64}|sha512-[0-9a-z+/_-]{86}={0,2}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![0-9a-z])"
)
# The split pattern that the vocabulary was made with.
_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every pattern match, leftmost and non-overlapping per kind."""
    return (
        # A value under 6 characters is no secret, but the search goes on after it.
        [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        + [(*m.span(), "access") for m in _ACCESS.finditer(text)]
        + [(*m.span(), "hex") for m in _HEX.finditer(text)]
    )


def _random_parts(string: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> Iterator[tuple[int, int]]:
    """(start, end) of the whole string if it takes unusually many tokens, or else of its parts that do."""
    pieces = [(*m.span(), max_chars_per_token * len(encoding.encode_ordinary(m[0])) - len(m[0])) for m in _PIECE.finditer(string)]
    if sum(spare for _, _, spare in pieces) >= 0:
        yield 0, len(string)
        return
    at = 0
    while at < len(pieces):
        start, end, total, best, following = pieces[at][0], 0, 0.0, 0.0, at + 1
        if string[start].isalnum():
            for number, (_, piece_end, spare) in enumerate(pieces[at:], at + 1):
                total += spare
                if total < max(0.0, best - _MAX_EXCESS):
                    break
                if total >= best and string[piece_end - 1].isalnum():
                    end, best, following = piece_end, total, number
        if end - start >= _MIN_LENGTH:
            yield start, end
        at = following


def random_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int, str]]:
    """(start, end, "random") of long strings that take unusually many tokens.

    Strings without a letter are numbers, dates or rules between paragraphs.
    """
    spans = []
    for m in _LONG_STRING.finditer(text):
        known = [k.span() for k in _KNOWN.finditer(text, *m.span())]
        for start, end in zip([m.start(), *(e for _, e in known)], [*(s for s, _ in known), m.end()]):
            if end - start >= _MIN_LENGTH:
                parts = _random_parts(text[start:end], encoding, max_chars_per_token)
                spans += [
                    (start + s, start + e, "random")
                    for s, e in parts
                    if _LETTER.search(text, start + s, start + e) and not _CONSTANT_NAME.fullmatch(text, start + s, start + e)
                ]
    return spans


def find_secrets(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """All spans by start, then kind; random strings inside a pattern match are not repeated."""
    spans = pattern_spans(text)
    added = [
        r for r in random_spans(text, encoding, max_chars_per_token) if not any(s < r[1] and r[0] < e for s, e, _ in spans)
    ]
    return sorted(spans + added, key=lambda span: (span[0], KINDS.index(span[2])))


def secret_spans(
    docs: DataFrame, vocabulary_path: str | None = None, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """``(doc_id, spans)`` of every row; a span has start, end (exclusive, in code points) and kind.

    ``vocabulary_path`` names a tiktoken rank file that the driver can read; by
    default the one in the folder that ``TOKENIZER_DIR`` names.  Null text counts as
    empty.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start: bigint, end: bigint, kind: string>>")
    def find(texts: pa.Array) -> pa.Array:
        encoding = _encoding(vocabulary.value)
        found = [find_secrets(text.as_py() or "", encoding, max_chars_per_token) for text in texts]
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in found], pa.list_(span))

    return docs.select("doc_id", find("text").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Count and list the secrets in every document, with a digest of the pattern matches."""
    spans = F.col("spans")
    by_pattern = F.filter(spans, lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_spans(load(spark, root, "documents")).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(_joined(by_pattern), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )
