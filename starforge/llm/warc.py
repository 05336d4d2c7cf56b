"""Writing web pages as WARC archives and reading them back.

Payloads are stored with chunked transfer framing.  A record longer than the
segment size is written as a first record and continuation records.  The reader
groups continuations by the identifier of their origin, orders them by segment
number, verifies the total length and removes the framing.

A page whose payload another page already holds becomes a revisit record, which
refers to the page with the smallest id of those.  The fields ``Page-ID`` and
``Refers-To-Page-ID`` extend the standard ones.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.text import utf8
from starforge.session import materialize, scratch_path
from starforge.tables import load

SEGMENT_BYTES = 65_536
# Bounds an archive file, which one task reads whole: 4,000 records of at most 64 KiB.
_RECORDS_PER_FILE = 4_000
_CHUNK_BYTES = 16_384
_RECORD_END = "\r\n\r\n"
_DATE = "2024-01-01T00:00:00Z"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i : i + _CHUNK_BYTES] for i in range(0, len(payload), _CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk is cut off")
        parts.append(part)
        at = end + 2 + size + 2


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, segment_bytes: int) -> list[bytes]:
    """The WARC records of one page: a revisit if another page ``first_id`` holds the payload, else a response."""
    revisit = first_id is not None and first_id != page_id
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
    else:
        block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": origin,
        "WARC-Date": _DATE,
        # A line break in a url would end the header field.
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Segment-Number": 1 if len(parts) > 1 else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": first_id if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    records = [_record(fields, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": _DATE,
            "WARC-Segment-Origin-ID": origin,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        records.append(_record(continuation, part))
    return records


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, min_revisit_bytes: int = 0) -> None:
    """Write ``pages (page_id, url, html)`` as gzipped WARC files into the new folder ``path``.

    Null html is an empty payload.  Payloads shorter than ``min_revisit_bytes`` are
    always stored in full.  Pages that share both id and payload are all responses.  An
    empty table gives archives without records.
    """
    payloads = pages.select("page_id", "url", utf8(F.col("html")).alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only digests that repeat matter. They are stored, so that the join can split a payload that very many pages share.
    firsts = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first_id"),
        "first-pages",
    )

    @F.arrow_udf("array<binary>")
    def records(ids: pa.Array, urls: pa.Array, bodies: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), urls.to_pylist(), bodies, firsts.to_pylist())
        return pa.array(
            [page_records(i, u, b.as_buffer().to_pybytes(), f, segment_bytes) for i, u, b, f in rows], pa.list_(pa.binary())
        )

    # The text writer copies bytes as they are. It ends each record with the separator
    # that the format asks for, and commits only files of finished tasks.
    payloads.join(firsts, "digest", "left").select(
        F.explode(records("page_id", "url", "payload", "first_id")).alias("record")
    ).select(F.col("record").cast("string")).write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(path, compression="gzip", lineSep=_RECORD_END)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start, size = end + 4, int(headers["content-length"])
        if start + size > len(content):
            raise ValueError("an archive is cut off")
        yield headers, content[start : start + size]
        at = start + size + len(_RECORD_END)


_SEGMENT = pa.schema(
    [
        ("origin", pa.string()),
        ("segment", pa.int32()),
        ("total", pa.int64()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("digest", pa.string()),
        ("block", pa.binary()),
    ]
)


def _gunzip(content: bytes) -> bytes:
    parts = []
    while content:
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def _records(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
    """The records of archives that are stored in segments, or those that are whole."""

    def number(text: str | None) -> int | None:
        return None if text is None else int(text)

    for batch in batches:
        for content in batch.column(0):
            rows = [
                {
                    "origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                    "segment": number(headers.get("warc-segment-number")),
                    "total": number(headers.get("warc-segment-total-length")),
                    "page_id": number(headers.get("page-id")),
                    "url": headers.get("warc-target-uri"),
                    "record_type": headers["warc-type"],
                    "refers_to": number(headers.get("refers-to-page-id")),
                    "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                    "block": block,
                }
                for headers, block in parse_archive(_gunzip(content.as_buffer().to_pybytes()))
                if ("warc-segment-number" in headers) == segmented
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives below ``path``: page_id, url, record_type, refers_to, digest, payload_bytes, payload, complete.

    ``payload`` is null for revisits, and for records whose segments are not all
    there or do not have the stated total length or digest; the latter have
    ``complete`` false.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    columns = "origin string, segment int, total long, page_id long, url string, record_type string, refers_to long, digest string, block binary"
    whole = files.mapInArrow(partial(_records, segmented=False), columns).select(
        "page_id", "url", "record_type", "refers_to", "digest", F.array("block").alias("blocks"), F.lit(True).alias("all_there")
    )
    # One group holds the segments of one record.
    parts = F.array_sort(F.collect_list(F.struct("segment", "total", "block")))
    lengths = F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + F.length(part["block"]))
    joined = (
        files.mapInArrow(partial(_records, segmented=True), columns)
        .groupBy("origin")
        .agg(
            parts.alias("parts"),
            *(F.max(c).alias(c) for c in ("page_id", "url", "refers_to", "digest")),
            F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
            F.max("total").alias("total"),
            F.max("segment").alias("last"),
        )
        .select(
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "digest",
            F.col("parts.block").alias("blocks"),
            F.coalesce((F.size("parts") == F.col("last")) & (lengths == F.col("total")), F.lit(False)).alias("all_there"),
        )
    )

    @F.arrow_udf("struct<payload_bytes: bigint, payload: binary, complete: boolean>")
    def payload(blocks: pa.Array, types: pa.Array, digests: pa.Array, all_there: pa.Array) -> pa.Array:
        def decode(block: bytes, record_type: str, digest: str) -> dict:
            head, _, body = block.partition(b"\r\n\r\n")
            if record_type == "revisit":
                length = next(line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
                return {"payload_bytes": int(length.split(b":")[1]), "payload": None, "complete": True}
            if b"transfer-encoding: chunked" in head.lower():
                body = dechunked(body)
            if payload_digest(body) != digest:
                return {"payload_bytes": None, "payload": None, "complete": False}
            return {"payload_bytes": len(body), "payload": body, "complete": True}

        missing = {"payload_bytes": None, "payload": None, "complete": False}
        rows = zip(blocks.to_pylist(), types.to_pylist(), digests.to_pylist(), all_there.to_pylist())
        return pa.array(
            [decode(b"".join(b), t, d) if ok else missing for b, t, d, ok in rows],
            pa.struct([("payload_bytes", pa.int64()), ("payload", pa.binary()), ("complete", pa.bool_())]),
        )

    return (
        whole.unionByName(joined)
        .withColumn("body", payload("blocks", "record_type", "digest", "all_there"))
        .select("page_id", "url", "record_type", "refers_to", "digest", "body.*")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record holds."""
    path = scratch_path(spark, "warc")
    write_archives(load(spark, root, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "complete"
    )
