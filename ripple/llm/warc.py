"""Web archives: write pages as WARC records, read archives back and assemble captures.

A capture is up to three records: the request, the response (or a revisit record that points to an
earlier response with the same payload) and the metadata. Requests and metadata name the response
they belong to in ``WARC-Concurrent-To``; the reader joins the records on it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import add_columns, map_batches, raw_texts, record_batch
from ripple.session import materialize, scratch_path

END = "\r\n"
_MARK = "WARC/1."
_FIELD = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)[ \t]*$", re.M)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: Column, record: Column, fields: list[Column], block: Column, captured_at: str) -> Column:
    """One record as text: header lines, an empty line and the block. Null header fields are left out."""
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record),
                                F.lit(f"WARC-Date: {captured_at}"), *fields, F.concat(F.lit("Content-Length: "), F.octet_length(block))),
                    F.lit(END + END), block)


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(*parts: Column) -> Column:
    """A stable ``urn:uuid`` for the row and record kind."""
    digest = F.md5(F.to_json(F.struct(*[p.alias(f"p{n}") for n, p in enumerate(parts)])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_pages(pages: DataFrame, folder: str, min_bytes: int = 0, captured_at: str | None = None) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) as gzip-compressed WARC files.

    Among pages whose payloads are equal and have at least ``min_bytes`` bytes, the one with the
    smallest id holds the payload and the others become revisit records; a page without an id holds it
    only where all are without. A null ``html`` is an empty payload. Repeated rows are captures of their own.
    """
    captured_at = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def measure(batch: pa.RecordBatch) -> dict:
        payloads = raw_texts(batch, "html")
        return {"digest": pa.array(map(payload_digest, payloads), pa.string()), "size": pa.array(map(len, payloads), pa.int64())}

    # written once, so that a row keeps its number when a task is repeated
    measured = materialize(add_columns(pages.select("page_id", "url", "html"), measure, "digest string, size long")
                           .withColumn("row", F.monotonically_increasing_id()), "pages")
    page = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url", "row")
    owners = materialize(measured.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min(page).alias("owner"), F.count("*").alias("pages")).where("pages > 1").select("digest", "owner"), "payload-owners")
    marked = measured.join(owners, "digest", "left")

    def response_id(of: Column) -> Column:
        return _record_id(F.lit("response"), of["page_id"].cast("string"), of["url"], F.col("digest"), of["row"])

    own, uri = response_id(page), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    first = F.col("owner").isNull() | (F.col("row") == F.col("owner.row"))
    target, digest = _field("WARC-Target-URI", uri), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = F.concat(F.lit(END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])), F.col("size"), F.lit(END + END))
    path = F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    host = F.regexp_extract(uri, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    revisit = [_field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
               _field("WARC-Refers-To", response_id(F.col("owner")))]
    records = F.array(
        _record(F.lit("request"), _record_id(F.lit("request"), own), [target, _field("WARC-Concurrent-To", own)],
                F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END)), captured_at),
        F.when(first, _record(F.lit("response"), own, [target, digest], F.concat(http, F.coalesce("html", F.lit(""))), captured_at))
        .otherwise(_record(F.lit("revisit"), own, [target, digest, *revisit], http, captured_at)),
        _record(F.lit("metadata"), _record_id(F.lit("metadata"), own), [target, _field("WARC-Concurrent-To", own)],
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END)), captured_at))
    marked.select(F.explode(records)).write.option("lineSep", END + END).option("compression", "gzip").text(folder)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from pieces of archives cut at every version mark, also at marks inside a block."""
    parts: list[bytes] = []
    size, missing, current = 0, None, None

    def record(data: bytes) -> dict:
        head, _, body = data.partition(b"\r\n\r\n")
        fields = {k.lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head.replace(b"\r\n", b"\n"))}
        length = int(fields.get(b"content-length", 0))
        return {"record_type": fields.get(b"warc-type"), "record_id": fields.get(b"warc-record-id"), "concurrent_to": fields.get(b"warc-concurrent-to"),
                "refers_to": fields.get(b"warc-refers-to"), "target_uri": fields.get(b"warc-target-uri"), "recorded_at": fields.get(b"warc-date"),
                "payload_digest": fields.get(b"warc-payload-digest"), "block": body[:length], "truncated": len(body) < length}

    for batch in batches:
        found = []
        for path, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if path != current:
                if parts:
                    found.append(record(b"".join(parts)))
                parts, size, missing, current = [], 0, None, path
                if not piece.startswith((b"0\r\n", b"1\r\n")):
                    continue
            parts += [_MARK.encode(), piece] if parts else [piece]
            size += len(piece) + len(_MARK) * (len(parts) > 1)
            if missing is None and b"\r\n\r\n" in (data := b"".join(parts)):
                head = data.index(b"\r\n\r\n")
                length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", data[:head])
                missing = head + 4 + int(length[1]) if length else 0
            if missing is not None and size >= missing:
                found.append(record(b"".join(parts)))
                parts, size, missing = [], 0, None
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=_SCHEMA)
    if parts:
        yield pa.RecordBatch.from_pylist([record(b"".join(parts))], schema=_SCHEMA)


_TEXTS = ["record_type", "record_id", "concurrent_to", "refers_to", "target_uri", "recorded_at", "payload_digest"]
_SCHEMA = pa.schema([(n, pa.string()) for n in _TEXTS] + [("block", pa.binary()), ("truncated", pa.bool_())])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzip-compressed archives in ``folder``, its block exactly as stored.

    Files stream through a task record by record. A record cut off by the end of its file is returned
    with ``truncated`` set.
    """
    pieces = spark.read.option("lineSep", _MARK).text(folder).select("_metadata.file_path", F.col("value").cast("binary"))
    return map_batches(pieces, _parse, ", ".join(f"{n} string" for n in _TEXTS) + ", block binary, truncated boolean")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata``.

    Records that name another in ``concurrent_to`` join that record's capture; a part that is missing
    is null, and of repeated parts the one with the greatest id is taken.
    """
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    fields = [c for c in records.columns if c != "concurrent_to"]
    parts = {f"{kind}_{c}": F.max_by(c, F.when(F.col("record_type").isin(types), F.col("record_id"))).alias(f"{kind}_{c}")
             for kind, types in kinds.items() for c in fields}
    grouped = records.where("record_id is not null").groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*parts.values())
    return grouped.select("capture_id", *[
        F.when(F.col(f"{kind}_record_id").isNotNull(), F.struct(*[F.col(f"{kind}_{c}").alias(c) for c in fields])).alias(kind) for kind in kinds])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's payload and record type."""
    archive = scratch_path(spark, "archive")
    write_pages(spark.read.parquet(f"{folder}/pages.parquet"), archive)

    def measure(batch: pa.RecordBatch) -> dict:
        blocks = [b or b"" for b in batch.column("block").to_pylist()]
        payloads = [b.partition(b"\r\n\r\n")[2] if kind == "response" else None for b, kind in zip(blocks, batch.column("record_type").to_pylist())]
        note = [re.search(rb"page-id: (-?\d+)", b) if kind == "metadata" else None for b, kind in zip(blocks, batch.column("record_type").to_pylist())]
        return {"payload_bytes": pa.array([None if p is None else len(p) for p in payloads], pa.int64()),
                "digest": pa.array([None if p is None else payload_digest(p) for p in payloads], pa.string()),
                "page_id": pa.array([int(n[1]) if n else None for n in note], pa.int64())}

    measured = add_columns(read_records(spark, archive), measure, "payload_bytes long, digest string, page_id long").drop("block")
    captures = materialize(assemble_captures(measured).select(
        "capture_id", F.col("metadata.page_id").alias("page_id"), F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to").alias("target"), F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.digest").alias("digest")), "captures")
    stored = captures.where("record_type = 'response'").select(F.col("capture_id").alias("target"), F.col("page_id").alias("first_page"),
                                                               F.col("payload_bytes").alias("first_bytes"), F.col("digest").alias("first_digest"))
    return captures.join(stored, "target", "left").select(
        "page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), F.coalesce("digest", "first_digest").alias("payload_digest"),
        "record_type", F.col("first_page").alias("refers_to"))
