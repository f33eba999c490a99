"""Archives written and read back hold every payload exactly."""

import base64
import hashlib

from ripple.llm.warc import archived_pages, assemble_captures, read_records, write_pages
from ripple.session import scratch_path


def pages(spark):
    """Made-up pages, some with text that looks like archive records."""
    rows = [(5, "http://a.example/x y", "<p>é</p>"), (2, "http://b.example", "<p>é</p>"), (9, None, None), (3, "not a url", ""),
            (7, "http://a.example/7", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n\r\n"),
            (8, "http://a.example/8", "\r\n\r\n"), (10, "http://a.example/9", "long " * 50_000), (10, "http://a.example/9", "long " * 50_000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def archived(spark, folder, rows):
    rows.repartition(2).write.parquet(f"{folder}/pages.parquet")
    return archived_pages(spark, folder).collect()


def test_round_trip(spark, tmp_path):
    got = archived(spark, f"{tmp_path}/tables", pages(spark))
    first, expected = {}, []
    for page, payload in sorted((r.page_id, (r.html or "").encode()) for r in pages(spark).collect()):
        stored = payload not in first
        owner = first.setdefault(payload, page)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, *(("response", -1) if stored else ("revisit", owner))))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.refers_to is None else r.refers_to) for r in got) == expected


def test_pages_without_an_id_hold_a_payload_only_among_themselves(spark, tmp_path):
    rows = [(None, "u", "same"), (4, "u", "same"), (3, "u", "same"), (None, "u", "other"), (None, "u", "other")]
    got = archived(spark, f"{tmp_path}/tables", spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in got) == [
        ("3", 4, "response", "None"), ("4", 4, "revisit", "3"), ("None", 4, "revisit", "3"),
        ("None", 5, "response", "None"), ("None", 5, "revisit", "None")]


def test_small_payloads_are_never_revisits(spark):
    folder = scratch_path(spark, "archive")
    write_pages(pages(spark), folder, min_bytes=9)
    records = read_records(spark, folder)
    assert records.where("record_type = 'revisit'").count() == 2 and not records.where("truncated").count()
    captures = assemble_captures(records)
    assert captures.where("request is null or response is null or metadata is null").count() == 0


def test_parts_without_partners_and_no_records(spark):
    schema = "record_type string, record_id string, concurrent_to string, block binary"
    records = spark.createDataFrame([("metadata", "m", "r", b"1"), ("response", "s", None, b"2"), (None, None, None, None)], schema)
    got = {r.capture_id: r for r in assemble_captures(records).collect()}
    assert got["r"].response is None and got["r"].metadata.block == b"1" and got["s"].request is None and len(got) == 2
    assert assemble_captures(records.limit(0)).count() == 0
