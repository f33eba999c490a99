"""Near-duplicate documents by SimHash fingerprints, found with an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most ``b`` bits agree in at least ``8 - b`` of their 8
byte positions. The index therefore lists fingerprints under every choice of ``7 - b`` of the first
seven positions together with the bytes there: any pair that agrees often enough meets in some list.
Within a list the shared positional bytes of a pair are counted, pairs below the guaranteed minimum
go, and the rest are verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import documents, key_runs, map_batches, record_batch, text_bytes
from ripple.llm.components import connected_components
from ripple.session import materialize

SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].astype("<u8")
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _postings(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    choices = list(combinations(range(7), 7 - max_bits))
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        octets = [(prints >> np.uint64(8 * p)) & np.uint64(255) for p in range(7)]
        for n, choice in enumerate(choices):
            key = np.full(len(prints), n, np.uint64)
            for position in choice:
                key = (key << np.uint64(8)) | octets[position]
            yield record_batch(key=key.view(np.int64), fingerprint=batch.column(0), node=batch.column(1))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the same fingerprints as all near pairs would: ``(one, others)`` by index."""
    rest = np.arange(len(prints))
    while len(rest) > 1:
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            differing = prints[rest] ^ prints[at]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = np.flatnonzero(shared >= 8 - max_bits)
            close = close[np.bitwise_count(differing[close]) <= max_bits]
            if len(close):
                found = rest[close]
                yield at, found
                frontier.extend(found.tolist())
                rest = np.delete(rest, close)


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for block in key_runs(batches, "key"):
        prints, node = block["fingerprint"].view(np.uint64), block["node"]
        bounds = np.flatnonzero(np.concatenate([[True], np.diff(block["key"]) != 0, [True]]))
        lists = np.flatnonzero(np.diff(bounds) > 1)
        a, b = [], []
        for start, end in zip(bounds[lists].tolist(), bounds[lists + 1].tolist()):
            for one, others in spanning_links(prints[start:end], max_bits):
                a.append(np.full(len(others), node[start + one]))
                b.append(node[start:end][others])
        if a:
            yield record_batch(a=np.concatenate(a), b=np.concatenate(b))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` per row, the fingerprint as a signed 64-bit number."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield record_batch(doc_id=batch.column(0), fingerprint=found.view(np.int64))

    return map_batches(docs.select(F.col(key).cast("long"), text_bytes(text)), fingerprint, "doc_id long, fingerprint long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits (0 to 6) link; the component is the smallest id
    reachable over links. Equal fingerprints count once in the index, so exact copies cost nothing
    there, and a list emits a spanning set of links, never all its pairs. Empty and null texts have
    fingerprint zero and link like any other. Repeated rows are returned as often as they occur; rows
    without an id are returned too, and take part only through rows that have one (else their component is null).
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    marked = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    listed = map_batches(nodes.where("node is not null").select("fingerprint", "node"),
                         lambda b: _postings(b, max_bits), "key long, fingerprint long, node long")
    linked = map_batches(listed.repartition("key").sortWithinPartitions("key"), lambda b: _links(b, max_bits), "a long, b long")
    components = connected_components(linked, "a", "b")
    groups = materialize(nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
