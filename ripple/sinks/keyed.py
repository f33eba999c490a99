"""Keyed external sinks: key-value stores, search indexes and message topics.

The DataFrame work (building keys, values and documents) is separate from the
transport. Writes happen per partition through a client made on the executor, in
chunks, so no data passes through the driver. Keyed writes replace the stored entry,
which makes a replayed micro-batch harmless. Clients are supplied by the caller; the
directory-backed ones below stand in for a real store in tests and local runs.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.session import ship_package


class KeyValueClient(Protocol):
    def put_many(self, pairs: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


class IndexClient(Protocol):
    def index_many(self, docs: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


class TopicProducer(Protocol):
    def send_many(self, messages: list[tuple[bytes | None, bytes, dict[str, bytes]]]) -> None: ...

    def close(self) -> None: ...


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    chunk: list = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_key_values(df: DataFrame, key: Column, value: Column, client_factory: Callable[[], KeyValueClient],
                     chunk: int = 1000) -> None:
    """``SET key value`` for every row, from the executors, in chunks."""
    ship_package(df.sparkSession)
    pairs = df.select(key.alias("k"), value.alias("v"))

    def part(rows: Iterator) -> None:
        client = client_factory()
        try:
            for c in _chunks(((r["k"], r["v"]) for r in rows), chunk):
                client.put_many(c)
        finally:
            client.close()

    pairs.foreachPartition(part)


def write_documents(df: DataFrame, doc_id: Column, fields: list[str], client_factory: Callable[[], IndexClient],
                    chunk: int = 500) -> None:
    """Index one JSON document per row under ``doc_id``; an existing id is replaced."""
    ship_package(df.sparkSession)
    docs = df.select(doc_id.alias("id"), F.to_json(F.struct(*[F.col(f) for f in fields])).alias("doc"))

    def part(rows: Iterator) -> None:
        client = client_factory()
        try:
            for c in _chunks(((r["id"], r["doc"]) for r in rows), chunk):
                client.index_many(c)
        finally:
            client.close()

    docs.foreachPartition(part)


def kafka_frame(value: Column, key: Column | None = None, headers: dict[str, Column] | None = None) -> list[Column]:
    """Columns for Spark's Kafka sink: binary ``key`` (or null), ``value`` and ``headers``."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    cols = [k.alias("key"), value.cast("binary").alias("value")]
    if headers:
        cols.append(
            F.array(*[F.struct(F.lit(n).alias("key"), c.cast("string").cast("binary").alias("value")) for n, c in headers.items()])
            .alias("headers")
        )
    return cols


def publish(df: DataFrame, value: Column, producer_factory: Callable[[], TopicProducer], key: Column | None = None,
            headers: dict[str, Column] | None = None, chunk: int = 1000) -> None:
    """Send one message per row through a producer made on each executor (at-least-once).

    ``headers`` carry metadata such as the sequence number that lets consumers drop
    messages delivered twice after a restart.
    """
    ship_package(df.sparkSession)
    frame = df.select(*kafka_frame(value, key, headers))
    has_headers = bool(headers)

    def part(rows: Iterator) -> None:
        producer = producer_factory()
        try:
            msgs = (
                (r["key"], r["value"], {h["key"]: bytes(h["value"]) for h in r["headers"]} if has_headers else {})
                for r in rows
            )
            for c in _chunks(msgs, chunk):
                producer.send_many(c)
        finally:
            producer.close()

    frame.foreachPartition(part)


class DirectoryKeyValueStore:
    """A key-value store kept as one small file per key under ``root`` (local stand-in)."""

    def __init__(self, root: str):
        self.root = root
        os.makedirs(root, exist_ok=True)

    def _path(self, key: str) -> str:
        return os.path.join(self.root, key.encode("utf-8").hex())

    def put_many(self, pairs: list[tuple[str, str]]) -> None:
        for k, v in pairs:
            tmp = self._path(k) + f".{uuid.uuid4().hex}.tmp"
            with open(tmp, "w", encoding="utf-8") as fh:
                fh.write(v)
            os.replace(tmp, self._path(k))

    def close(self) -> None:
        pass

    def items(self) -> list[tuple[str, str]]:
        out = []
        for name in os.listdir(self.root):
            if name.endswith(".tmp"):
                continue
            with open(os.path.join(self.root, name), encoding="utf-8") as fh:
                out.append((bytes.fromhex(name).decode("utf-8"), fh.read()))
        return out


class DirectoryIndex(DirectoryKeyValueStore):
    """A search index kept as one JSON document file per id (local stand-in)."""

    def index_many(self, docs: list[tuple[str, str]]) -> None:
        self.put_many(docs)

    def documents(self) -> list[dict]:
        return [dict(json.loads(doc), id=i) for i, doc in self.items()]


class DirectoryTopic:
    """A topic kept as append-only JSON-lines files, one per producer (local stand-in)."""

    def __init__(self, root: str):
        self.root = root
        os.makedirs(root, exist_ok=True)
        self.path = os.path.join(root, f"part-{uuid.uuid4().hex}.jsonl")

    def send_many(self, messages: list[tuple[bytes | None, bytes, dict[str, bytes]]]) -> None:
        with open(self.path, "a", encoding="utf-8") as fh:
            for k, v, h in messages:
                record = {
                    "key": bytes(k).decode("utf-8") if k else None,
                    "value": bytes(v).decode("utf-8"),
                    "headers": {n: b.decode("utf-8") for n, b in h.items()},
                }
                fh.write(json.dumps(record) + "\n")

    def messages(self) -> list[dict]:
        out = []
        for name in sorted(os.listdir(self.root)):
            with open(os.path.join(self.root, name), encoding="utf-8") as fh:
                out.extend(json.loads(line) for line in fh if line.strip())
        return out

    def close(self) -> None:
        pass
