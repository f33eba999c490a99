"""Helpers for operators whose per-document work runs in Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripple.session import ship_package


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_bytes(column: str) -> Column:
    """The column's UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def add_columns(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``df`` with the columns that ``function`` computes for each Arrow batch.

    ``schema`` declares them; columns of ``df`` with those names are replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name.lower() not in {a.name.lower() for a in added}]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(**{f.name: batch.column(f.name) for f in kept}, **function(batch))

    return map_batches(df, extend, StructType(kept + added.fields))


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def record_batch(**columns) -> pa.RecordBatch:
    """A batch from named arrays, numpy or Arrow."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def hash_words(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word, as unsigned 64-bit numbers."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Columns of a partition sorted by ``key``, cut so that no key's rows are in two blocks."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        held = {n: np.concatenate([held[n], a]) for n, a in new.items()} if held else new
        last = int(np.searchsorted(held[key], held[key][-1]))
        if last:
            yield {n: a[:last] for n, a in held.items()}
            held = {n: a[last:] for n, a in held.items()}
    if held:
        yield held
