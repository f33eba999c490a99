"""User aggregates with an accumulator that adds rows and merges partial results.

A :class:`MergeableAggregate` supplies ``create``, ``add`` (a pandas batch of one key),
``merge`` and ``result``. :func:`aggregate_mergeable` runs it like Spark's own partial
aggregation: every task folds its rows into one accumulator per key
(``mapInPandas``), only those partials are shuffled by key, and one final
``applyInPandas`` merges them. A key holding a large share of the rows therefore
sends one small partial per task, never its rows, through the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.session import ship_package


class MergeableAggregate(Protocol):
    result_type: str

    def create(self) -> Any: ...

    def add(self, acc: Any, values: pd.Series) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> Any: ...


class MeanAggregate:
    """Floating mean from a mergeable ``(count, sum)`` accumulator."""

    result_type = "double"

    def create(self) -> list:
        return [0, 0]

    def add(self, acc: list, values: pd.Series) -> list:
        v = values.dropna()
        return [acc[0] + int(v.count()), acc[1] + int(v.sum())]

    def merge(self, a: list, b: list) -> list:
        return [a[0] + b[0], a[1] + b[1]]

    def result(self, acc: list) -> float | None:
        return acc[1] / acc[0] if acc[0] else None


def aggregate_mergeable(df: DataFrame, keys: list[str], value: str, agg: MergeableAggregate, out: str) -> DataFrame:
    """One row per key with ``out`` = the user aggregate of ``value``."""
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for key, group in pdf.groupby(keys, dropna=False, sort=False):
                k = key if isinstance(key, tuple) else (key,)
                accs[k] = agg.add(accs.get(k, agg.create()), group[value])
        if accs:
            rows = [dict(zip(keys, k), _acc=json.dumps(a)) for k, a in accs.items()]
            yield pd.DataFrame(rows, columns=keys + ["_acc"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = agg.create()
        for s in pdf["_acc"]:
            acc = agg.merge(acc, json.loads(s))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row[out] = [agg.result(acc)]
        return pd.DataFrame(row)

    ship_package(df.sparkSession)
    part = df.select(*keys, value).mapInPandas(partials, f"{key_schema}, _acc string")
    return part.groupBy(*[F.col(k) for k in keys]).applyInPandas(final, f"{key_schema}, `{out}` {agg.result_type}")
