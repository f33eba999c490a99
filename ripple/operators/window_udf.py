"""User functions over whole windows: the key, the window's bounds and all of its rows.

Calling Python once per (key, window) group (``applyInPandas``) costs a round trip per
window, which dominates when windows are small; grouping by key alone would send a
busy key's whole history to one call. Instead rows are hash-partitioned by key and a
coarse time span (so a busy key spreads over many tasks), sorted by key and window
within each partition, and streamed through one ``mapInPandas`` call per partition.
The function cuts the sorted Arrow batches into windows, carrying a window that
straddles two batches over to the next one, and calls the user function per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.operators.windows import tumble_start
from ripple.session import ship_package


def apply_per_window(
    df: DataFrame,
    key: str,
    time_ms: str,
    size_ms: int,
    fn: Callable,
    schema: str,
    span_ms: int = 86_400_000,
    batched: bool = False,
) -> DataFrame:
    """Run a user function over every non-empty tumbling window.

    Per window (default): ``fn(key, start, end, rows)`` returns one output row as a dict.
    Batched: ``fn(rows)`` receives the rows of many complete windows at once, with
    ``window_start`` and ``window_end`` columns added, and returns a DataFrame; a
    window is never split between two calls. The batched form lets the function be
    vectorized (a pandas ``groupby``) instead of paying a Python call per window.
    """
    columns = list(df.columns)
    staged = (
        df.withColumn("_span", F.floor(F.col(time_ms) / F.lit(span_ms)).cast("bigint"))
        .withColumn("_start", tumble_start(F.col(time_ms), size_ms))
        .repartition(key, "_span")
        .sortWithinPartitions(key, "_start", time_ms)
        .drop("_span")
    )
    out_cols = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run_batched(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf[columns].assign(window_start=pdf["_start"], window_end=pdf["_start"] + size_ms)
        return fn(rows)[out_cols]

    def run(pdf: pd.DataFrame) -> list[dict]:
        keys, starts = pdf[key].to_numpy(), pdf["_start"].to_numpy()
        cut = [0] + [i for i in range(1, len(pdf)) if keys[i] != keys[i - 1] or starts[i] != starts[i - 1]] + [len(pdf)]
        body = pdf[columns]
        return [fn(keys[a], int(starts[a]), int(starts[a]) + size_ms, body.iloc[a:b]) for a, b in zip(cut, cut[1:])]

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            tail = (pdf[key] == pdf[key].iloc[-1]) & (pdf["_start"] == pdf["_start"].iloc[-1])
            pending, ready = pdf[tail].reset_index(drop=True), pdf[~tail].reset_index(drop=True)
            if not ready.empty:
                yield run_batched(ready) if batched else pd.DataFrame(run(ready), columns=out_cols)
        if pending is not None and not pending.empty:
            yield run_batched(pending) if batched else pd.DataFrame(run(pending), columns=out_cols)

    ship_package(df.sparkSession)
    return staged.mapInPandas(windows, schema)
