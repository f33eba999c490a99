"""Keyed-state operators for streams: per-row running values and pairs.

Spark's streaming aggregates emit once per key per micro-batch; these operators need
one output per input row, in arrival order, so they keep their own state with
``applyInPandasWithState``. Within a micro-batch a key's rows arrive in chunks and
unsorted: each function concatenates them, sorts by the sequence column (which rises
per key across batches) and works vectorized where it can. State is checkpointed
with the query, so a restart continues where the last committed batch left off.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripple.session import ship_package


def _rows(pdfs: Iterator[pd.DataFrame], order: str | list[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if not p.empty]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


def running_totals(df: DataFrame, keys: list[str], order: str, measures: list[str], out: list[str],
                   carry: list[str]) -> DataFrame:
    """Per row, the running sums of ``measures`` per key (streaming form of the two-pass batch plan)."""
    ship_package(df.sparkSession)
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out_schema = ", ".join(
        [f"`{c}` {key_types[c]}" for c in dict.fromkeys(keys + [order] + carry)] + [f"`{o}` bigint" for o in out]
    )
    state_schema = ", ".join(f"`{o}` bigint" for o in out)
    cols = list(dict.fromkeys(keys + [order] + carry))

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(pdfs, order)
        if pdf.empty:
            return
        base = state.get if state.exists else tuple(0 for _ in out)
        result = pdf[cols].copy()
        last = []
        for m, o, b in zip(measures, out, base):
            result[o] = pdf[m].astype("int64").cumsum() + int(b)
            last.append(int(result[o].iloc[-1]))
        state.update(tuple(last))
        yield result

    return df.groupBy(*keys).applyInPandasWithState(fn, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def pair_average(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """After every two rows of a key, the truncated mean of their values; an odd row waits in state."""
    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()

    def fn(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(pdfs, order)
        if pdf.empty:
            return
        pending = [state.get] if state.exists else []
        rows = pending + list(zip(pdf[order].astype("int64"), pdf[value].astype("int64")))
        out = []
        for i in range(0, len(rows) - 1, 2):
            total = int(rows[i][1]) + int(rows[i + 1][1])
            half = abs(total) // 2
            out.append((k[0], int(rows[i + 1][0]), -half if total < 0 else half))
        if len(rows) % 2:
            state.update((int(rows[-1][0]), int(rows[-1][1])))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=[key, order, "avg_adds"])

    return df.groupBy(key).applyInPandasWithState(
        fn, f"`{key}` {key_type}, `{order}` bigint, avg_adds bigint", f"`{order}` bigint, pending bigint",
        "append", GroupStateTimeout.NoTimeout,
    )


def changelog_counts(tokens: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Retract/add rows per token: the key's old count withdrawn, then its new count.

    The count per key lives in state; each micro-batch's tokens are taken in ``order``.
    """
    ship_package(tokens.sparkSession)
    key_type = tokens.schema[key].dataType.simpleString()

    def fn(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(pdfs, order)
        if pdf.empty:
            return
        count = int(state.get[0]) if state.exists else 0
        out = []
        for seq, pos in zip(pdf[order[0]], pdf[order[1]]):
            if count:
                out.append((int(seq), int(pos), False, k[0], count))
            count += 1
            out.append((int(seq), int(pos), True, k[0], count))
        state.update((count,))
        yield pd.DataFrame(out, columns=[order[0], order[1], "is_add", key, "cnt"])

    schema = f"`{order[0]}` bigint, `{order[1]}` int, is_add boolean, `{key}` {key_type}, cnt bigint"
    return tokens.groupBy(key).applyInPandasWithState(fn, schema, "cnt bigint", "append", GroupStateTimeout.NoTimeout)


def early_firing_counts(tokens: DataFrame, key: str, time_col: str, size_ms: int, every: int = 5) -> DataFrame:
    """Per key and arrival-time window: the count at every ``every``-th row, then the final count.

    Arrival time never decreases, so a watermark on it with no delay drops nothing.
    The count per (key, window) is the state; an event-time timeout at the window's
    end emits the final row and frees the state once the watermark passes it.
    """
    from pyspark.sql import functions as F

    ship_package(tokens.sparkSession)
    staged = (
        tokens.withWatermark(time_col, "0 seconds")
        .withColumn("_ms", F.unix_millis(time_col))
        .withColumn("window_start", F.col("_ms") - F.pmod(F.col("_ms"), F.lit(size_ms)))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    )
    key_type = tokens.schema[key].dataType.simpleString()

    def fn(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        word, start, end = k
        if state.hasTimedOut:
            total = int(state.get[0])
            state.remove()
            yield pd.DataFrame([(word, start, end, "final", 0, total)], columns=_FIRE_COLS)
            return
        seen = int(state.get[0]) if state.exists else 0
        n = sum(len(p) for p in pdfs)
        total = seen + n
        early = [(word, start, end, "early", c, c) for c in range(every * (seen // every + 1), total + 1, every)]
        state.update((total,))
        state.setTimeoutTimestamp(int(end))
        if early:
            yield pd.DataFrame(early, columns=_FIRE_COLS)

    schema = f"`{key}` {key_type}, window_start bigint, window_end bigint, fire_kind string, n bigint, count bigint"
    return staged.groupBy(key, "window_start", "window_end").applyInPandasWithState(
        fn, schema, "count bigint", "append", GroupStateTimeout.EventTimeTimeout
    )


_FIRE_COLS = ["word", "window_start", "window_end", "fire_kind", "n", "count"]


