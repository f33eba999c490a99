"""Time, count and session windows on epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to the epoch. Bounds are kept as
epoch milliseconds (``bigint``) so results are exact and independent of the session
time zone; ``F.window`` would give the same ranges as timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.operators.running import Agg, running


def tumble_start(ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def sliding_starts(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of every window ``[s, s + size)`` with ``s`` a multiple of ``slide`` holding ``ms``.

    When ``slide > size`` the windows leave gaps, and a row in a gap lies in no window
    (an empty array).
    """
    last = ms - F.pmod(ms, F.lit(slide_ms))
    count = (size_ms + slide_ms - 1) // slide_ms
    starts = F.sequence(last - F.lit((count - 1) * slide_ms), last, F.lit(slide_ms))
    return F.filter(starts, lambda s: (s <= ms) & (ms < s + F.lit(size_ms)))


def assign_sliding(df: DataFrame, ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, window) with ``window_start`` and ``window_end``."""
    return (
        df.withColumn("window_start", F.explode(sliding_starts(F.col(ms), size_ms, slide_ms)))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    )


def assign_tumbling(df: DataFrame, ms: str, size_ms: int) -> DataFrame:
    """Add the tumbling window ``[window_start, window_end)`` holding each row."""
    return df.withColumn("window_start", tumble_start(F.col(ms), size_ms)).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank: str) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1 in column ``rank``.

    For up to 1,000 rows Spark drops the rest of a group in every task before the shuffle (``WindowGroupLimit`` in the plan),
    so no task ranks a whole group. ``order`` should tell all rows of a group apart.
    """
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(rank) <= n)


def count_groups(df: DataFrame, keys: list[str], order: str, size: int, rn: str = "_rn",
                 sample: DataFrame | None = None) -> DataFrame:
    """Number rows per key in ``order`` and add ``group_no`` = consecutive groups of ``size``."""
    numbered = running(df, keys, order, {rn: Agg("sum", F.lit(1).cast("bigint"))}, sample=sample)
    return numbered.withColumn("group_no", F.floor((F.col(rn) - 1) / F.lit(size)).cast("bigint") + 1)


def sessions(df: DataFrame, keys: list[str], time_ms: str, gap_ms: int, *, ranges: int | None = None,
             sample: DataFrame | None = None, write_local: bool = False) -> DataFrame:
    """Assign ``session_no`` per key: a new session starts after a gap of more than ``gap_ms``.

    Rows exactly ``gap_ms`` apart stay together. ``sample`` may supply time values for
    the range bounds more cheaply than ``df``. Works in two passes over time ranges
    so that a key with a large share of the rows is split across tasks: first each
    (key, range) numbers its local session starts; then a small per-(key, range)
    table decides whether each range's first row continues the previous range's last
    session, and offsets the numbering.
    """
    from ripple.operators.running import BUCKET, KEY, key_column, with_order_range

    staged = with_order_range(df, time_ms, ranges, sample).withColumn(KEY, key_column(keys))
    w = Window.partitionBy(KEY, BUCKET).orderBy(time_ms)
    prev = F.lag(time_ms).over(w)
    local = staged.withColumn(
        "_ripple_start", F.when(prev.isNull() | (F.col(time_ms) - prev > gap_ms), 1).otherwise(0)
    ).withColumn("_ripple_local_no", F.sum("_ripple_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if write_local:
        from ripple.session import materialize

        local = materialize(local, "session-local")
    summary = local.groupBy(KEY, BUCKET).agg(
        F.min(time_ms).alias("_ripple_first"),
        F.max(time_ms).alias("_ripple_last"),
        F.max("_ripple_local_no").alias("_ripple_starts"),
    )
    wk = Window.partitionBy(KEY).orderBy(BUCKET)
    prev_last = F.lag("_ripple_last").over(wk)
    summary = summary.withColumn(
        "_ripple_continues",
        F.when(prev_last.isNotNull() & (F.col("_ripple_first") - prev_last <= gap_ms), 1).otherwise(0),
    ).withColumn("_ripple_real", F.col("_ripple_starts") - F.col("_ripple_continues"))
    summary = summary.withColumn(
        "_ripple_offset",
        F.coalesce(F.sum("_ripple_real").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(KEY, BUCKET, "_ripple_offset", "_ripple_continues")
    out = local.join(summary, [KEY, BUCKET]).withColumn(
        "session_no", F.col("_ripple_offset") + F.col("_ripple_local_no") - F.col("_ripple_continues")
    )
    return out.drop(*[c for c in out.columns if c.startswith("_ripple_")])
