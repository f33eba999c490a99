"""Event-time watermarks defined per row, and classification of late rows.

A streaming engine advances its watermark on a timer, so which rows count as late
depends on timing. These operators use the repeatable limit instead: the watermark
seen by a row is computed from every row that arrived before it (smaller order
value). It is global across keys, as a source's watermark is.

The prefix maximum is the keyless case of :func:`ripple.operators.running.running`:
per order range a local window, then a tiny per-range table prefix-scanned and
joined back, so no single task ever holds the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.operators.running import Agg, running

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
DROPPED = "dropped"


def bounded_watermark(df: DataFrame, order: str, time_ms: str, delay_ms: int, name: str = "wm",
                      sample: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Watermark per row: largest ``time_ms`` among earlier rows, minus ``delay_ms``.

    Null for the first row. Never decreases along ``order``.
    """
    out = running(df, [], order, {"_wm_prior_max": Agg("max", F.col(time_ms))}, exclusive=True, sample=sample,
                  ranges=ranges)
    return out.withColumn(name, F.col("_wm_prior_max") - F.lit(delay_ms)).drop("_wm_prior_max")


def punctuated_watermark(df: DataFrame, order: str, marker: Column, mark_ms: Column, name: str = "wm") -> DataFrame:
    """Watermark that only marker rows advance: the largest ``mark_ms`` of earlier markers."""
    return running(df, [], order, {name: Agg("max", F.when(marker, mark_ms))}, exclusive=True)


def behind(wm: Column, time_ms: Column) -> Column:
    """True when the row's time is at or behind the watermark; null without a watermark."""
    return F.when(wm.isNotNull(), time_ms <= wm)


def counts_in_window(wm: Column, window_end: Column) -> Column:
    """A row counts in a window unless the watermark has already passed ``end - 1``."""
    return wm.isNull() | (wm < window_end - 1)


def lateness_status(wm: Column, window_end: Column, lateness_ms: int) -> Column:
    """``on_time``, ``late_accepted`` (within the allowed lateness) or ``dropped``."""
    return (
        F.when(wm.isNull() | (wm < window_end - 1), F.lit(ON_TIME))
        .when(wm < window_end - 1 + F.lit(lateness_ms), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(DROPPED))
    )
