"""Running (per-row) aggregates in arrival order, split so that no key lands in one task.

A running aggregate emits one row per input row: the aggregate over the rows of the
same key whose order value is not greater (or, exclusively, smaller). The textbook
plan, a window partitioned by key, sends every row of a key to one task; with a key
holding a quarter of the data that task is the whole job.

Here the order column is cut into ``n`` ranges by approximate quantiles, and the
work runs in two passes:

1. Within each (key, range) a window computes the local running value, and an
   aggregate computes the range's total.
2. The totals, one row per (key, range), are prefix-combined across earlier ranges
   and joined back on (key, range).

Only the per-range summary is ordered per key; it has at most ``keys x n`` rows.
The big side is shuffled once, on (key, range), and the join reuses that
partitioning. Without keys (a global watermark) the summary has exactly ``n`` rows,
and ordering those in one partition is the plan's only single-partition step. Any associative, commutative aggregate with a neutral null works:
``sum``, ``min``, ``max``, and ``min``/``max`` of structs, which give arg-min,
arg-max and "last value" (``max`` of ``struct(order, value)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_ripple_range"
KEY = "_ripple_key"


def default_ranges(df: DataFrame) -> int:
    """One order range per shuffle partition: ranges then spread over every task."""
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 200
    return max(1, n)


def with_order_range(df: DataFrame, order: str, n: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Add ``_ripple_range``, a range number that never decreases as ``order`` grows.

    Range bounds are approximate quantiles of ``order`` (one small sketch per task,
    merged into at most ``n - 1`` numbers on the driver), so ranges hold similar row
    counts whatever the distribution. A binary search assigns each row its range.

    ``sample`` may supply the order values more cheaply than ``df`` (for instance the
    raw table's sequence column, before an expensive parse and filter). Any bounds give
    correct results; they only decide how evenly rows spread over tasks.
    """
    n = n or default_ranges(df)
    if n <= 1:
        return df.withColumn(BUCKET, F.lit(0))
    probs = [i / n for i in range(1, n)]
    src = sample if sample is not None else df
    bounds = src.select(F.col(order).cast("double").alias(order)).approxQuantile(order, probs, 1.0 / (4 * n))
    splits = sorted({b for b in bounds if b is not None})
    if not splits:
        return df.withColumn(BUCKET, F.lit(0))
    tmp = "_ripple_order_double"
    staged = df.withColumn(tmp, F.col(order).cast("double"))
    bucketizer = Bucketizer(
        splits=[float("-inf")] + splits + [float("inf")],
        inputCol=tmp,
        outputCol=BUCKET,
        handleInvalid="keep",
    )
    return bucketizer.transform(staged).withColumn(BUCKET, F.col(BUCKET).cast("int")).drop(tmp)


def key_column(keys: list[str]) -> Column:
    """One non-null column standing for the key tuple; nulls inside compare equal."""
    if not keys:
        return F.lit(0)
    return F.struct(*[F.col(k) for k in keys])


@dataclass(frozen=True)
class Agg:
    """A running aggregate: ``kind`` is ``sum``, ``min`` or ``max`` of ``expr``."""

    kind: str
    expr: Column


_FN = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def _combine(kind: str, prior: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(prior.isNull(), local).when(local.isNull(), prior).otherwise(prior + local)
    if kind == "min":
        return F.least(prior, local)
    return F.greatest(prior, local)


def running(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    aggs: dict[str, Agg],
    *,
    exclusive: bool = False,
    ranges: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs`` holding its running value per key.

    ``order`` (one column, or several compared left to right) must be unique within a
    key, like a sequence number. Ranges are cut on its first column. With
    ``exclusive`` the current row is left out, which gives "everything before this
    row". The result has the input's rows and columns plus the aggregates. ``sample``
    is passed to :func:`with_order_range`.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    staged = with_order_range(df, order_cols[0], ranges, sample).withColumn(KEY, key_column(keys))
    part = [KEY, BUCKET]
    end = -1 if exclusive else 0
    w_local = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)

    values = {name: f"_ripple_v_{i}" for i, name in enumerate(aggs)}
    staged = staged.withColumns({values[name]: a.expr for name, a in aggs.items()})

    local = staged.withColumns(
        {f"_ripple_l_{i}": _FN[a.kind](values[name]).over(w_local) for i, (name, a) in enumerate(aggs.items())}
    )
    summary = staged.groupBy(*part).agg(
        *[_FN[a.kind](values[name]).alias(f"_ripple_s_{i}") for i, (name, a) in enumerate(aggs.items())]
    )
    w_prior = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior_fn = {"count": F.sum}
    prior = summary.select(
        *part,
        *[
            prior_fn.get(a.kind, _FN[a.kind])(f"_ripple_s_{i}").over(w_prior).alias(f"_ripple_p_{i}")
            for i, a in enumerate(aggs.values())
        ],
    )
    joined = local.join(prior, on=part, how="left")
    out = joined.withColumns(
        {
            name: _combine(a.kind, F.col(f"_ripple_p_{i}"), F.col(f"_ripple_l_{i}"))
            for i, (name, a) in enumerate(aggs.items())
        }
    )
    helper = [c for c in out.columns if c.startswith("_ripple_")]
    return out.drop(*helper)

