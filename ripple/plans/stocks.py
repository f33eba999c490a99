"""Stock-tick jobs: deduplication, running extremes, watermarks, event-time windows, lateness.

The feed replays ticks (identical rows under one ``tick_id``), so every job starts
from the deduplicated ticks. ``tick_id`` numbers ticks in order of arrival and is
the order for running values and for the watermark, which is global across symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.operators.running import Agg, running
from ripple.operators.watermark import (
    DROPPED,
    LATE_ACCEPTED,
    ON_TIME,
    behind,
    bounded_watermark,
    counts_in_window,
    lateness_status,
)
from ripple.operators.windows import assign_tumbling
from ripple.session import ship_package, use_utc
from ripple.sources.tables import read_table

HOUR_MS = 3_600_000


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tick feed, replays included."""
    use_utc(spark)
    return read_table(spark, data_dir, "stock_ticks")


def dedup_ticks(raw: DataFrame) -> DataFrame:
    """One row per ``tick_id``; replays are identical rows, so distinct rows are distinct ticks.

    ``distinct`` groups on the columns themselves (a hash aggregate with no buffer,
    combined map-side), which is cheaper than keeping a first value per ``tick_id``.
    """
    return raw.select("tick_id", "symbol", "ms", "price").distinct()


def tick_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``tick_id`` column, for order-range bounds without deduplicating first."""
    return ticks(spark, data_dir).select("tick_id")


def ticks_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tick."""
    return dedup_ticks(ticks(spark, data_dir)).select("tick_id", "symbol", "ms", "price")


STOCK_TICKS_DEDUP_SQL = "SELECT DISTINCT tick_id, symbol, ms, price FROM stock_ticks"
_DEDUP = f"({STOCK_TICKS_DEDUP_SQL})"


def running_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, the lowest and highest price of its symbol so far."""
    t = ticks_dedup(spark, data_dir).select("tick_id", "symbol", "price")
    return running(
        t, ["symbol"], "tick_id",
        {"min_price": Agg("min", F.col("price")), "max_price": Agg("max", F.col("price"))},
        sample=tick_sample(spark, data_dir),
    ).select("tick_id", "symbol", "price", "min_price", "max_price")


STOCK_RUNNING_MIN_MAX_SQL = f"""
SELECT tick_id, symbol, price, min(price) OVER w AS min_price, max(price) OVER w AS max_price
FROM {_DEDUP} WINDOW w AS (PARTITION BY symbol ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_extreme_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tick, the tick so far holding the lowest and the highest price; ties keep the earlier tick.

    Arg-min is the minimum of ``(price, tick_id)``; arg-max the maximum of
    ``(price, -tick_id)``; null prices never compete.
    """
    t = ticks_dedup(spark, data_dir).select("tick_id", "symbol", "price")
    marks = {"low": Agg("min", low_mark()), "high": Agg("max", high_mark())}
    return extreme_columns(running(t, ["symbol"], "tick_id", marks, sample=tick_sample(spark, data_dir)))


STOCK_RUNNING_EXTREME_ROW_SQL = f"""
SELECT tick_id, symbol,
  (min(CASE WHEN price IS NOT NULL THEN (price, tick_id) END) OVER w)[2] AS min_tick_id,
  (min(CASE WHEN price IS NOT NULL THEN (price, tick_id) END) OVER w)[1] AS min_price,
  -(max(CASE WHEN price IS NOT NULL THEN (price, -tick_id) END) OVER w)[2] AS max_tick_id,
  (max(CASE WHEN price IS NOT NULL THEN (price, -tick_id) END) OVER w)[1] AS max_price
FROM {_DEDUP} WINDOW w AS (PARTITION BY symbol ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def low_mark() -> Column:
    """Smallest for the lowest price, the earlier tick on ties; null without a price."""
    return F.when(F.col("price").isNotNull(), F.struct(F.col("price").alias("p"), F.col("tick_id").alias("t")))


def high_mark() -> Column:
    """Largest for the highest price, the earlier tick on ties; null without a price."""
    return F.when(F.col("price").isNotNull(), F.struct(F.col("price").alias("p"), (-F.col("tick_id")).alias("t")))


def extreme_columns(marked: DataFrame) -> DataFrame:
    """Tick and price of the ``low`` and ``high`` marks of each row."""
    return marked.select("tick_id", "symbol", F.col("low.t").alias("min_tick_id"), F.col("low.p").alias("min_price"),
                         (-F.col("high.t")).alias("max_tick_id"), F.col("high.p").alias("max_price"))


def board_parts(ticks: DataFrame) -> DataFrame:
    """What a set of distinct ticks adds to the price board, one row a symbol; such rows can be merged."""
    last = F.when(F.col("price").isNotNull(), F.struct(F.col("tick_id").alias("t"), F.col("price").alias("p")))
    return ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"), F.max(last).alias("last"), F.min(low_mark()).alias("low"),
                                       F.max(high_mark()).alias("high"))


def merge_board_parts(parts: DataFrame) -> DataFrame:
    """One row a symbol from several of :func:`board_parts`, whose ticks must not overlap."""
    return parts.groupBy("symbol").agg(F.sum("ticks").alias("ticks"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high"))


def board_rows(parts: DataFrame) -> DataFrame:
    """The price board: number of ticks, and the last, lowest and highest priced tick of every symbol."""
    return parts.select("symbol", "ticks", F.col("last.t").alias("last_tick_id"), F.col("last.p").alias("last_price"),
                        F.col("low.t").alias("low_tick_id"), F.col("low.p").alias("low_price"),
                        (-F.col("high.t")).alias("high_tick_id"), F.col("high.p").alias("high_price"))


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last, lowest and highest priced tick (batch form)."""
    return board_rows(board_parts(ticks_dedup(spark, data_dir)))


STOCK_PRICE_BOARD_SQL = f"""
SELECT symbol, count(*) AS ticks, max(tick_id) FILTER (price IS NOT NULL) AS last_tick_id,
  arg_max(price, tick_id) FILTER (price IS NOT NULL) AS last_price,
  min(CASE WHEN price IS NOT NULL THEN (price, tick_id) END)[2] AS low_tick_id, min(price) AS low_price,
  -max(CASE WHEN price IS NOT NULL THEN (price, -tick_id) END)[2] AS high_tick_id, max(price) AS high_price
FROM {_DEDUP} GROUP BY symbol
"""


def hourly_changes(ticks: DataFrame) -> DataFrame:
    """Relative change of every symbol's closing price from hour to hour, up to the last hour with a priced tick of any symbol.

    Prices that are null, not finite, zero or negative don't count. An hour without ticks keeps the close before it.
    """
    priced = ticks.where((F.col("price") > 0) & ~F.isnan("price") & (F.col("price") < float("inf")))
    closes = priced.groupBy("symbol", F.floor(F.col("ms") / F.lit(HOUR_MS)).alias("hour")).agg(
        F.max_by("price", F.struct("ms", "tick_id")).alias("close"))
    last = closes.agg(F.max("hour")).first()[0]
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    until = F.coalesce(F.lead("hour").over(by_hour) - 1, F.lit(last))
    before = F.lag("close").over(by_hour)
    closes = closes.withColumns({"until": until, "before": before})
    hours = closes.select("symbol", "hour", "close", "before", F.explode(F.sequence("hour", "until")).alias("at"))
    change = F.when(F.col("at") > F.col("hour"), 0.0).otherwise(F.col("close") / F.col("before") - 1)
    return hours.select("symbol", F.col("at").alias("hour"), change.alias("change")).where(F.col("change").isNotNull())


def comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of symbols, how closely their hourly price changes follow each other.

    Ticks are reduced to one change an hour and symbol first; only those are paired, hour by hour.
    """
    changes = hourly_changes(ticks_dedup(spark, data_dir))
    one, other = (changes.select("hour", F.col("symbol").alias(f"symbol_{x}"), F.col("change").alias(x)) for x in "ab")
    pairs = one.join(other, "hour").where(F.col("symbol_a") < F.col("symbol_b"))
    moved = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # not F.corr: it is worked out for every pair, and fails in ANSI mode where changes are all equal
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("hours"), F.when(moved, correlation).alias("correlation"))


STOCK_COMOVEMENT_SQL = f"""
WITH closes AS (
  SELECT symbol, ms // 3600000 AS hour, arg_max(price, (ms, tick_id)) AS close FROM {_DEDUP}
  WHERE price > 0 AND isfinite(price) GROUP BY ALL),
hours AS (SELECT symbol, unnest(range(min(hour), (SELECT max(hour) FROM closes) + 1)) AS hour FROM closes GROUP BY symbol),
filled AS (SELECT symbol, hour, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY hour) AS close FROM hours LEFT JOIN closes USING (symbol, hour)),
changes AS (SELECT * FROM (SELECT symbol, hour, close / lag(close) OVER (PARTITION BY symbol ORDER BY hour) - 1 AS change FROM filled) WHERE change IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL
"""


def with_watermark_ms(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    """Deduplicated ticks with the watermark each one met on arrival."""
    return bounded_watermark(ticks_dedup(spark, data_dir), "tick_id", "ms", delay_ms, sample=tick_sample(spark, data_dir))


def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Per tick, the watermark (largest earlier time minus ``delay_ms``) and whether the tick is behind it."""
    w = with_watermark_ms(spark, data_dir, delay_ms)
    return w.select("tick_id", "symbol", "ms", "wm", behind(F.col("wm"), F.col("ms")).alias("behind"))


def _wm_sql(delay: int) -> str:
    return f"""
SELECT tick_id, symbol, ms, price,
  max(ms) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
FROM {_DEDUP}"""


STOCK_WATERMARK_BOUNDED_SQL = f"""
SELECT tick_id, symbol, ms, wm, CASE WHEN wm IS NOT NULL THEN ms <= wm END AS behind FROM ({_wm_sql(5000)})
"""


def window_max(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 5000) -> DataFrame:
    """Highest price per symbol and event-time window, with the first counted tick time."""
    w = assign_tumbling(with_watermark_ms(spark, data_dir, delay_ms), "ms", size_ms)
    kept = w.where(counts_in_window(F.col("wm"), F.col("window_end")))
    return kept.groupBy("symbol", "window_start", "window_end").agg(
        F.max("price").alias("max_price"), F.min_by("ms", "tick_id").alias("first_ms")
    )


STOCK_WINDOW_MAX_SQL = f"""
SELECT symbol, ms - ms % 5000 AS window_start, ms - ms % 5000 + 5000 AS window_end,
  max(price) AS max_price, arg_min(ms, tick_id) AS first_ms
FROM ({_wm_sql(5000)}) WHERE wm IS NULL OR wm < ms - ms % 5000 + 5000 - 1 GROUP BY ALL
"""


def window_span(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 10000) -> DataFrame:
    """First and last tick time and tick count per symbol and event-time window."""
    w = assign_tumbling(with_watermark_ms(spark, data_dir, delay_ms), "ms", size_ms)
    kept = w.where(counts_in_window(F.col("wm"), F.col("window_end")))
    return kept.groupBy("symbol", "window_start", "window_end").agg(
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.count(F.lit(1)).alias("ticks")
    )


STOCK_WINDOW_SPAN_SQL = f"""
SELECT symbol, ms - ms % 5000 AS window_start, ms - ms % 5000 + 5000 AS window_end,
  min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS ticks
FROM ({_wm_sql(10000)}) WHERE wm IS NULL OR wm < ms - ms % 5000 + 5000 - 1 GROUP BY ALL
"""


def classify_lateness(spark: SparkSession, data_dir: str, size_ms: int = 3000, delay_ms: int = 10000,
                      lateness_ms: int = 2000) -> DataFrame:
    """Each deduplicated tick with its window and ``status``: on time, late but accepted, or dropped."""
    w = assign_tumbling(with_watermark_ms(spark, data_dir, delay_ms), "ms", size_ms)
    return w.withColumn("status", lateness_status(F.col("wm"), F.col("window_end"), lateness_ms))


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-window counts once every accepted late tick has fired its correction."""
    c = classify_lateness(spark, data_dir).where(F.col("status") != DROPPED)
    return c.groupBy("symbol", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("status") == LATE_ACCEPTED, 1)).alias("late"),
    )


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of every window: the on-time result, then one corrected result per accepted late tick.

    ``fired_by`` is the tick that caused the firing; counts are cumulative over the
    window's accepted ticks in arrival order, so the last firing per window equals
    :func:`allowed_lateness`.
    """
    c = classify_lateness(spark, data_dir).where(F.col("status") != DROPPED)
    r = running(
        c, ["symbol", "window_start"], "tick_id",
        {
            "ticks": Agg("sum", F.lit(1).cast("bigint")),
            "late": Agg("sum", F.when(F.col("status") == LATE_ACCEPTED, 1).otherwise(0).cast("bigint")),
        },
        sample=tick_sample(spark, data_dir),
    )
    return r.where(F.col("status") == LATE_ACCEPTED).select(
        "symbol", "window_start", "window_end", F.col("tick_id").alias("fired_by"), "ticks", "late"
    )


_LATE_CTE = f"""
SELECT *, CASE WHEN wm IS NULL OR wm < window_end - 1 THEN '{ON_TIME}'
  WHEN wm < window_end - 1 + 2000 THEN '{LATE_ACCEPTED}' ELSE '{DROPPED}' END AS status
FROM (SELECT *, ms - ms % 3000 AS window_start, ms - ms % 3000 + 3000 AS window_end FROM ({_wm_sql(10000)}))
"""

STOCK_ALLOWED_LATENESS_SQL = f"""
SELECT symbol, window_start, window_end, count(*) AS ticks, count(*) FILTER (WHERE status = '{LATE_ACCEPTED}') AS late
FROM ({_LATE_CTE}) WHERE status <> '{DROPPED}' GROUP BY ALL
"""


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that miss even the allowed lateness, with the watermark they met."""
    c = classify_lateness(spark, data_dir).where(F.col("status") == DROPPED)
    return c.select("tick_id", "symbol", "ms", "window_start", "wm")


STOCK_LATE_SIDE_OUTPUT_SQL = f"""
SELECT tick_id, symbol, ms, window_start, wm FROM ({_LATE_CTE}) WHERE status = '{DROPPED}'
"""


TICKS_DDL = "tick_id bigint, symbol string, ms bigint, price double"


def custom_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticks through the user-written parallel source (row groups as partitions)."""
    from ripple.sources.custom import ParquetGroupSource
    from ripple.sources.tables import table_path

    ship_package(spark)
    spark.dataSource.register(ParquetGroupSource)
    return (
        spark.read.format(ParquetGroupSource.name())
        .option("path", table_path(data_dir, "stock_ticks"))
        .option("schema", TICKS_DDL)
        .load()
    )


CUSTOM_SOURCE_READ_SQL = "SELECT tick_id, symbol, ms, price FROM stock_ticks"


def tick_span(symbol: str, start: int, end: int, rows: "pd.DataFrame") -> dict:
    """A window function written by a user: bounds, first and last tick time, tick count."""
    return {
        "symbol": symbol, "window_start": start, "window_end": end,
        "first_ms": int(rows["ms"].min()), "last_ms": int(rows["ms"].max()), "ticks": len(rows),
    }


def tick_spans(rows: "pd.DataFrame") -> "pd.DataFrame":
    """The same window function over many complete windows at once, vectorized with pandas."""
    g = rows.groupby(["symbol", "window_start", "window_end"], sort=False)["ms"]
    out = g.agg(first_ms="min", last_ms="max", ticks="count").reset_index()
    return out


def window_udf(spark: SparkSession, data_dir: str, size_ms: int = 5000, batched: bool = True) -> DataFrame:
    """Hand user code the key, the bounds and all rows of each window.

    See :func:`ripple.operators.window_udf.apply_per_window`: rows travel to Python
    partitioned by symbol and a coarse time span and sorted by window, and the user
    function sees whole windows, either one per call or many per vectorized call.
    """
    from ripple.operators.window_udf import apply_per_window

    schema = "symbol string, window_start bigint, window_end bigint, first_ms bigint, last_ms bigint, ticks bigint"
    fn = tick_spans if batched else tick_span
    return apply_per_window(ticks_dedup(spark, data_dir), "symbol", "ms", size_ms, fn, schema, batched=batched)


UDF_WINDOW_SQL = """
SELECT symbol, ms - ms % 5000 AS window_start, ms - ms % 5000 + 5000 AS window_end, min(ms) AS first_ms,
  max(ms) AS last_ms, count(*) AS ticks FROM (SELECT DISTINCT * FROM stock_ticks) GROUP BY ALL
"""
