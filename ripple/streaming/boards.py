"""Reports kept current on a stream: the hourly report, the most viewed items, the price board.

Spark's own state holds what has to be exact over all batches (seen users, seen ticks, views per item and hour). Each micro-batch
turns its changes into rows of a :class:`~ripple.sinks.report.ReportTable`, so the result does not depend on how the input is cut
into batches, and neither a restart nor a repeated batch changes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.running import Agg, running
from ripple.plans import shoppers, stocks
from ripple.plans.behavior import HOUR_LABEL
from ripple.session import read_if_written
from ripple.sinks.files import stream_parquet
from ripple.sinks.report import ReportTable, write_batch
from ripple.sources.topic import behavior_events, decode_behavior

AVAILABLE_NOW = {"availableNow": True}


def each_batch(df: DataFrame, mode: str, apply: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start ``df`` with ``apply`` for every micro-batch, which is computed once however often it is read."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return df.writeStream.foreachBatch(once).outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def hourly_report(topic_frames: DataFrame, save: Callable[[DataFrame, int], None], quarantine: str, checkpoint: str,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Page views and exact distinct users per event hour, handed to ``save`` as the changed hours of each batch.

    Every event counts as a view; the first event of a user in an hour also counts as a user. Which (hour, user) pairs were seen is kept in
    the state of ``dropDuplicates``, spread over all tasks, and leaves it as one number an hour. ``save`` has to replace rows
    by ``dt``: ``ReportTable.replace``, or an upsert into a database. Messages that can't be decoded go to ``quarantine``.
    """
    decoded = decode_behavior(topic_frames)
    events = decoded.where("decoded").select(F.date_format("ts", HOUR_LABEL).alias("dt"), "user_id")
    views = events.select("dt", F.lit(1).alias("view"), F.lit(0).alias("user"))
    users = events.dropDuplicates(["dt", "user_id"]).select("dt", F.lit(0).alias("view"), F.lit(1).alias("user"))
    hours = views.unionByName(users).groupBy("dt").agg(F.sum("view").alias("pv"), F.sum("user").alias("uv"))
    rejected = decoded.where(~F.col("decoded")).select("topic_partition", "topic_offset", "broker_ts", "payload")
    return [each_batch(hours, "update", save, f"{checkpoint}/report", trigger),
            stream_parquet(rejected, quarantine, f"{checkpoint}/quarantine", trigger=trigger)]


def hot_items(spark: SparkSession, topic_frames: DataFrame, out: str, checkpoint: str, n: int = 10, hours: int = 24,
              trigger: dict | None = None) -> StreamingQuery:
    """The ``n`` most viewed items of every ``hours`` hours, hour by hour, kept in the table ``out/top``.

    Views are counted per item and hour only, and each batch stores the counts it changed. Counts never fall, so
    the largest stored one is the current one. Only the lists of windows that hold a changed hour are made again.
    """
    top = ReportTable(spark, f"{out}/top", ["window_start"])
    reach = (hours - 1) * shoppers.HOUR_MS

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/hourly", batch_id)
        stored = read_if_written(spark, f"{out}/hourly")
        counts = batch
        if stored is not None:
            first, last = batch.agg(F.min("hour"), F.max("hour")).first()
            counts = stored.where((F.col("batch_id") <= batch_id) & F.col("hour").between(F.lit(first) - reach, F.lit(last) + reach))
            counts = counts.groupBy("hour", "item_id").agg(F.max("views").alias("views"))
        touched = batch.select(F.explode(F.sequence(F.col("hour") - reach, F.col("hour"), F.lit(shoppers.HOUR_MS))).alias("window_start")).distinct()
        top.replace(shoppers.top_items(counts, n, hours, touched), batch_id)

    return each_batch(shoppers.hourly_views(behavior_events(topic_frames)), "update", apply, checkpoint, trigger)


def price_board(spark: SparkSession, ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each symbol's last, lowest and highest tick in the table ``out/board``; after every tick, the extremes so far in ``out/extremes``.

    Replayed ticks are dropped by their id. The extremes of a batch continue from the board that the batch before left.
    """
    board = ReportTable(spark, f"{out}/board", ["symbol"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = board.before(batch_id)
        sums = stocks.board_parts(batch)
        so_far = running(batch, ["symbol"], "tick_id", {"low": Agg("min", stocks.low_mark()), "high": Agg("max", stocks.high_mark())})
        if known is not None:
            carried = known.select("symbol", F.col("low").alias("low_before"), F.col("high").alias("high_before"))
            so_far = so_far.join(carried, "symbol", "left").withColumns(
                {"low": F.least("low", "low_before"), "high": F.greatest("high", "high_before")})
            sums = stocks.merge_board_parts(sums.unionByName(known.join(sums.select("symbol"), "symbol", "left_semi")))
        write_batch(stocks.extreme_columns(so_far), f"{out}/extremes", batch_id)
        board.replace(sums, batch_id)

    return each_batch(ticks.dropDuplicates(["tick_id"]), "append", apply, checkpoint, trigger)


def current_board(spark: SparkSession, out: str) -> DataFrame | None:
    """The board that :func:`price_board` keeps; None before the first tick."""
    parts = ReportTable(spark, f"{out}/board", ["symbol"]).read()
    return parts and stocks.board_rows(parts)


def extremes_after_each_tick(spark: SparkSession, out: str) -> DataFrame | None:
    """What :func:`price_board` emitted for every tick."""
    rows = read_if_written(spark, f"{out}/extremes")
    return rows and rows.drop("batch_id")
