"""Ordered three-stage matches on a stream, for events that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.patterns import ordered_triples
from ripple.session import read_if_written
from ripple.sinks.report import write_batch
from ripple.streaming.boards import each_batch

EVENTS_PER_TASK = 100_000


def match_stream(spark: SparkSession, events: DataFrame, keys: list[str], order: list[str], name_col: str, stages: tuple[str, str, str],
                 carry: list[str], out: str, checkpoint: str, within: tuple[str, int] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Every ``a`` before ``b`` before ``c`` of one key, written to ``out/matches`` in the batch of the last of the three to arrive.

    The columns are those of :func:`~ripple.operators.patterns.ordered_triples`. What is kept between batches is the events of the three stages
    under ``out/events``, never their pairs. A batch joins its own events with the earlier ones of the same keys, as
    any other table. They are dealt to more tasks the more there are, so that the memory of a task does not grow with them.
    """
    a, b, c = stages

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col(name_col).isin(*stages))
        write_batch(new, f"{out}/events", batch_id)
        stored = read_if_written(spark, f"{out}/events")
        if stored is None:
            return
        old = stored.where(F.col("batch_id") < batch_id).drop("batch_id").join(new.select(*keys).distinct(), keys, "left_semi")
        both = old.unionByName(new)
        # the number of shuffle partitions is fixed for a running stream, the number of stored events isn't
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored.count() // EVENTS_PER_TASK))
        found = None
        # the first new event of a match is its a, its b or its c: each match is in exactly one of the three
        for first, second, third in ((new, both, both), (old, new, both), (old, old, new)):
            chosen = first.where(F.col(name_col) == a).unionByName(second.where(F.col(name_col) == b)).unionByName(third.where(F.col(name_col) == c))
            matches = ordered_triples(chosen.repartition(parts, *keys), keys, order, name_col, stages, carry, within=within)
            found = matches if found is None else found.unionByName(matches)
        write_batch(found, f"{out}/matches", batch_id)

    return each_batch(events, "append", apply, checkpoint, trigger)


def found_matches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All matches of :func:`match_stream` so far, in the columns that ``schema`` declares."""
    rows = read_if_written(spark, f"{out}/matches")
    return spark.createDataFrame([], schema) if rows is None else rows.drop("batch_id")
