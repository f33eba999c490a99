"""Sequence matching over typed events: every start, middle, end within a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.patterns import ordered_triples
from ripple.session import use_utc
from ripple.sources.tables import read_table

STAGES = ("start", "middle", "end")


def sequence_match(spark: SparkSession, data_dir: str, within_ms: int | None = None) -> DataFrame:
    """All ``start`` → ``middle`` → ``end`` combinations per channel in ``seq`` order.

    Names compare exactly (padded, other-case or zero-width names never match).
    ``within_ms`` optionally bounds the time from start to end; the default has none.
    """
    use_utc(spark)
    e = read_table(spark, data_dir, "pattern_events").select("channel", "seq", "id", "name", "ms")
    t = ordered_triples(
        e, ["channel"], ["seq"], "name", STAGES, carry=["id", "seq"],
        within=("ms", within_ms) if within_ms is not None else None,
    )
    return named_matches(t)


def named_matches(triples: DataFrame) -> DataFrame:
    """Ids and sequence numbers of the three events under the names of their stages."""
    return triples.select(
        "channel",
        F.col("a_id").alias("start_id"), F.col("b_id").alias("middle_id"), F.col("c_id").alias("end_id"),
        F.col("a_seq").alias("start_seq"), F.col("b_seq").alias("middle_seq"), F.col("c_seq").alias("end_seq"),
    )


EVENT_SEQUENCE_MATCH_SQL = """
SELECT a.channel, a.id AS start_id, b.id AS middle_id, c.id AS end_id, a.seq AS start_seq, b.seq AS middle_seq, c.seq AS end_seq
FROM pattern_events a JOIN pattern_events b ON a.channel = b.channel AND a.seq < b.seq
JOIN pattern_events c ON b.channel = c.channel AND b.seq < c.seq
WHERE a.name = 'start' AND b.name = 'middle' AND c.name = 'end'
"""
