"""Lookups in a dictionary that a second stream keeps changing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.operators.lookups import asof_lookup, with_default
from ripple.session import read_if_written
from ripple.sinks.report import ReportTable, write_batch
from ripple.streaming.boards import each_batch

MISS = "o"


def _together(*parts: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def _labelled(people: DataFrame, updates: DataFrame) -> DataFrame:
    found = asof_lookup(people, updates, "code", "seq", "label", "found")
    return found.select("id", "seq", "code", F.when(F.col("code").isNull(), MISS).otherwise(with_default(F.col("found"), MISS)).alias("label"))


def label_people(spark: SparkSession, people: DataFrame, updates: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Label each person (id, seq, code) by the latest update (seq, code, label) before them, in ``out/labels``.

    Both streams share one numbering, each in order, but one may lag behind the other. A person therefore waits until an update with a
    larger number has arrived; no earlier one can follow then. Labels already given are never revised. Of the updates, the latest
    of each code and those that people still to come may need are kept.
    """
    waiting, dictionary = ReportTable(spark, f"{out}/waiting", ["id"]), ReportTable(spark, f"{out}/dictionary", ["seq"])
    no_label = F.lit(None).cast("string")
    both = people.select("id", "seq", "code", no_label.alias("label"), F.lit(False).alias("is_update")).unionByName(
        updates.select(F.lit(None).cast("long").alias("id"), "seq", "code", "label", F.lit(True).alias("is_update")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        persons = _together(batch.where(~F.col("is_update")).select("id", "seq", "code"), waiting.before(batch_id))
        known = _together(batch.where("is_update").select("seq", "code", "label"), dictionary.before(batch_id))
        persons_at, updates_at = persons.agg(F.max("seq")).first()[0], known.agg(F.max("seq")).first()[0]
        ready = F.lit(False) if updates_at is None else F.col("seq") < updates_at
        write_batch(_labelled(persons.where(ready), known), f"{out}/labels", batch_id)
        waiting.save(persons.where(~ready), batch_id)
        if persons_at is not None and updates_at is not None:
            needed = F.col("seq") >= min(persons_at, updates_at)
            latest = known.where(~needed).groupBy("code").agg(F.max_by(F.struct("seq", "label"), "seq").alias("last")).select("last.seq", "code", "last.label")
            known = known.where(needed).unionByName(latest)
        dictionary.save(known, batch_id)

    return each_batch(both, "append", apply, checkpoint, trigger)


def labelled_people(spark: SparkSession, out: str) -> DataFrame | None:
    """All people of :func:`label_people`; those still waiting have the label that holds if no earlier update follows."""
    labels = read_if_written(spark, f"{out}/labels")
    waiting = ReportTable(spark, f"{out}/waiting", ["id"]).read()
    updates = ReportTable(spark, f"{out}/dictionary", ["seq"]).read()
    parts = [labels and labels.drop("batch_id"), None if waiting is None or updates is None else _labelled(waiting, updates)]
    return _together(*parts) if any(p is not None for p in parts) else None
