"""A report table kept current by a streaming job: small, keyed, and rewritten whole with every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import read_if_written

SLOTS = ("a", "b")


class ReportTable:
    """Rows replaced by key, in a folder shared by all executors.

    Two slots take turns: a micro-batch reads the state before it from one and writes the new state to the other.
    A batch that runs again after a failure finds the state before it untouched and writes the same rows, so nothing counts
    twice, and readers always have one complete state. Meant for results of a bounded size: hours, symbols, top lists.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys

    def _latest(self, before: int | None = None) -> tuple[str, DataFrame] | None:
        found = []
        for slot in SLOTS:
            rows = read_if_written(self.spark, f"{self.path}/slot_{slot}")
            batch = None if rows is None else rows.agg(F.max("batch_id")).first()[0]
            if batch is not None and (before is None or batch < before):
                found.append((batch, slot, rows))
        if not found:
            return None
        _, slot, rows = max(found, key=lambda state: state[0])
        return slot, rows.where(~F.col("is_mark")).drop("batch_id", "is_mark")

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as it was before this batch; None before the first one."""
        state = self._latest(batch_id)
        return state and state[1]

    def read(self) -> DataFrame | None:
        """The table after the last batch; None before the first one."""
        state = self._latest()
        return state and state[1]

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the whole table after this batch."""
        state = self._latest(batch_id)
        slot = SLOTS[1] if state and state[0] == SLOTS[0] else SLOTS[0]
        # one more row marks the batch, so that a table without rows is known as such
        marked = rows.withColumn("is_mark", F.lit(False)).unionByName(self.spark.range(1).select(F.lit(True).alias("is_mark")), allowMissingColumns=True)
        marked.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.path}/slot_{slot}")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in the place of all stored rows with their keys. Keys are compared exactly."""
        known = self.before(batch_id)
        if known is None:
            return self.save(rows, batch_id)
        rows = rows.persist()  # read twice: for its keys and for itself
        try:
            self.save(rows.unionByName(known.join(rows.select(*self.keys).distinct(), self.keys, "left_anti")), batch_id)
        finally:
            rows.unpersist()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows under its own ``batch_id`` folder, which the same batch replaces when it runs again."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
