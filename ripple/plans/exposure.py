"""Who met a traveller with fever: contacts between temperature readings at the same checkpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.text import jvm_trim
from ripple.operators.windows import tumble_start
from ripple.plans.temps import NORMAL_HIGH, readings

HOUR_MS = 3_600_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def is_fever(temp: str = "temp") -> Column:
    """Above the normal band; false for null and NaN."""
    return F.coalesce((F.col(temp) > NORMAL_HIGH) & ~F.isnan(temp), F.lit(False))


def place_of(location: str = "location") -> Column:
    """A checkpoint's name without outer blanks and with A to Z in lower case."""
    return F.translate(jvm_trim(location), UPPER, LOWER)


def exposed_readings(df: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """The readings taken at most ``within_ms`` after somebody else's fever reading at the same place.

    Instead of joining every reading with the fevers before it, the latest fever of two different travellers is
    carried along each place: if the latest is the reader's own, the latest of anybody else decides. A place is cut into
    spans of ``within_ms``, and fevers also count in the span after theirs, so a busy place is spread over tasks.
    """
    rows = df.select("uid", "ms", place_of().alias("place"), is_fever().alias("fever")).where(F.col("place").isNotNull())
    span = tumble_start(F.col("ms"), within_ms)
    spans = F.when(F.col("fever"), F.array(span, span + within_ms)).otherwise(F.array(span))
    rows = rows.withColumn("own_span", span).withColumn("span", F.explode(spans))
    by_time = Window.partitionBy("place", "span").orderBy("ms")
    until, before = by_time.rangeBetween(Window.unboundedPreceding, 0), by_time.rangeBetween(Window.unboundedPreceding, -1)

    def latest(frame, sign: int) -> Column:
        """Time and traveller of the latest fever; ``sign`` picks the largest or smallest uid of those at that time."""
        return F.max(F.when(F.col("fever"), F.struct("ms", (F.col("uid").cast("long") * sign).alias("uid")))).over(frame)

    def other_at(high: str, low: str) -> Column:
        """When the latest fever was, if somebody else than the reader had one then."""
        return F.when((F.col(f"{high}.uid") != F.col("uid")) | (-F.col(f"{low}.uid") != F.col("uid")), F.col(f"{high}.ms"))

    rows = rows.withColumns({"high": latest(until, 1), "low": latest(until, -1), "high_before": latest(before, 1), "low_before": latest(before, -1)})
    # at a fever, the latest one before it of another traveller: what counts for those whose own fever is the latest
    rows = rows.withColumn("change", F.when(F.col("fever"), other_at("high_before", "low_before")))
    other = F.coalesce(other_at("high", "low"), F.max("change").over(until))
    return rows.withColumn("since", other).where((F.col("span") == F.col("own_span")) & (F.col("ms") - F.col("since") <= within_ms)).select("uid", "ms", "place", "since")


def exposure_trace(spark: SparkSession, data_dir: str, within_ms: int = HOUR_MS) -> DataFrame:
    """Per traveller, how often and when they passed a checkpoint soon after another traveller's fever."""
    exposed = exposed_readings(readings(spark, data_dir), within_ms)
    return exposed.groupBy("uid").agg(F.count(F.lit(1)).alias("exposed_readings"), F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))


_PLACED_SQL = r"""SELECT uid, ms, coalesce(temp > 37.8 AND NOT isnan(temp), false) AS fever,
  translate(regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS place
  FROM temp_readings"""

TEMP_EXPOSURE_TRACE_SQL = f"""
WITH r AS ({_PLACED_SQL})
SELECT uid, count(*) AS exposed_readings, min(ms) AS first_ms, max(ms) AS last_ms FROM r
WHERE EXISTS (SELECT 1 FROM r f WHERE f.fever AND f.place = r.place AND f.uid <> r.uid AND f.ms BETWEEN r.ms - 3600000 AND r.ms)
GROUP BY uid
"""
