"""User-behaviour jobs over the message topic: decode, hourly report, sessions, funnels, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.patterns import ordered_triples
from ripple.operators.windows import sessions
from ripple.session import materialize, scratch_path, use_utc
from ripple.sinks.files import write_parquet_by
from ripple.sources.tables import read_table
from ripple.sources.topic import behavior_events, behavior_quarantine

HOUR_LABEL = "yyyy-MM-dd HH:00"


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic frames (partition, offset, broker time, key, payload)."""
    use_utc(spark)
    return read_table(spark, data_dir, "behavior_topic")


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour events decoded from the topic (batch form of the ingest job)."""
    return behavior_events(topic(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with a payload that is not a usable behaviour event, with their position."""
    return behavior_quarantine(topic(spark, data_dir))


# DuckDB statement of the decode, over a view named behavior_topic.
BEHAVIOR_TOPIC_INGEST_SQL = """
SELECT topic_partition, topic_offset, broker_ts, user_id, item_id, category_id, behavior, ts FROM (
  SELECT topic_partition, topic_offset, broker_ts,
    CASE WHEN json_type(j, '$.user_id') IN ('VARCHAR') THEN j->>'$.user_id'
         WHEN json_type(j, '$.user_id') = 'NULL' THEN NULL ELSE CAST(j->'$.user_id' AS VARCHAR) END AS user_id,
    CASE WHEN json_type(j, '$.item_id') IN ('VARCHAR') THEN j->>'$.item_id'
         WHEN json_type(j, '$.item_id') = 'NULL' THEN NULL ELSE CAST(j->'$.item_id' AS VARCHAR) END AS item_id,
    CASE WHEN json_type(j, '$.category_id') IN ('VARCHAR') THEN j->>'$.category_id'
         WHEN json_type(j, '$.category_id') = 'NULL' THEN NULL ELSE CAST(j->'$.category_id' AS VARCHAR) END AS category_id,
    j->>'$.behavior' AS behavior,
    TRY_CAST(j->>'$.ts' AS TIMESTAMPTZ) AS ts, json_type(j) AS jt
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM behavior_topic WHERE payload IS NOT NULL)
) WHERE jt = 'OBJECT' AND user_id IS NOT NULL AND ts IS NOT NULL
"""


def hourly_report_of(events: DataFrame) -> DataFrame:
    """Page views and exact distinct users per event-time hour label.

    Two aggregates instead of ``count`` plus ``countDistinct`` (which expands every row
    twice): views per (hour, user), combined map-side, then per hour the sum of views
    and the number of users. The stream form keeps the same (hour, user) state.
    """
    per_user = events.groupBy(F.date_format("ts", HOUR_LABEL).alias("dt"), "user_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    return per_user.groupBy("dt").agg(F.sum("views").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv"))


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique users per event hour ``yyyy-MM-dd HH:00`` (batch form)."""
    return hourly_report_of(ingest(spark, data_dir))


BEHAVIOR_TOPIC_QUARANTINE_SQL = f"""
SELECT topic_partition, topic_offset, broker_ts, payload FROM behavior_topic
WHERE payload IS NOT NULL AND (topic_partition, topic_offset) NOT IN (
  SELECT (topic_partition, topic_offset) FROM ({BEHAVIOR_TOPIC_INGEST_SQL}))
"""

BEHAVIOR_HOURLY_REPORT_SQL = f"""
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({BEHAVIOR_TOPIC_INGEST_SQL}) GROUP BY 1
"""


# DuckDB statement of every message's text.
TOPIC_TEXT_READ_SQL = "SELECT topic_partition, topic_offset, payload AS value FROM behavior_topic"


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event time as epoch milliseconds, an hour label and millisecond text, all UTC."""
    e = ingest(spark, data_dir)
    return e.select(
        "topic_partition", "topic_offset",
        F.unix_millis("ts").alias("ms"),
        F.date_format("ts", HOUR_LABEL).alias("hour_label"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("ts_text"),
    )


BEHAVIOR_TIME_LABELS_SQL = f"""
SELECT topic_partition, topic_offset, epoch_ms(ts) AS ms, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:00') AS hour_label,
  strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS ts_text
FROM ({BEHAVIOR_TOPIC_INGEST_SQL})
"""


def session_count(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Events per user session; a session ends after a gap of more than ``gap_ms``.

    Sessions are assigned in two passes over time ranges, so the crawler account (a
    tenth of all messages) is split across tasks instead of sorted in one. Range bounds
    come from the broker times, which need no decoding and follow event times closely
    enough to balance the ranges; the first pass (decode, shuffle, window) is written
    once and read by the second.
    """
    e = ingest(spark, data_dir).select("user_id", F.unix_millis("ts").alias("ms"))
    arrival = topic(spark, data_dir).select(F.unix_millis("broker_ts").alias("ms"))
    s = sessions(e, ["user_id"], "ms", gap_ms, sample=arrival, write_local=True)
    return s.groupBy("user_id", "session_no").agg(
        F.min("ms").alias("session_start"),
        (F.max("ms") + F.lit(gap_ms)).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).select("user_id", "session_start", "session_end", "events")


BEHAVIOR_SESSION_COUNT_SQL = f"""
SELECT user_id, min(ms) AS session_start, max(ms) + 5000 AS session_end, count(*) AS events FROM (
  SELECT user_id, ms, sum(CASE WHEN prev IS NULL OR ms - prev > 5000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM (
    SELECT user_id, epoch_ms(ts) AS ms, lag(epoch_ms(ts)) OVER (PARTITION BY user_id ORDER BY epoch_ms(ts)) AS prev
    FROM ({BEHAVIOR_TOPIC_INGEST_SQL})
  )
) GROUP BY user_id, sno
"""


def funnel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view, later add-to-cart and later purchase of the same item by the same user.

    The decoded funnel events are written once to the shared folder, so the stage
    filters, the pruning aggregates and the joins all scan compact typed columns
    instead of each decoding the JSON payloads again.
    """
    stages = ["pv", "cart", "buy"]
    e = materialize(
        ingest(spark, data_dir).where(F.col("item_id").isNotNull() & F.col("behavior").isin(stages)).select(
            "user_id", "item_id", "behavior", F.unix_millis("ts").alias("ms"), "topic_partition", "topic_offset"
        ),
        "behavior-funnel-events",
    )
    triples = ordered_triples(
        e, ["user_id", "item_id"], ["ms", "topic_partition", "topic_offset"], "behavior", ("pv", "cart", "buy"),
        carry=["topic_partition", "topic_offset"],
    )
    return funnel_columns(triples)


def funnel_columns(triples: DataFrame) -> DataFrame:
    """Topic positions of the three events under the names of their behaviours."""
    return triples.select(
        "user_id", "item_id",
        F.col("a_topic_partition").alias("pv_partition"), F.col("a_topic_offset").alias("pv_offset"),
        F.col("b_topic_partition").alias("cart_partition"), F.col("b_topic_offset").alias("cart_offset"),
        F.col("c_topic_partition").alias("buy_partition"), F.col("c_topic_offset").alias("buy_offset"),
    )


BEHAVIOR_FUNNEL_MATCH_SQL = f"""
WITH e AS (SELECT user_id, item_id, behavior, epoch_ms(ts) AS ms, topic_partition AS p, topic_offset AS o
           FROM ({BEHAVIOR_TOPIC_INGEST_SQL}) WHERE item_id IS NOT NULL)
SELECT v.user_id, v.item_id, v.p AS pv_partition, v.o AS pv_offset, c.p AS cart_partition, c.o AS cart_offset,
  b.p AS buy_partition, b.o AS buy_offset
FROM e v JOIN e c ON v.user_id = c.user_id AND v.item_id = c.item_id AND (v.ms, v.p, v.o) < (c.ms, c.p, c.o)
JOIN e b ON c.user_id = b.user_id AND c.item_id = b.item_id AND (c.ms, c.p, c.o) < (b.ms, b.p, b.o)
WHERE v.behavior = 'pv' AND c.behavior = 'cart' AND b.behavior = 'buy'
"""

LAYOUT_MODES = ("even", "random", "key")


def redistribute(df: DataFrame, mode: str, n: int, key: str = "user_id", seed: int = 42) -> DataFrame:
    """Lay rows out over ``n`` partitions before a write.

    ``even``: round-robin, balanced sizes. ``random``: by a seeded hash of the whole
    row, so a rerun lays rows out the same way. ``key``: all rows of a key together.
    """
    if mode == "even":
        return df.repartition(n)
    if mode == "random":
        return df.repartition(n, F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
    if mode == "key":
        return df.repartition(n, F.col(key))
    raise ValueError(f"mode must be one of {LAYOUT_MODES}")


def layout_redistribute(spark: SparkSession, data_dir: str, mode: str = "even", n: int = 8,
                        path: str | None = None) -> DataFrame:
    """Write decoded events as ``n`` files laid out by ``mode`` and read them back."""
    path = path or scratch_path(spark, f"behavior-layout-{mode}")
    e = ingest(spark, data_dir).select("topic_partition", "topic_offset", "user_id", "behavior", "ts")
    write_parquet_by(redistribute(e, mode, n), path)
    return spark.read.schema(e.schema).parquet(path)


LAYOUT_REDISTRIBUTE_SQL = f"SELECT topic_partition, topic_offset, user_id, behavior, ts FROM ({BEHAVIOR_TOPIC_INGEST_SQL})"


# Plain-language meaning of each behaviour code of the topic.
BEHAVIOR_MEANINGS = [("pv", "page view"), ("cart", "add to cart"), ("fav", "favourite"), ("buy", "purchase")]


def inline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A literal lookup table with a declared schema, joined to behaviour counts from the topic."""
    from ripple.sources.inline import from_rows

    meanings = from_rows(spark, BEHAVIOR_MEANINGS, "behavior string, meaning string")
    counts = ingest(spark, data_dir).groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))
    # the literal table has as many rows as BEHAVIOR_MEANINGS: a fixed, known size
    return counts.join(F.broadcast(meanings), "behavior", "left").select("behavior", "meaning", "events")


INLINE_ROWS_SQL = f"""
SELECT e.behavior, m.meaning, count(*) AS events FROM ({BEHAVIOR_TOPIC_INGEST_SQL}) e
LEFT JOIN (VALUES ('pv', 'page view'), ('cart', 'add to cart'), ('fav', 'favourite'), ('buy', 'purchase')) m(behavior, meaning)
  ON e.behavior = m.behavior
GROUP BY e.behavior, m.meaning
"""


def conversion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour, how many distinct users viewed, added to cart and bought (exact behaviour text).

    Distinct users per (hour, behaviour) from one aggregate over (hour, behaviour, user),
    then pivoted by a second aggregate; the crawler account is one user like any other.
    """
    e = ingest(spark, data_dir).where(F.col("behavior").isin("pv", "cart", "buy"))
    pairs = e.groupBy(F.date_format("ts", HOUR_LABEL).alias("dt"), "behavior", "user_id").agg(F.lit(1).alias("_one"))
    per = pairs.groupBy("dt").agg(
        *[F.count(F.when(F.col("behavior") == b, 1)).alias(f"{b}_users") for b in ("pv", "cart", "buy")]
    )
    return per.select("dt", "pv_users", "cart_users", "buy_users")


BEHAVIOR_CONVERSION_BY_HOUR_SQL = f"""
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:00') AS dt,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS pv_users,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS cart_users,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buy_users
FROM ({BEHAVIOR_TOPIC_INGEST_SQL}) WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY 1
"""
