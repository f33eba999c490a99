"""What shoppers do over days: items bought together, users who come back, the most viewed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.operators.windows import assign_sliding, top_n, tumble_start
from ripple.plans.behavior import BEHAVIOR_TOPIC_INGEST_SQL, ingest
from ripple.session import materialize

HOUR_MS = 3_600_000
BASKET_PART = 500  # items of one user that meet all others in one task


def also_bought_of(events: DataFrame, n: int = 10) -> DataFrame:
    """For every bought item the ``n`` other items that most of its buyers bought too.

    Every user's items are paired, each pair once and in order; pairs are counted before they are
    shuffled, and mirrored only when counted. The pairs of a user grow with the square of their items, so the
    items of a large basket are dealt over parts of about ``BASKET_PART``, which different tasks pair with the whole basket.
    """
    bought = events.where((F.col("behavior") == "buy") & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(BASKET_PART)).cast("int").alias("parts"))
    baskets = bought.join(sizes, "user_id")
    ones = baskets.withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int"))
    others = baskets.select("user_id", F.col("item_id").alias("also_item_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = ones.join(others, ["user_id", "part"]).where(F.col("item_id") < F.col("also_item_id"))
    counted = pairs.groupBy("item_id", "also_item_id").agg(F.count(F.lit(1)).alias("users"))
    both = counted.select(F.explode(F.array(
        F.struct("item_id", "also_item_id", "users"),
        F.struct(F.col("also_item_id").alias("item_id"), F.col("item_id").alias("also_item_id"), "users"))).alias("pair")).select("pair.*")
    best = top_n(both, ["item_id"], [F.desc("users"), F.asc("also_item_id")], n, "item_rank")
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    return best.join(buyers, "item_id").select("item_id", "item_rank", "also_item_id", "users", "buyers")


def also_bought(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommendations for every bought item, from the purchases in the behaviour topic."""
    return also_bought_of(ingest(spark, data_dir), n)


BEHAVIOR_ALSO_BOUGHT_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, item_id FROM ({BEHAVIOR_TOPIC_INGEST_SQL}) WHERE behavior = 'buy' AND item_id IS NOT NULL),
pairs AS (SELECT a.item_id, b.item_id AS also_item_id, count(*) AS users
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, item_rank::INTEGER AS item_rank, also_item_id, users, buyers
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, also_item_id) AS item_rank FROM pairs)
JOIN (SELECT item_id, count(*) AS buyers FROM bought GROUP BY item_id) USING (item_id) WHERE item_rank <= 10
"""


def retention_of(events: DataFrame) -> DataFrame:
    """Per day of first activity and later day, how many of that day's new users were active.

    A user has at most one row a day after the first aggregate, and only those rows are brought together
    to find the first day; all of a cohort is active on day 0, which gives its size.
    """
    active = events.select("user_id", F.to_date("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    returns = active.withColumn("cohort", first).groupBy("cohort", F.datediff("day", "cohort").alias("day_no")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return returns.withColumn("cohort_users", size).select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_day"), "day_no", "users", "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("retention"))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of the behaviour topic come back, by the day they were first seen."""
    return retention_of(ingest(spark, data_dir))


BEHAVIOR_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({BEHAVIOR_TOPIC_INGEST_SQL})),
cohorts AS (SELECT user_id, min(day) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_day, (day - cohort)::INTEGER AS day_no, count(*) AS users, cohort_users,
  count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, day, cohort_users
"""


def hourly_views(events: DataFrame) -> DataFrame:
    """Views per item and hour: the partial counts of every longer window."""
    views = events.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())
    return views.groupBy(tumble_start(F.unix_millis("ts"), HOUR_MS).alias("hour"), "item_id").agg(F.count(F.lit(1)).alias("views"))


def contenders(hourly: DataFrame, n: int, hours: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``hourly`` that may count for a place among the first ``n`` of a window, and the views that each window asks for.

    The ``hours`` that begin or end with a row are a window whose views are known without making all windows. The ``n``-th most of them is
    the least that a place in that window takes. A row is left out if its item has too few views around it for every window that holds its hour.
    """
    reach = (hours - 1) * HOUR_MS
    item = Window.partitionBy("item_id").orderBy("hour")
    seen = materialize(hourly.select("hour", "item_id", "views", F.sum("views").over(item.rangeBetween(0, reach)).alias("ahead"),
                                     F.sum("views").over(item.rangeBetween(-reach, 0)).alias("behind")), "item-views")
    known = seen.select(F.explode(F.array(
        F.struct(F.col("hour").alias("window_start"), F.lit("ahead").alias("side"), F.col("ahead").alias("least")),
        F.struct((F.col("hour") - reach).alias("window_start"), F.lit("behind").alias("side"), F.col("behind").alias("least")))).alias("window")).select("window.*")
    falling = Window.partitionBy("window_start", "side").orderBy(F.desc("least"))
    asked = known.groupBy("window_start", "side", "least").agg(F.count(F.lit(1)).alias("items")).withColumn("items", F.sum("items").over(falling))
    asked = materialize(asked.where(F.col("items") >= n).groupBy("window_start").agg(F.max("least").alias("least")), "least-views")
    by_hour = asked.select(F.explode(F.sequence("window_start", F.col("window_start") + reach, F.lit(HOUR_MS))).alias("hour"), "least").groupBy("hour").agg(
        F.when(F.count(F.lit(1)) == hours, F.min("least")).alias("least"))
    around = F.col("ahead") + F.col("behind") - F.col("views")
    kept = seen.join(F.broadcast(by_hour), "hour", "left").where(around >= F.coalesce("least", F.lit(0)))
    return kept.select("hour", "item_id", "views"), asked


def top_items(hourly: DataFrame, n: int = 10, hours: int = 24, wanted: DataFrame | None = None) -> DataFrame:
    """The ``n`` most viewed items of every window of ``hours`` hours that starts on the hour.

    ``hourly`` holds views per item and hour, one row each. Each count goes into every window that holds its hour, unless its item can't get
    into any of their lists. An item's windows are summed where its rows are, and only those with enough views are ranked. With ``wanted``, only the
    windows whose ``window_start`` it lists are made.
    """
    rows, asked = contenders(hourly, n, hours)
    windows = assign_sliding(rows.repartition("item_id"), "hour", hours * HOUR_MS, HOUR_MS)
    if wanted is not None:
        windows = windows.join(F.broadcast(wanted), "window_start", "left_semi")
    views = windows.groupBy("window_start", "window_end", "item_id").agg(F.sum("views").alias("views"))
    views = views.join(F.broadcast(asked), "window_start", "left").where(F.col("views") >= F.coalesce("least", F.lit(0)))
    best = top_n(views, ["window_start", "window_end"], [F.desc("views"), F.asc("item_id")], n, "item_rank")
    return best.select("window_start", "window_end", "item_rank", "item_id", "views")


def hot_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most viewed items of each 24 hours, hour by hour (batch form)."""
    return top_items(hourly_views(ingest(spark, data_dir)), n)


BEHAVIOR_HOT_ITEMS_SQL = f"""
WITH hourly AS (SELECT epoch_ms(ts) // 3600000 AS hour, item_id, count(*) AS views
  FROM ({BEHAVIOR_TOPIC_INGEST_SQL}) WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY ALL),
windows AS (SELECT hour - back AS hour, item_id, sum(views)::BIGINT AS views FROM hourly, range(24) t(back) GROUP BY ALL)
SELECT hour * 3600000 AS window_start, (hour + 24) * 3600000 AS window_end, item_rank::INTEGER AS item_rank, item_id, views
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY views DESC, item_id) AS item_rank FROM windows) WHERE item_rank <= 10
"""
