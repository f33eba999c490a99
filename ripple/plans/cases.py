"""Case-report jobs: parsing, grouped and running totals, windows and sinks.

Every job starts from the ``case_lines`` table (one raw text line per report) and the
shared parse in :mod:`ripple.plans.case_parsing`. Grouped results are plain
aggregates (partial aggregation before the shuffle, so a province with a quarter of
the lines costs nothing extra). Per-line results in arrival order use the two-pass
running aggregate, which splits each province over order ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.numbers import trunc_div
from ripple.operators.running import Agg, running
from ripple.operators.watermark import bounded_watermark, counts_in_window
from ripple.operators.windows import assign_sliding, assign_tumbling, count_groups
from ripple.plans.case_parsing import (
    PARSED_CASE_LINES_SQL,
    PARSED_CASE_TOTAL_LINES_SQL,
    adds_text,
    case_lines,
    parse_case_lines,
    parsed_ok,
)
from ripple.session import materialize, scratch_path
from ripple.sinks.files import tuple_text, write_csv, write_hourly_text, write_parquet_by, write_text
from ripple.sources.text import read_lines

WM_DELAY_MS = 2000  # tolerated disorder of the SQL and Table jobs


# ---------------------------------------------------------------- parsing


def lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line with its parse status; rejected lines carry null fields."""
    parsed = parse_case_lines(case_lines(spark, data_dir))
    return parsed.select("seq", "status", "dt", "province", "adds", "possible", "ms", "line")


CASE_LINES_PARSE_SQL = f"""
SELECT seq, status, dt, province, adds, possible, ms, line FROM ({PARSED_CASE_LINES_SQL})
"""


def quarantine(parsed: DataFrame) -> DataFrame:
    """The rejected lines of a parse, for the quarantine output."""
    return parsed.where(F.col("status") != "ok").select("seq", "arrived_at", "line")


def lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank case lines that fail the full parse (five fields, numbers in range)."""
    return quarantine(parse_case_lines(case_lines(spark, data_dir)))


CASE_LINES_QUARANTINE_SQL = f"""
SELECT seq, arrived_at, line FROM ({PARSED_CASE_LINES_SQL}) WHERE status = 'rejected'
"""


# ---------------------------------------------------------------- grouped totals


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of adds per province (exact text) over all lines that parse."""
    ok = parsed_ok(spark, data_dir, with_time=False)
    return ok.groupBy("province").agg(F.sum("adds").cast("bigint").alias("adds_sum"))


CASE_GROUP_SUM_SQL = f"""
SELECT province, CAST(sum(adds) AS BIGINT) AS adds_sum
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' GROUP BY province
"""


def totals(ok: DataFrame) -> DataFrame:
    """Final totals of adds and possible per (dt, province)."""
    return ok.groupBy("dt", "province").agg(
        F.sum("adds").cast("bigint").alias("adds"), F.sum("possible").cast("bigint").alias("possible")
    )


def totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the upserted totals table holds after the whole stream (batch form)."""
    return totals(parsed_ok(spark, data_dir, with_time=False))


CASE_TOTALS_UPSERT_SQL = f"""
SELECT dt, province, CAST(sum(adds) AS BIGINT) AS adds, CAST(sum(possible) AS BIGINT) AS possible
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' GROUP BY dt, province
"""


def daily_curve_of(ok: DataFrame) -> DataFrame:
    """New and cumulative cases of every province for each calendar day from its first report to its last.

    The totals run over the days with reports, at most one row a day and province; each of them then fills the days up to
    the next report, on which nothing is added. Lines whose ``dt`` is no date of the calendar are left out.
    """
    # year of four digits, month and day of one or two; Spark's own reading of dates is more lenient
    date = F.when(F.col("dt").rlike(r"\A\d{4}-\d{1,2}-\d{1,2}\z"), F.col("dt").try_cast("date"))
    days = ok.withColumn("date", date).where(F.col("date").isNotNull()).groupBy("province", "date").agg(
        F.sum("adds").cast("bigint").alias("adds"), F.sum("possible").cast("bigint").alias("possible"))
    by_day = Window.partitionBy("province").orderBy("date")
    totals = {f"{c}_total": F.sum(c).over(by_day).cast("bigint") for c in ("adds", "possible")}
    until = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.col("date"))
    filled = days.withColumns(totals).withColumn("until", until).withColumn("day", F.explode(F.sequence("date", "until")))
    reported = F.col("day") == F.col("date")
    return filled.select(
        "province", F.date_format("day", "yyyy-MM-dd").alias("day"),
        *[F.when(reported, F.col(c)).otherwise(0).alias(c) for c in ("adds", "possible")], "adds_total", "possible_total")


def daily_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epidemic curve of every province, without gaps between days."""
    return daily_curve_of(parsed_ok(spark, data_dir, with_time=False))


CASE_DAILY_CURVE_SQL = f"""
WITH days AS (
  SELECT province, day, sum(adds) AS adds, sum(possible) AS possible FROM (
    SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(dt AS DATE) END AS day
    FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok') WHERE day IS NOT NULL GROUP BY ALL),
calendar AS (SELECT province, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days GROUP BY province)
SELECT province, strftime(day, '%Y-%m-%d') AS day, coalesce(adds, 0)::BIGINT AS adds, coalesce(possible, 0)::BIGINT AS possible,
  (sum(adds) OVER past)::BIGINT AS adds_total, (sum(possible) OVER past)::BIGINT AS possible_total
FROM calendar LEFT JOIN days USING (province, day) WINDOW past AS (PARTITION BY province ORDER BY day)
"""


def totals_to_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key ``dt_province`` to value ``adds_possible`` from the final totals."""
    t = totals_upsert(spark, data_dir)
    return t.select(
        F.concat_ws("_", "dt", "province").alias("key"),
        F.concat_ws("_", F.col("adds").cast("string"), F.col("possible").cast("string")).alias("value"),
    )


CASE_TOTALS_TO_KV_SQL = f"""
SELECT dt || '_' || province AS key, CAST(adds AS VARCHAR) || '_' || CAST(possible AS VARCHAR) AS value
FROM ({CASE_TOTALS_UPSERT_SQL})
"""


def totals_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per (dt, province), all fields as text, id ``dt_province``."""
    t = totals_upsert(spark, data_dir)
    return t.select(
        F.concat_ws("_", "dt", "province").alias("id"),
        "dt",
        "province",
        F.col("adds").cast("string").alias("adds"),
        F.col("possible").cast("string").alias("possible"),
    )


CASE_TOTALS_TO_INDEX_SQL = f"""
SELECT dt || '_' || province AS id, dt, province, CAST(adds AS VARCHAR) AS adds, CAST(possible AS VARCHAR) AS possible
FROM ({CASE_TOTALS_UPSERT_SQL})
"""


def doc_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A field map per (dt, province), read back with defaults for absent keys."""
    t = totals_upsert(spark, data_dir)
    doc = F.create_map(
        F.lit("dt"), F.col("dt"),
        F.lit("province"), F.col("province"),
        F.lit("adds"), F.col("adds").cast("string"),
        F.lit("possible"), F.col("possible").cast("string"),
    )
    with_doc = t.select(F.concat_ws("_", "dt", "province").alias("id"), doc.alias("doc"))
    return with_doc.select(
        "id",
        "doc",
        F.coalesce(F.try_element_at("doc", F.lit("adds")), F.lit("0")).alias("adds_or_zero"),
        F.coalesce(F.try_element_at("doc", F.lit("city")), F.lit("none")).alias("city_or_none"),
    )


# ---------------------------------------------------------------- running totals


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed line, the running sum of adds of its province in arrival order."""
    ok = parsed_ok(spark, data_dir, with_time=False).select("seq", "province", "adds")
    return running(ok, ["province"], "seq", {"running_adds": Agg("sum", F.col("adds").cast("bigint"))},
                   sample=seq_sample(spark, data_dir))


CASE_RUNNING_SUM_SQL = f"""
SELECT seq, province, adds,
  CAST(sum(adds) OVER (PARTITION BY province ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_adds
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
"""


def seq_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``seq`` column: order-range bounds come from it without parsing any line."""
    return case_lines(spark, data_dir).select("seq")


def running_totals_of(ok: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Per parsed line, running totals of adds and possible per (dt, province)."""
    return running(
        ok.select("seq", "dt", "province", "adds", "possible"),
        ["dt", "province"],
        "seq",
        {
            "adds_total": Agg("sum", F.col("adds").cast("bigint")),
            "possible_total": Agg("sum", F.col("possible").cast("bigint")),
        },
        sample=sample,
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed line, running totals of adds and possible per (dt, province)."""
    r = running_totals_of(parsed_ok(spark, data_dir, with_time=False), seq_sample(spark, data_dir))
    return r.select("seq", "dt", "province", "adds_total", "possible_total")


CASE_RUNNING_TOTALS_SQL = f"""
SELECT seq, dt, province,
  CAST(sum(adds) OVER w AS BIGINT) AS adds_total, CAST(sum(possible) OVER w AS BIGINT) AS possible_total
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
WINDOW w AS (PARTITION BY dt, province ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def totals_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per parsed line: ``dt_province_adds_possible`` of the running totals."""
    r = running_totals_of(parsed_ok(spark, data_dir, with_time=False), seq_sample(spark, data_dir))
    return r.select(
        "seq",
        F.concat_ws("_", "dt", "province", F.col("adds_total").cast("string"), F.col("possible_total").cast("string")).alias("value"),
    )


CASE_TOTALS_TO_TOPIC_SQL = f"""
SELECT seq, dt || '_' || province || '_' || CAST(adds_total AS VARCHAR) || '_' || CAST(possible_total AS VARCHAR) AS value
FROM ({CASE_RUNNING_TOTALS_SQL})
"""


def job_totals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pass parsed lines to the normal output while counting job-wide totals on the side.

    The counters ride along the write as an :class:`Observation` (Spark's accumulator
    for DataFrames): no second pass over the data. The returned row holds them.
    """
    ok = parsed_ok(spark, data_dir, with_time=False).select("seq", "dt", "province", "adds", "possible")
    obs = Observation("case_job_totals")
    observed = ok.observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.sum("adds").cast("bigint").alias("adds_total"),
        F.sum("possible").cast("bigint").alias("possible_total"),
    )
    write_parquet_by(observed, output or scratch_path(spark, "case-job-output"))
    m = obs.get
    return spark.createDataFrame(
        [(int(m.get("lines") or 0), m.get("adds_total"), m.get("possible_total"))],
        "lines bigint, adds_total bigint, possible_total bigint",
    )


CASE_JOB_TOTALS_SQL = f"""
SELECT count(*) AS lines, CAST(sum(adds) AS BIGINT) AS adds_total, CAST(sum(possible) AS BIGINT) AS possible_total
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
"""


# ---------------------------------------------------------------- projections and filters


def key_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite ``dt_province`` keys and messages per parsed line, and the keys split back."""
    ok = parsed_ok(spark, data_dir, with_time=False)
    key = F.concat_ws("_", "dt", "province")
    message = F.concat(
        F.col("dt"), F.lit(" "), F.col("province"),
        F.lit(" adds="), F.col("adds").cast("string"),
        F.lit(" possible="), F.col("possible").cast("string"),
    )
    out = ok.select("seq", key.alias("key"), message.alias("message"))
    return out.withColumns(
        {
            "key_dt": F.substring_index("key", "_", 1),
            "key_province": F.expr("substring(key, length(substring_index(key, '_', 1)) + 2)"),
        }
    )


CASE_KEY_COMPOSE_SQL = f"""
SELECT seq, dt || '_' || province AS key,
  dt || ' ' || province || ' adds=' || CAST(adds AS VARCHAR) || ' possible=' || CAST(possible AS VARCHAR) AS message,
  split_part(dt || '_' || province, '_', 1) AS key_dt,
  substr(dt || '_' || province, strpos(dt || '_' || province, '_') + 1) AS key_province
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
"""


def numeric_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference, maximum, truncated and floating ratio of adds and possible per line."""
    ok = parsed_ok(spark, data_dir, with_time=False).withColumns(
        {"_a": F.col("adds").cast("bigint"), "_p": F.col("possible").cast("bigint")}
    )
    return ok.select(
        "seq",
        (F.col("_a") - F.col("_p")).alias("diff"),
        F.greatest("adds", "possible").alias("max_ap"),
        trunc_div("_a", "_p").alias("int_ratio"),
        F.when(F.col("_p") != 0, F.col("_a").cast("double") / F.col("_p").cast("double")).alias("ratio"),
    )


CASE_NUMERIC_MEASURES_SQL = f"""
SELECT seq, CAST(adds AS BIGINT) - possible AS diff, greatest(adds, possible) AS max_ap,
  CASE WHEN possible <> 0 THEN CAST(adds AS BIGINT) // possible END AS int_ratio,
  CASE WHEN possible <> 0 THEN CAST(adds AS DOUBLE) / possible END AS ratio
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
"""


def select_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three fields under default positional names, kept when ``_3 > 10``."""
    ok = parsed_ok(spark, data_dir, with_time=False)
    positional = ok.select("seq", "dt", "province", "adds").toDF("seq", "_1", "_2", "_3")
    return positional.where(F.col("_3") > 10)


CASE_SELECT_POSITIONAL_SQL = f"""
SELECT seq, dt AS _1, province AS _2, adds AS _3
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' AND adds > 10
"""


def select_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three fields named ``date``, ``province``, ``add``; rows with ``add > 10``."""
    ok = parsed_ok(spark, data_dir, with_time=False)
    named = ok.select("seq", F.col("dt").alias("date"), "province", F.col("adds").alias("add"))
    return named.where(F.col("add") > 10)


CASE_SELECT_ALIASED_SQL = f"""
SELECT seq, dt AS date, province, adds AS add
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' AND adds > 10
"""

# The filter users run over the case view; the view is bound by name at run time.
ADDS_FILTER_SQL = "SELECT seq, dt, province, adds, possible FROM {cases} WHERE adds > 10"


def sql_filter_of(spark: SparkSession, ok: DataFrame) -> DataFrame:
    """Run the user's SQL over a batch or streaming view of parsed lines."""
    view = ok.select("seq", "dt", "province", "adds", "possible")
    return spark.sql(ADDS_FILTER_SQL, cases=view)


def sql_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user SQL ``adds > 10`` over the parsed lines (batch form)."""
    return sql_filter_of(spark, parsed_ok(spark, data_dir, with_time=False))


CASE_SQL_FILTER_SQL = f"""
SELECT seq, dt, province, adds, possible
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' AND adds > 10
"""


# ---------------------------------------------------------------- count windows


def count_tumble(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Sum of adds over each complete run of ``size`` consecutive lines of a province."""
    ok = parsed_ok(spark, data_dir, with_time=False).select("seq", "province", "adds")
    grouped = count_groups(ok, ["province"], "seq", size, sample=seq_sample(spark, data_dir)).groupBy("province", "group_no").agg(
        F.count(F.lit(1)).alias("_n"), F.max("seq").alias("last_seq"), F.sum("adds").cast("bigint").alias("adds_sum")
    )
    return grouped.where(F.col("_n") == size).select("province", "group_no", "last_seq", "adds_sum")


CASE_COUNT_TUMBLE_SQL = f"""
SELECT province, g AS group_no, max(seq) AS last_seq, CAST(sum(adds) AS BIGINT) AS adds_sum FROM (
  SELECT province, seq, adds, (row_number() OVER (PARTITION BY province ORDER BY seq) - 1) // 10 + 1 AS g
  FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
) GROUP BY province, g HAVING count(*) = 10
"""


def count_slide(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 3) -> DataFrame:
    """At every ``slide``-th line of a province, the sum of adds over its last ``size`` lines.

    From the running sum ``S``: the answer at line ``n`` is ``S(n) - S(n - size)``,
    fetched with an equi-join on (province, line number) rather than a per-province
    row frame, so a large province is not bound to one task. The running sums are
    written once to the shared folder and both sides of the join read them.
    """
    ok = parsed_ok(spark, data_dir, with_time=False).select("seq", "province", "adds")
    r = running(
        ok, ["province"], "seq", {"rn": Agg("sum", F.lit(1).cast("bigint")), "s": Agg("sum", F.col("adds").cast("bigint"))},
        sample=seq_sample(spark, data_dir),
    )
    r = materialize(r.select("province", "seq", "rn", "s"), "case-running-sums")
    fire = r.where(F.col("rn") % slide == 0).withColumn("back", F.col("rn") - size)
    earlier = r.select(F.col("province").alias("p2"), F.col("rn").alias("back2"), F.col("s").alias("s_back"))
    joined = fire.join(
        earlier,
        (fire["province"] == earlier["p2"]) & (fire["back"] == earlier["back2"]),
        "left",
    )
    return joined.select("province", "seq", (F.col("s") - F.coalesce("s_back", F.lit(0))).alias("adds_sum"))


CASE_COUNT_SLIDE_SQL = f"""
SELECT province, seq, adds_sum FROM (
  SELECT province, seq,
    row_number() OVER (PARTITION BY province ORDER BY seq) AS rn,
    CAST(sum(adds) OVER (PARTITION BY province ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS adds_sum
  FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
) WHERE rn % 3 = 0
"""


def pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every two lines of a province, the truncated mean of their adds."""
    ok = parsed_ok(spark, data_dir, with_time=False).select("seq", "province", "adds")
    pairs = count_groups(ok, ["province"], "seq", 2, sample=seq_sample(spark, data_dir)).groupBy("province", "group_no").agg(
        F.count(F.lit(1)).alias("_n"), F.max("seq").alias("seq"), F.sum("adds").cast("bigint").alias("_sum")
    )
    done = pairs.where(F.col("_n") == 2).withColumn("_two", F.lit(2).cast("bigint"))
    return done.select("province", "seq", trunc_div("_sum", "_two").alias("avg_adds"))


CASE_PAIR_AVERAGE_SQL = f"""
SELECT province, max(seq) AS seq, CAST(sum(adds) AS BIGINT) // 2 AS avg_adds FROM (
  SELECT province, seq, adds, (row_number() OVER (PARTITION BY province ORDER BY seq) - 1) // 2 AS g
  FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
) GROUP BY province, g HAVING count(*) = 2
"""


# ---------------------------------------------------------------- event-time windows


def tumble_sum(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Sum of adds per province in tumbling event-time windows; no watermark, so nothing is late."""
    ok = parsed_ok(spark, data_dir).select("province", "adds", "ms")
    w = assign_tumbling(ok, "ms", size_ms)
    return w.groupBy("province", "window_start", "window_end").agg(
        F.sum("adds").cast("bigint").alias("adds_sum"), F.count(F.lit(1)).alias("lines")
    )


CASE_TUMBLE_SUM_SQL = f"""
SELECT province, ms - ms % 5000 AS window_start, ms - ms % 5000 + 5000 AS window_end,
  CAST(sum(adds) AS BIGINT) AS adds_sum, count(*) AS lines
FROM ({PARSED_CASE_LINES_SQL}) WHERE status = 'ok' GROUP BY ALL
"""


def slide_sum(spark: SparkSession, data_dir: str, size_ms: int = 5000, slide_ms: int = 2000) -> DataFrame:
    """Sum of adds per province in sliding event-time windows; nothing is late."""
    ok = parsed_ok(spark, data_dir).select("province", "adds", "ms")
    w = assign_sliding(ok, "ms", size_ms, slide_ms)
    return w.groupBy("province", "window_start", "window_end").agg(
        F.sum("adds").cast("bigint").alias("adds_sum"), F.count(F.lit(1)).alias("lines")
    )


CASE_SLIDE_SUM_SQL = f"""
SELECT province, s AS window_start, s + 5000 AS window_end, CAST(sum(adds) AS BIGINT) AS adds_sum, count(*) AS lines
FROM (
  SELECT province, adds, ms, unnest([ms - ms % 2000, ms - ms % 2000 - 2000, ms - ms % 2000 - 4000]) AS s
  FROM ({PARSED_CASE_LINES_SQL}) WHERE status = 'ok'
) WHERE s <= ms AND ms < s + 5000 GROUP BY ALL
"""


def _watermarked(spark: SparkSession, data_dir: str, delay_ms: int = WM_DELAY_MS) -> DataFrame:
    ok = parsed_ok(spark, data_dir).select("seq", "dt", "province", "adds", "ms")
    return bounded_watermark(ok, "seq", "ms", delay_ms, sample=seq_sample(spark, data_dir))


def hop_gapped(spark: SparkSession, data_dir: str, size_ms: int = 5000, slide_ms: int = 10000) -> DataFrame:
    """Windows ``[k*slide, k*slide + size)``; rows in the gaps count nowhere, late rows are dropped."""
    w = assign_sliding(_watermarked(spark, data_dir), "ms", size_ms, slide_ms)
    kept = w.where(counts_in_window(F.col("wm"), F.col("window_end")))
    return kept.groupBy("province", "window_start", "window_end").agg(
        F.sum("adds").cast("bigint").alias("adds_sum"), F.count(F.lit(1)).alias("lines")
    )


_WM_CTE = f"""
SELECT seq, dt, province, adds, ms,
  max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
FROM ({PARSED_CASE_LINES_SQL}) WHERE status = 'ok'
"""

CASE_HOP_GAPPED_SQL = f"""
SELECT province, ms - ms % 10000 AS window_start, ms - ms % 10000 + 5000 AS window_end,
  CAST(sum(adds) AS BIGINT) AS adds_sum, count(*) AS lines
FROM ({_WM_CTE})
WHERE ms % 10000 < 5000 AND (wm IS NULL OR wm < ms - ms % 10000 + 5000 - 1)
GROUP BY ALL
"""


def table_tumble(spark: SparkSession, data_dir: str, size_ms: int = 2000) -> DataFrame:
    """Lines and adds per report day in tumbling event-time windows, late lines dropped."""
    w = assign_tumbling(_watermarked(spark, data_dir), "ms", size_ms)
    kept = w.where(counts_in_window(F.col("wm"), F.col("window_end")))
    return kept.groupBy("dt", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("adds").cast("bigint").alias("adds_sum")
    )


CASE_TABLE_TUMBLE_SQL = f"""
SELECT dt, ms - ms % 2000 AS window_start, ms - ms % 2000 + 2000 AS window_end, count(*) AS cnt,
  CAST(sum(adds) AS BIGINT) AS adds_sum
FROM ({_WM_CTE}) WHERE wm IS NULL OR wm < ms - ms % 2000 + 2000 - 1 GROUP BY ALL
"""

# The grouping users run in SQL over the case view; window bounds come back in epoch ms.
PROVINCE_TUMBLE_SQL = """
SELECT province, unix_millis(window.start) AS window_start, unix_millis(window.end) AS window_end,
       CAST(sum(adds) AS BIGINT) AS adds_sum
FROM {cases}
GROUP BY province, window(ts, '2 seconds')
"""


def sql_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL ``GROUP BY province, window(ts, '2 seconds')`` over lines the watermark lets through."""
    w = assign_tumbling(_watermarked(spark, data_dir), "ms", 2000)
    kept = w.where(counts_in_window(F.col("wm"), F.col("window_end")))
    view = kept.select("province", "adds", F.timestamp_millis("ms").alias("ts"))
    return spark.sql(PROVINCE_TUMBLE_SQL, cases=view)


CASE_SQL_TUMBLE_SQL = f"""
SELECT province, ms - ms % 2000 AS window_start, ms - ms % 2000 + 2000 AS window_end, CAST(sum(adds) AS BIGINT) AS adds_sum
FROM ({_WM_CTE}) WHERE wm IS NULL OR wm < ms - ms % 2000 + 2000 - 1 GROUP BY ALL
"""


def table_slide(spark: SparkSession, data_dir: str, size_ms: int = 10000, slide_ms: int = 5000) -> DataFrame:
    """Lines per report day in sliding event-time windows, late lines dropped."""
    w = assign_sliding(_watermarked(spark, data_dir), "ms", size_ms, slide_ms)
    kept = w.where(counts_in_window(F.col("wm"), F.col("window_end")))
    return kept.groupBy("dt", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


CASE_TABLE_SLIDE_SQL = f"""
SELECT dt, s AS window_start, s + 10000 AS window_end, count(*) AS cnt FROM (
  SELECT dt, ms, wm, unnest([ms - ms % 5000, ms - ms % 5000 - 5000]) AS s FROM ({_WM_CTE})
) WHERE s <= ms AND ms < s + 10000 AND (wm IS NULL OR wm < s + 10000 - 1) GROUP BY ALL
"""


# ---------------------------------------------------------------- arrival-time windows


def _arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = parsed_ok(spark, data_dir, with_time=False)
    return ok.withColumn("arrival_ms", F.unix_millis("arrived_at"))


def window_reduce(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per province and arrival window, the line whose adds field is greatest as text.

    Text order is code-point order (``'9'`` beats ``'10'``); ties go to the later line.
    """
    staged = assign_tumbling(_arrival(spark, data_dir).withColumn("adds_text", adds_text()), "arrival_ms", size_ms)
    best = F.max_by(F.struct("seq", "adds_text"), F.struct("adds_text", "seq"))
    out = staged.groupBy("province", "window_start", "window_end").agg(best.alias("_best"))
    return out.select("province", "window_start", "window_end", "_best.seq", "_best.adds_text")


CASE_WINDOW_REDUCE_SQL = f"""
SELECT province, window_start, window_end, arg_max(seq, (adds_text, seq)) AS seq, max(adds_text) AS adds_text FROM (
  SELECT province, seq, adds_text, epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 AS window_start,
    epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 + 5000 AS window_end
  FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
) GROUP BY ALL
"""


def window_avg(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Floating mean of adds per province and arrival window."""
    staged = assign_tumbling(_arrival(spark, data_dir), "arrival_ms", size_ms)
    return staged.groupBy("province", "window_start", "window_end").agg(
        F.avg("adds").alias("avg_adds"), F.count(F.lit(1)).alias("lines")
    )


CASE_WINDOW_AVG_SQL = f"""
SELECT province, epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 AS window_start,
  epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 + 5000 AS window_end,
  avg(adds) AS avg_adds, count(*) AS lines
FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' GROUP BY ALL
"""


def slide_int_avg(spark: SparkSession, data_dir: str, size_ms: int = 10000, slide_ms: int = 5000) -> DataFrame:
    """Truncated integer mean of adds per province in sliding arrival windows."""
    staged = assign_sliding(_arrival(spark, data_dir), "arrival_ms", size_ms, slide_ms)
    agg = staged.groupBy("province", "window_start", "window_end").agg(
        F.sum("adds").cast("bigint").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("province", "window_start", "window_end", trunc_div("_sum", "_n").alias("avg_adds"))


CASE_SLIDE_INT_AVG_SQL = f"""
SELECT province, s AS window_start, s + 10000 AS window_end, CAST(sum(adds) AS BIGINT) // count(*) AS avg_adds FROM (
  SELECT province, adds, epoch_ms(arrived_at) AS t, unnest([epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000,
    epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 - 5000]) AS s
  FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok'
) WHERE s <= t AND t < s + 10000 GROUP BY ALL
"""


# ---------------------------------------------------------------- file sinks, read back


def totals_text_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write ``(province,sum)`` lines, replacing the folder, and read them back."""
    path = path or scratch_path(spark, "case-province-sums")
    sums = group_sum(spark, data_dir)
    write_text(sums, path, tuple_text(F.col("province"), F.col("adds_sum")))
    return read_lines(spark, path).select(F.col("value").alias("line"))


CASE_TOTALS_TEXT_SINK_SQL = f"""
SELECT '(' || province || ',' || CAST(adds_sum AS VARCHAR) || ')' AS line FROM ({CASE_GROUP_SUM_SQL})
"""


def totals_csv_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the totals as headerless CSV, replacing the folder, and read them back typed."""
    path = path or scratch_path(spark, "case-totals-csv")
    write_csv(totals_upsert(spark, data_dir), path)
    schema = "dt string, province string, adds bigint, possible bigint"
    return spark.read.schema(schema).option("mode", "FAILFAST").option("escape", '"').option("multiLine", "true").option("lineSep", "\n").csv(path)


def parquet_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive parsed reports as Parquet partitioned by ``dt`` (batch form) and read it back."""
    path = path or scratch_path(spark, "case-archive")
    ok = parsed_ok(spark, data_dir).select("seq", "dt", "province", "adds", "possible", "ms", "arrived_at")
    # rebalance by day: few files per day folder, and adaptive execution splits a busy day
    write_parquet_by(ok.hint("rebalance", "dt"), path, ["dt"])
    schema = "seq bigint, province string, adds int, possible int, ms bigint, arrived_at timestamp, dt string"
    back = spark.read.schema(schema).option("basePath", path).parquet(path)
    return back.select("seq", "dt", "province", "adds", "possible", "ms", "arrived_at")


CASE_PARQUET_ARCHIVE_SQL = f"""
SELECT seq, dt, province, adds, possible, ms, arrived_at FROM ({PARSED_CASE_LINES_SQL}) WHERE status = 'ok'
"""


def hourly_folders(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every raw line into its arrival-hour folder and read the folders back."""
    path = path or scratch_path(spark, "case-hourly")
    write_hourly_text(case_lines(spark, data_dir), path, "arrived_at", "line")
    back = spark.read.schema("value string, bucket string").option("lineSep", "\n").option("basePath", path).text(path)
    return back.select("bucket", F.col("value").alias("line"))


CASE_LINES_HOURLY_FOLDERS_SQL = """
SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS bucket, line FROM case_lines
"""


def mergeable_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean adds per province through a user accumulator (add rows, merge partials)."""
    from ripple.operators.udaf import MeanAggregate, aggregate_mergeable

    ok = parsed_ok(spark, data_dir, with_time=False).select("province", "adds")
    return aggregate_mergeable(ok, ["province"], "adds", MeanAggregate(), "avg_adds")


UDAF_MERGEABLE_SQL = f"""
SELECT province, avg(adds) AS avg_adds FROM ({PARSED_CASE_TOTAL_LINES_SQL}) WHERE status = 'ok' GROUP BY province
"""
