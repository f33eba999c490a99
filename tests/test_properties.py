"""Property tests: results do not depend on how rows are split into ranges or partitions, and laws hold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripple.operators.running import Agg, running
from ripple.operators.watermark import bounded_watermark
from ripple.plans import stocks, words
from tests.compare import assert_same, rows_of

# rows of (key, value) made up for the test; keys drawn from a tiny alphabet so that one key is hot
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "a", "b", "c", None]), st.integers(min_value=-50, max_value=50)),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, ranges=st.integers(min_value=1, max_value=7), parts=st.integers(min_value=1, max_value=5))
def test_running_sum_matches_a_sequential_scan(spark, rows, ranges, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k string, v bigint").repartition(parts)
    got = running(df, ["k"], "seq", {"s": Agg("sum", F.col("v")), "m": Agg("max", F.col("v"))}, ranges=ranges)
    sums: dict = {}
    maxima: dict = {}
    expected = []
    for seq, k, v in data:
        sums[k] = sums.get(k, 0) + v
        maxima[k] = max(maxima.get(k, v), v)
        expected.append((seq, k, v, sums[k], maxima[k]))
    assert_same(rows_of(got.select("seq", "k", "v", "s", "m")), expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(min_value=0, max_value=100_000), min_size=1, max_size=50),
       ranges=st.integers(min_value=1, max_value=6))
def test_watermark_is_the_prefix_maximum(spark, times, ranges):
    data = [(i, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "seq bigint, ms bigint")
    got = dict(rows_of(bounded_watermark(df, "seq", "ms", 1000, ranges=ranges).select("seq", "wm")))
    best = None
    for i, t in data:
        assert got[i] == (None if best is None else best - 1000)
        best = t if best is None else max(best, t)


def test_changelog_folds_to_the_counts(spark, sf001):
    log = words.changelog(spark, sf001)
    folded = log.groupBy("word").agg(F.sum(F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt"))).alias("count"))
    lines = words.text_lines(spark, sf001).where(F.col("line") != "")
    counts = words.word_counts(words.tokens_of(lines))
    assert_same(rows_of(folded), rows_of(counts))


def test_lateness_statuses_partition_the_ticks(spark, sf01):
    c = stocks.classify_lateness(spark, sf01)
    assert c.count() == stocks.ticks_dedup(spark, sf01).count()
    accepted = stocks.allowed_lateness(spark, sf01).agg(F.sum("ticks")).first()[0]
    dropped = stocks.late_side_output(spark, sf01).count()
    assert accepted + dropped == c.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.sampled_from(["u", "u", "v"]), st.integers(min_value=0, max_value=40_000)),
                       min_size=1, max_size=50),
       ranges=st.integers(min_value=1, max_value=6))
def test_sessions_match_a_sequential_scan(spark, events, ranges):
    from ripple.operators.windows import sessions

    df = spark.createDataFrame(events, "user string, ms bigint")
    got = sessions(df, ["user"], "ms", 5000, ranges=ranges).groupBy("user", "session_no").agg(
        F.min("ms").alias("start"), F.count(F.lit(1)).alias("n"))
    expected = []
    for user in {u for u, _ in events}:
        times = sorted(t for u, t in events if u == user)
        start, n, prev = times[0], 0, None
        for t in times:
            if prev is not None and t - prev > 5000:
                expected.append((user, start, n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((user, start, n))
    assert_same(rows_of(got.select("user", "start", "n")), expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=st.lists(st.one_of(st.none(), st.sampled_from([1.0, 2.0, 2.0, 3.0])), min_size=1, max_size=40),
       ranges=st.integers(min_value=1, max_value=5))
def test_arg_extremes_keep_the_earliest_tie(spark, prices, ranges):
    data = [(i + 1, p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(data, "tick_id bigint, price double")
    lo = F.when(F.col("price").isNotNull(), F.struct(F.col("price").alias("p"), F.col("tick_id").alias("t")))
    hi = F.when(F.col("price").isNotNull(), F.struct(F.col("price").alias("p"), (-F.col("tick_id")).alias("t")))
    got = running(df, [], "tick_id", {"lo": Agg("min", lo), "hi": Agg("max", hi)}, ranges=ranges, exclusive=True)
    got = {r["tick_id"]: (r["lo"] and r["lo"]["t"], r["hi"] and -r["hi"]["t"]) for r in got.collect()}
    best_lo = best_hi = None
    for tick, price in data:
        assert got[tick] == (best_lo and best_lo[1], best_hi and best_hi[1])
        if price is not None:
            if best_lo is None or price < best_lo[0]:
                best_lo = (price, tick)
            if best_hi is None or price > best_hi[0]:
                best_hi = (price, tick)
