"""Properties of the physical plans: pruning, pushdown, broadcasts, no Python on built-in paths, split hot keys."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ripple.operators.running import BUCKET, with_order_range
from ripple.plans import cases, members, stocks, words
from ripple.plans.case_parsing import parsed_ok

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF|MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan(cases.running_totals(spark, sf01))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", text))
    assert schemas and all("arrived_at" not in s for s in schemas)


def test_filters_reach_the_scan(spark, sf01):
    text = plan(stocks.ticks(spark, sf01).where(F.col("symbol") == "ABC"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,ABC\)", text)


def test_small_dictionary_is_broadcast(spark, sf01):
    assert "BroadcastHashJoin" in plan(members.code_lookup(spark, sf01))


def test_built_in_paths_stay_in_the_jvm(spark, sf01):
    for df in (
        cases.running_totals(spark, sf01),
        cases.count_slide(spark, sf01),
        cases.table_slide(spark, sf01),
        stocks.allowed_lateness(spark, sf01),
        stocks.running_extreme_row(spark, sf01),
        words.changelog(spark, sf01),
        members.code_lookup_changing(spark, sf01),
    ):
        assert not PYTHON_NODES.search(plan(df))


def test_running_window_is_partitioned_by_key_and_range(spark, sf01):
    text = plan(cases.running_sum(spark, sf01))
    assert re.search(r"hashpartitioning\(_ripple_key#\d+, _ripple_range#\d+", text)


def test_busiest_province_spreads_over_ranges(spark, sf01):
    ok = parsed_ok(spark, sf01, with_time=False)
    busiest = ok.groupBy("province").count().orderBy(F.desc("count")).first()["province"]
    ranged = with_order_range(ok, "seq", 8)
    used = ranged.where(F.col("province") == busiest).select(BUCKET).distinct().count()
    assert used >= 6
