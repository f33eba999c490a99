"""Small hand-built inputs with known answers, including edge cases of the parsing rules.

Every table below is made up for the test: it is written as Parquet under the table's
name in a fresh folder, and the jobs read that folder as they would real data.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ripple.plans import behavior, cases, members, patterns, stocks, words
from ripple.sources.tables import SCHEMAS
from tests.compare import assert_same, rows_of

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


def case_rows(lines):
    return [(i + 1, T0 + dt.timedelta(milliseconds=i), line) for i, line in enumerate(lines)]


def test_parse_rules(spark, scratch):
    lines = [
        "2026-11-2 a 1 2 1000",
        " 2026-11-2\tb\t 3 4 1000 ",  # tabs are not separators: four fields, the first "2026-11-2\tb"
        "2026-11-2 c +2 ３ 1000\r",  # sign and a full-width digit
        "2026-11-2 d 1.5 2 1000",
        "2026-11-2 e NaN 2 1000",
        "2026-11-2  f 1 2 1000",  # a doubled space gives an empty province
        "2026-11-2 g 1 2",  # four fields: fine for totals, rejected by the full parse
        "   ",
        "",
        "2026-11-2 h 99999999999 1 1000",  # beyond int
        "2026-11-2 i -4 2 1000 note",
    ]
    write(spark, scratch, "case_lines", case_rows(lines))
    got = {r["seq"]: (r["status"], r["province"], r["adds"], r["possible"], r["ms"]) for r in cases.lines_parse(spark, scratch).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 10, 11}
    assert got[1] == ("ok", "a", 1, 2, 1000)
    assert got[2][0] == "rejected"
    assert got[3] == ("ok", "c", 2, 3, 1000)
    assert got[4][0] == got[5][0] == "rejected"
    assert got[6][0] == "rejected"  # province '' then adds 'f' is not a number
    assert got[7][0] == "rejected"
    assert got[10][0] == "rejected"
    assert got[11] == ("ok", "i", -4, 2, 1000)
    sums = dict(rows_of(cases.group_sum(spark, scratch)))
    assert sums == {"a": 1, "c": 2, "g": 1, "i": -4, "3": 4}


def test_running_and_count_windows(spark, scratch):
    # pairs (key, value) made up for the test; the key becomes the province
    pairs = [(200, 66), (100, 65), (200, 56), (200, 666), (100, 678)]
    write(spark, scratch, "case_lines", case_rows([f"2026-11-2 p{k} {v} 0 1000" for k, v in pairs]))
    got = sorted((r["seq"], r["running_adds"]) for r in cases.running_sum(spark, scratch).collect())
    assert [v for _, v in got] == [66, 65, 122, 788, 743]

    write(spark, scratch, "case_lines", case_rows([f"2026-11-2 x {v} 0 1000" for v in range(1, 13)]))
    assert [r["adds_sum"] for r in cases.count_tumble(spark, scratch).collect()] == [55]
    slide = sorted((r["seq"], r["adds_sum"]) for r in cases.count_slide(spark, scratch).collect())
    assert [v for _, v in slide] == [6, 20, 35, 50]

    lines = ["2026-11-2 k1 5 0 0", "2026-11-2 k1 6 0 0", "2026-11-2 k1 10 0 0", "2026-11-2 k2 3 0 0", "2026-11-2 k2 8 0 0"]
    write(spark, scratch, "case_lines", case_rows(lines))
    got = sorted((r["province"], r["avg_adds"]) for r in cases.pair_average(spark, scratch).collect())
    assert got == [("k1", 5), ("k2", 5)]


def test_windows_on_event_time(spark, scratch):
    lines = [f"2026-11-2 p 1 0 {ms}" for ms in (0, 4999, 5000)]
    write(spark, scratch, "case_lines", case_rows(lines))
    got = sorted((r["window_start"], r["lines"]) for r in cases.tumble_sum(spark, scratch).collect())
    assert got == [(0, 2), (5000, 1)]

    write(spark, scratch, "case_lines", case_rows(["2026-11-2 p 1 0 4000"]))
    assert sorted(r["window_start"] for r in cases.slide_sum(spark, scratch).collect()) == [0, 2000, 4000]

    write(spark, scratch, "case_lines", case_rows([f"2026-11-2 p 1 0 {ms}" for ms in (1000, 7000, 11000)]))
    got = sorted((r["window_start"], r["lines"]) for r in cases.hop_gapped(spark, scratch).collect())
    assert got == [(0, 1), (10000, 1)]


def test_integer_and_float_means(spark, scratch):
    write(spark, scratch, "case_lines", case_rows(["2026-11-2 p -3 0 0", "2026-11-2 p -4 0 0"]))
    assert [r["avg_adds"] for r in cases.window_avg(spark, scratch).collect()] == [-3.5]
    assert {r["avg_adds"] for r in cases.slide_int_avg(spark, scratch).collect()} == {-3}


def test_window_reduce_compares_text(spark, scratch):
    write(spark, scratch, "case_lines", case_rows(["2026-11-2 p 9 0 0", "2026-11-2 p 10 0 0"]))
    assert [r["adds_text"] for r in cases.window_reduce(spark, scratch).collect()] == ["9"]


def test_tokenize_rule(spark, scratch):
    rows = [(1, T0, " a  b  "), (2, T0, ""), (3, T0, "   "), (4, T0, "x\ty　z")]
    write(spark, scratch, "text_lines", rows)
    got = sorted(rows_of(words.tokenize(spark, scratch)))
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, ""), (4, 0, "x\ty　z")]
    assert_same(rows_of(words.udtf_tokenize(spark, scratch)), got)


def test_changelog_and_early_fire(spark, scratch):
    write(spark, scratch, "text_lines", [(1, T0, "a a")])
    got = sorted(rows_of(words.changelog(spark, scratch)), key=lambda r: (r[0], r[1], r[2]))
    assert got == [(1, 0, True, "a", 1), (1, 1, False, "a", 1), (1, 1, True, "a", 2)]

    write(spark, scratch, "text_lines", [(1, T0, " ".join(["w"] * 12)), (2, T0 + dt.timedelta(seconds=10), " ".join(["w"] * 10))])
    fired = sorted((r["window_start"], r["fire_kind"], r["n"], r["count"]) for r in words.early_fire(spark, scratch).collect())
    base = int(T0.timestamp() * 1000)
    assert fired == [
        (base, "early", 5, 5), (base, "early", 10, 10), (base, "final", 0, 12),
        (base + 10000, "early", 5, 5), (base + 10000, "early", 10, 10), (base + 10000, "final", 0, 10),
    ]


def test_running_extremes_and_ties(spark, scratch):
    ticks = [(1, "S", 0, 66.0), (2, "S", 1, 65.0), (3, "S", 2, 56.0), (4, "S", 3, 666.0), (5, "S", 4, 678.0), (5, "S", 4, 678.0)]
    write(spark, scratch, "stock_ticks", ticks)
    got = sorted((r["tick_id"], r["min_price"], r["max_price"]) for r in stocks.running_min_max(spark, scratch).collect())
    assert [(m, x) for _, m, x in got] == [(66, 66), (65, 66), (56, 66), (56, 666), (56, 678)]

    tied = [(1, "T", 0, 66.0), (2, "T", 1, None), (3, "T", 2, 66.0)]
    write(spark, scratch, "stock_ticks", tied)
    got = sorted((r["tick_id"], r["min_tick_id"], r["max_tick_id"]) for r in stocks.running_extreme_row(spark, scratch).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_lateness_classification(spark, scratch):
    # out-of-order times made up for the test: size 3 s, delay 10 s, lateness 2 s
    times = [1000, 2000, 13000, 1500, 15000, 2500, 4000]
    write(spark, scratch, "stock_ticks", [(i + 1, "S", ms, 1.0) for i, ms in enumerate(times)])
    status = {r["ms"]: r["status"] for r in stocks.classify_lateness(spark, scratch).collect()}
    assert status[1500] == "late_accepted" and status[2500] == "dropped" and status[4000] == "on_time"
    final = {r["window_start"]: (r["ticks"], r["late"]) for r in stocks.allowed_lateness(spark, scratch).collect()}
    assert final[0] == (3, 1)
    assert [r["ms"] for r in stocks.late_side_output(spark, scratch).collect()] == [2500]


def test_sequence_pattern(spark, scratch):
    events = [(1, "start"), (2, "middle"), (3, "foobar"), (4, "foo"), (5, "middle"), (6, "middle"), (7, "bar"), (66, "666"), (8, "end")]
    rows = [(i + 1, "c", eid, name, 1.0, None, i) for i, (eid, name) in enumerate(events)]
    write(spark, scratch, "pattern_events", rows)
    got = sorted((r["start_id"], r["middle_id"], r["end_id"]) for r in patterns.sequence_match(spark, scratch).collect())
    assert got == [(1, 2, 8), (1, 5, 8), (1, 6, 8)]


def test_sessions(spark, scratch):
    payload = '{{"user_id":"u","item_id":"1","category_id":"1","behavior":"pv","ts":"{}"}}'
    stamps = ["1970-01-01T00:00:00.000Z", "1970-01-01T00:00:05.000Z", "1970-01-01T00:00:10.001Z"]
    rows = [(0, i, T0, None, payload.format(s)) for i, s in enumerate(stamps)]
    write(spark, scratch, "behavior_topic", rows)
    got = sorted((r["session_start"], r["session_end"], r["events"]) for r in behavior.session_count(spark, scratch).collect())
    assert got == [(0, 10000, 2), (10001, 15001, 1)]


def test_lookups(spark, scratch):
    write(spark, scratch, "members", [(101, 1, "a", 1, 1, ""), (112, 3, "b", 2, 2, ""), (115, 5, "c", 3, 1, ""), (116, 7, "d", 4, 9, "")])
    write(spark, scratch, "code_labels", [(1, 1, "男"), (2, 2, "女"), (3, 1, " 男2")])
    got = dict((r["id"], r["label"]) for r in members.code_lookup(spark, scratch).collect())
    assert got == {101: " 男2", 112: "女", 115: " 男2", 116: "妖"}

    write(spark, scratch, "code_changes", [(2, 1, "x"), (4, 2, None), (6, 1, "y")])
    got = dict((r["id"], r["label"]) for r in members.code_lookup_changing(spark, scratch).collect())
    assert got == {101: "o", 112: "o", 115: "x", 116: "o"}


@pytest.mark.parametrize("mode", ["even", "random", "key"])
def test_layout_keeps_rows(spark, sf001, mode):
    out = behavior.layout_redistribute(spark, sf001, mode=mode, n=4)
    assert_same(rows_of(out), rows_of(behavior.ingest(spark, sf001).select(*out.columns)))


def test_layout_modes_place_rows(spark, sf001):
    from pyspark.sql import functions as F

    for mode in ("even", "key"):
        out = behavior.layout_redistribute(spark, sf001, mode=mode, n=4).withColumn("file", F.input_file_name())
        sizes = [r["count"] for r in out.groupBy("file").count().collect()]
        if mode == "even":
            mean = sum(sizes) / 4
            assert max(sizes) <= max(mean * 1.01, mean + 1000)
        else:
            assert out.groupBy("user_id").agg(F.countDistinct("file").alias("n")).where("n > 1").count() == 0


def test_random_layout_is_repeatable(spark, sf001):
    from pyspark.sql import functions as F

    events = behavior.ingest(spark, sf001).select("topic_partition", "topic_offset", "user_id")

    def placement():
        laid = behavior.redistribute(events, "random", 4).withColumn("part", F.spark_partition_id())
        return sorted(rows_of(laid.select("topic_partition", "topic_offset", "part")))

    first = placement()
    assert first == placement()
    assert len({p for _, _, p in first}) == 4
