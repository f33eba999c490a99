"""Reports kept by streaming jobs: the same rows however the input is cut, after restarts and repeated batches.

Every event and price here is made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from ripple.plans import shoppers, stocks
from ripple.plans.behavior import hourly_report_of
from ripple.sinks.report import ReportTable
from ripple.sources.topic import behavior_events, message_texts, open_topic
from ripple.streaming import boards
from tests.compare import assert_same, rows_of

TOPIC = "topic_partition int, topic_offset long, broker_ts timestamp, msg_key binary, payload string"
TICKS = "tick_id long, symbol string, ms long, price double"


def event(user, ts, behavior="pv", item="1"):
    return json.dumps({"user_id": user, "item_id": item, "category_id": "c", "behavior": behavior, "ts": ts})


def deliver(spark, rows, schema, folder, cuts):
    """Run the job after each piece of the input has arrived; yields before every run."""
    edges = [0, *cuts, len(rows)]
    for number, (a, b) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{folder}/arrival-{number}")
        yield spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/arrival-*")


def finish(queries):
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


@pytest.mark.parametrize("cuts", [[], [2], [1, 3, 5]])
def test_hourly_report_by_hand(spark, scratch, cuts):
    payloads = [event("u", "2026-11-03T08:15:02.117Z"), event("u ", "2026-11-03T08:59:59.999Z"), event("u", "2026-11-03T09:00:00Z"), "{broken",
                event("u", "2026-11-03T08:15:02.117Z"), event("U", "2026-11-03T08:00:00Z"), None, event("v", "2026-11-03T09:10:00Z", "buy")]
    rows = [(0, i, None, None, p) for i, p in enumerate(payloads)]
    report = ReportTable(spark, f"{scratch}/report", ["dt"])
    for frames in deliver(spark, rows, TOPIC, f"{scratch}/in", cuts):
        finish(boards.hourly_report(frames, report.replace, f"{scratch}/bad", f"{scratch}/ck"))
    finish(boards.hourly_report(frames, report.replace, f"{scratch}/bad", f"{scratch}/ck"))  # nothing new: nothing changes
    assert sorted(rows_of(report.read().select("dt", "pv", "uv"))) == [("2026-11-03 08:00", 4, 3), ("2026-11-03 09:00", 2, 2)]
    assert [r.topic_offset for r in spark.read.parquet(f"{scratch}/bad").collect()] == [3]
    assert_same(rows_of(report.read().select("dt", "pv", "uv")), rows_of(hourly_report_of(behavior_events(spark.createDataFrame(rows, TOPIC)))))


@pytest.mark.parametrize("cuts", [[], [100, 101, 250]])
def test_hot_items_equal_the_batch_form(spark, scratch, cuts):
    rng = random.Random(3)
    rows = [(0, i, None, None, event("u", f"2026-11-{rng.randrange(3, 6):02}T{rng.randrange(24):02}:00:00Z", rng.choice(["pv", "pv", "buy"]), str(rng.randrange(9))))
            for i in range(300)]
    for frames in deliver(spark, rows, TOPIC, f"{scratch}/in", cuts):
        finish(boards.hot_items(spark, frames, f"{scratch}/out", f"{scratch}/ck", n=3))
    expected = shoppers.top_items(shoppers.hourly_views(behavior_events(spark.createDataFrame(rows, TOPIC))), n=3)
    assert expected.count() > 100
    assert_same(rows_of(ReportTable(spark, f"{scratch}/out/top", ["window_start"]).read()), rows_of(expected))


def test_top_items_leave_out_what_no_list_can_hold(spark):
    rng = random.Random(5)
    views = {(rng.randrange(100), f"hot{rng.randrange(40)}"): rng.randrange(3, 9) for _ in range(3000)}
    views |= {(rng.randrange(100), f"rare{i}"): 1 for i in range(2000)}
    hourly = spark.createDataFrame([(hour * shoppers.HOUR_MS, item, n) for (hour, item), n in views.items()], "hour long, item_id string, views long")
    expected = []
    for start in range(-23, 100):
        sums = Counter()
        for (hour, item), n in views.items():
            if start <= hour < start + 24:
                sums[item] += n
        best = sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected += [(start * shoppers.HOUR_MS, (start + 24) * shoppers.HOUR_MS, rank, *x) for rank, x in enumerate(best, 1)]
    assert sorted(rows_of(shoppers.top_items(hourly, n=5))) == sorted(expected)
    assert shoppers.contenders(hourly, 5, 24)[0].where("item_id like 'rare%'").isEmpty()


@pytest.mark.parametrize("cuts", [[], [30, 90]])
def test_price_board_equals_the_batch_form(spark, scratch, cuts):
    rng = random.Random(4)
    rows = [(i, rng.choice(["AAA", "BBB"]), i, rng.choice([None, 0.0, -1.5, 2.0, 3.0])) for i in range(120)]
    rows += [(500, "NOPE", 1, None)] + rows[::9]
    for ticks in deliver(spark, rows, TICKS, f"{scratch}/in", cuts):
        finish(boards.price_board(spark, ticks, f"{scratch}/out", f"{scratch}/ck"))
    table = spark.createDataFrame(rows, TICKS)
    table.write.parquet(f"{scratch}/stock_ticks.parquet")
    board = boards.current_board(spark, f"{scratch}/out")
    assert_same(rows_of(board), rows_of(stocks.price_board(spark, scratch)))
    assert board.where("symbol = 'NOPE' and ticks = 1 and last_tick_id is null and low_price is null").count() == 1
    assert_same(rows_of(boards.extremes_after_each_tick(spark, f"{scratch}/out")), rows_of(stocks.running_extreme_row(spark, scratch)))


def test_a_repeated_batch_finds_the_table_as_it_was(spark, scratch):
    table = ReportTable(spark, scratch, ["k"])
    assert table.read() is None
    table.replace(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int"), 0)
    for _ in range(2):
        assert sorted(rows_of(table.before(1))) == [("a", 1), ("b", 1)]
        table.replace(spark.createDataFrame([("b", 2), ("b ", 3)], "k string, n int"), 1)
        assert sorted(rows_of(table.read())) == [("a", 1), ("b", 2), ("b ", 3)]


def test_a_topic_is_opened_by_servers_group_and_name():
    class Reader:
        """Stands in for the session: keeps what it is asked for."""

        def format(self, name):
            self.name = name
            return self

        def options(self, **options):
            self.given = options
            return self

        def load(self):
            return self

    session = type("Session", (), {"readStream": Reader()})()
    opened = open_topic(session, "one:9092,two:9092", "readers", "events")
    assert opened.name == "kafka" and opened.given == {
        "kafka.bootstrap.servers": "one:9092,two:9092", "kafka.group.id": "readers", "subscribe": "events", "startingOffsets": "latest"}


def test_message_text_is_kept_as_sent(spark):
    messages = spark.createDataFrame([(0, 1, b" {broken\n"), (0, 2, None), (1, 1, b"")], "partition int, offset long, value binary")
    assert rows_of(message_texts(messages)) == [(0, 1, " {broken\n"), (0, 2, None), (1, 1, "")]
