"""Streaming jobs agree with their batch forms, for any cut into micro-batches and across restarts.

Input tables are split into several files in arrival order; each file is one
micro-batch (``maxFilesPerTrigger=1``). Some tests add files between two runs on the
same checkpoint to check that a restart neither loses nor repeats input.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest

from ripple.plans import cases, members, patterns, words
from ripple.sinks.keyed import DirectoryIndex, DirectoryKeyValueStore, DirectoryTopic
from ripple.sources.tables import table_path
from ripple.streaming import jobs
from ripple.streaming.lookups import labelled_people
from ripple.streaming.sequences import found_matches, match_stream
from tests.compare import assert_same, rows_of

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def split_table(src_dir: str, name: str, dest: str, parts: int, order: str, only: list[int] | None = None) -> None:
    """Write table ``name`` as ``parts`` files cut in ``order`` (``only`` picks some of them)."""
    keys = [(c, "ascending") for c in ([order] if isinstance(order, str) else order)]
    table = pq.read_table(table_path(src_dir, name)).sort_by(keys)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        # a file source takes files in order of modification time: space them out in arrival order
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def memory_sink(df, checkpoint):
    name = f"m_{uuid.uuid4().hex[:8]}"
    q = df.writeStream.format("memory").queryName(name).outputMode("append").option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return df.sparkSession.table(name)


def test_archive_exactly_once(spark, sf01, scratch):
    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "case_lines", inp, 3, "seq", only=[0])
    drain(jobs.case_parquet_archive(spark, inp, out, ck))
    split_table(sf01, "case_lines", inp, 3, "seq", only=[1, 2])
    drain(jobs.case_parquet_archive(spark, inp, out, ck))
    drain(jobs.case_parquet_archive(spark, inp, out, ck))  # nothing new: nothing written
    back = spark.read.schema("seq bigint, province string, adds int, possible int, ms bigint, arrived_at timestamp, dt string").parquet(out)
    assert_same(rows_of(back.select(*cases.parquet_archive(spark, sf01).columns)), rows_of(cases.parquet_archive(spark, sf01)))


def test_hourly_folders_stream(spark, sf01, scratch):
    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "case_lines", inp, 3, "seq")
    drain(jobs.case_lines_hourly(spark, inp, out, ck))
    back = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(out)
    assert_same(rows_of(back.select("bucket", "value")), rows_of(cases.hourly_folders(spark, sf01)))


def test_running_totals_state(spark, sf01, scratch):
    inp = os.path.join(scratch, "in")
    split_table(sf01, "case_lines", inp, 5, "seq")
    got = memory_sink(jobs.case_running_totals(spark, inp), os.path.join(scratch, "ck"))
    expected = cases.running_totals(spark, sf01)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_topic_kv_index(spark, sf01, scratch):
    inp = os.path.join(scratch, "in")
    split_table(sf01, "case_lines", inp, 3, "seq")
    topic, kv, ix = (os.path.join(scratch, d) for d in ("topic", "kv", "ix"))
    drain(jobs.case_totals_to_topic(spark, inp, lambda: DirectoryTopic(topic), os.path.join(scratch, "q1"), os.path.join(scratch, "c1")))
    drain(jobs.case_totals_to_kv(spark, inp, lambda: DirectoryKeyValueStore(kv), os.path.join(scratch, "q2"), os.path.join(scratch, "c2")))
    drain(jobs.case_totals_to_index(spark, inp, lambda: DirectoryIndex(ix), os.path.join(scratch, "q3"), os.path.join(scratch, "c3")))
    messages = {(int(m["headers"]["seq"]), m["value"]) for m in DirectoryTopic(topic).messages()}
    assert_same(sorted(messages), rows_of(cases.totals_to_topic(spark, sf01)))
    assert_same(DirectoryKeyValueStore(kv).items(), rows_of(cases.totals_to_kv(spark, sf01)))
    docs = [(d["id"], d["dt"], d["province"], d["adds"], d["possible"]) for d in DirectoryIndex(ix).documents()]
    assert_same(docs, rows_of(cases.totals_to_index(spark, sf01)))


def test_pair_average_state(spark, sf01, scratch):
    inp = os.path.join(scratch, "in")
    split_table(sf01, "case_lines", inp, 7, "seq")
    got = memory_sink(jobs.case_pair_average(spark, inp), os.path.join(scratch, "ck"))
    expected = cases.pair_average(spark, sf01)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_word_counts_stream(spark, sf01, scratch):
    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "text_lines", inp, 3, "seq", only=[0, 1])
    drain(jobs.word_count_to_table(spark, inp, out, ck))
    split_table(sf01, "text_lines", inp, 3, "seq", only=[2])
    drain(jobs.word_count_to_table(spark, inp, out, ck))
    assert_same(rows_of(jobs.current_counts(spark, out)), rows_of(words.batch_word_count(spark, sf01)))


def test_more_stored_events_are_matched_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("ripple.streaming.sequences.EVENTS_PER_TASK", 9)
    inp, out, schema = os.path.join(scratch, "in"), os.path.join(scratch, "out"), "who long, at long, name string"
    rows = [(who, at, name) for who in range(60) for at, name in enumerate("abc")]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(inp)
    drain(match_stream(spark, spark.readStream.schema(schema).parquet(inp), ["who"], ["at"], "name", ("a", "b", "c"), ["at"], out, os.path.join(scratch, "ck"), trigger={"availableNow": True}))
    found = found_matches(spark, out, schema)
    assert sorted(r["who"] for r in found.collect()) == list(range(60))
    assert len(found.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sequence_match_state(spark, sf01, scratch):
    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    for arrived in ([0, 1], [2]):
        split_table(sf01, "pattern_events", inp, 3, "seq", only=arrived)
        drain(jobs.event_sequence_match(spark, inp, out, ck))
    assert_same(rows_of(jobs.sequence_matches(spark, out)), rows_of(patterns.sequence_match(spark, sf01)))


def test_sequence_match_in_any_order_of_arrival(spark, scratch):
    """Made-up events, each in a batch of its own, the end before the start."""
    schema = "seq long, channel string, id int, name string, price double, volume double, ms long"
    rows = [(9, "x", 9, "end"), (1, "x", 1, "start"), (5, "x", 5, "middle"), (6, "y", 6, "middle"), (2, "x", 2, "middle"), (3, "x", 3, "start"), (0, "x", 0, "end ")]
    for number, row in enumerate(rows):
        spark.createDataFrame([(*row, 1.0, None, row[0])], schema).write.parquet(f"{scratch}/in/pattern_events/run-{number}")
    drain(jobs.event_sequence_match(spark, scratch + "/in/{name}/run-*", f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r[1:4] for r in rows_of(jobs.sequence_matches(spark, f"{scratch}/out"))) == [(1, 2, 9), (1, 5, 9), (3, 5, 9)]


def test_changing_lookup_state(spark, sf01, scratch):
    inp = os.path.join(scratch, "in")
    split_table(sf01, "members", inp, 3, "seq")
    split_table(sf01, "code_changes", inp, 3, "seq")
    drain(jobs.member_code_lookup_changing(spark, inp, f"{scratch}/out", f"{scratch}/ck"))
    expected = members.code_lookup_changing(spark, sf01)
    assert_same(rows_of(labelled_people(spark, f"{scratch}/out").select(*expected.columns)), rows_of(expected))


def test_an_update_that_arrives_after_its_person(spark, scratch):
    """Made-up rows: the updates lag behind the people they apply to."""
    people = "id long, seq long, name string, age int, code int, address string"
    runs = [([(1, 5, "n", 1, 7, "a"), (2, 12, "n", 1, 7, "a")], []), ([], [(3, 7, "A")]), ([(3, 20, "n", 1, 7, "a"), (4, 21, "n", 1, None, "a")], [(10, 7, "B"), (11, 8, "C")]),
            ([(5, 30, "n", 1, 8, "a")], [(25, 7, None), (26, 1, "D")]), ([(6, 31, "n", 1, 7, "a")], [])]
    given = []
    for number, (persons, updates) in enumerate(runs):
        spark.createDataFrame(persons, people).coalesce(1).write.parquet(f"{scratch}/in/members/run-{number}")
        spark.createDataFrame(updates, "seq long, code int, label string").coalesce(1).write.parquet(f"{scratch}/in/code_changes/run-{number}")
        drain(jobs.member_code_lookup_changing(spark, scratch + "/in/{name}/run-*", f"{scratch}/out", f"{scratch}/ck"))
        given.append({r.id: r.label for r in spark.read.schema("id long, label string").parquet(f"{scratch}/out/labels").collect()})
    assert given == [{}, {}, {1: "A"}, {1: "A", 2: "B", 3: "B", 4: "o"}, {1: "A", 2: "B", 3: "B", 4: "o"}]
    assert {r.id: r.label for r in labelled_people(spark, f"{scratch}/out").collect()} == {1: "A", 2: "B", 3: "B", 4: "o", 5: "C", 6: "o"}


def test_dedup_stream(spark, sf01, scratch):
    from ripple.plans import stocks

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "stock_ticks", inp, 3, "tick_id")
    drain(jobs.stock_ticks_dedup(spark, inp, out, ck))
    assert_same(rows_of(spark.read.parquet(out)), rows_of(stocks.ticks_dedup(spark, sf01)))


@pytest.mark.parametrize("files", [1, 3])
def test_sql_filter_stream(spark, sf01, scratch, files):
    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "case_lines", inp, files, "seq")
    drain(jobs.case_sql_filter(spark, inp, out, ck))
    assert_same(rows_of(spark.read.parquet(out)), rows_of(cases.sql_filter(spark, sf01)))


def test_job_totals_stream(spark, sf01, scratch):
    inp, out, counters, ck = (os.path.join(scratch, d) for d in ("in", "out", "counters", "ck"))
    split_table(sf01, "case_lines", inp, 4, "seq", only=[0, 1])
    drain(jobs.case_job_totals(spark, inp, out, counters, ck))
    split_table(sf01, "case_lines", inp, 4, "seq", only=[2, 3])
    drain(jobs.case_job_totals(spark, inp, out, counters, ck))
    assert_same(rows_of(jobs.job_totals_from(spark, counters)), rows_of(cases.job_totals(spark, sf01)))
    assert spark.read.parquet(out).count() == cases.parsed_ok(spark, sf01, with_time=False).count()


def test_changelog_stream(spark, sf01, scratch):
    inp = os.path.join(scratch, "in")
    split_table(sf01, "text_lines", inp, 4, "seq")
    got = memory_sink(jobs.word_changelog(spark, inp), os.path.join(scratch, "ck"))
    expected = words.changelog(spark, sf01)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_custom_source_stream_resumes(spark, sf01, scratch):
    from ripple.plans.stocks import TICKS_DDL
    from ripple.sources.custom import ParquetGroupSource

    from ripple.session import ship_package

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    ship_package(spark)
    spark.dataSource.register(ParquetGroupSource)

    def run():
        stream = (spark.readStream.format(ParquetGroupSource.name()).option("path", inp)
                  .option("schema", TICKS_DDL).load())
        drain(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
              .trigger(availableNow=True).start())

    # the file that arrives last comes first by name
    for piece in ([1], [2], [], [0]):
        split_table(sf01, "stock_ticks", inp, 3, "tick_id", only=piece)
        run()
    raw = spark.read.parquet(table_path(sf01, "stock_ticks"))
    assert_same(rows_of(spark.read.parquet(out)), rows_of(raw))


def test_resumable_count_after_failure(spark, sf01, scratch):
    """A run that dies mid-stream, then a restart on the same checkpoint, counts each line once."""
    from ripple.jobs.__main__ import run_with_restarts

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "text_lines", inp, 3, "seq")
    attempts = []

    def start():
        attempts.append(1)
        q = jobs.word_count_to_table(spark, inp, out, ck)
        if len(attempts) == 1:
            q.stop()  # the first run is cut short, as by a failure
            return [_Failing(RuntimeError("executor lost"))]
        return [q]

    run_with_restarts(start, attempts=3, delay_s=0)
    assert len(attempts) == 2
    assert_same(rows_of(jobs.current_counts(spark, out)), rows_of(words.batch_word_count(spark, sf01)))


class _Failing:
    """A stand-in query handle that reports a failure when awaited."""

    def __init__(self, error):
        self.error = error
        self.isActive = False

    def awaitTermination(self):
        raise self.error

    def stop(self):
        pass


def test_line_stream_from_text_files(spark, sf01, scratch):
    from ripple.sources.text import stream_lines

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    lines = [r["line"] for r in pq.read_table(table_path(sf01, "text_lines")).sort_by("seq").to_pylist()]
    os.makedirs(inp)
    for i in range(3):
        with open(os.path.join(inp, f"lines-{i}.txt"), "w", encoding="utf-8", newline="\n") as fh:
            fh.writelines(line + "\n" for line in lines[i::3])
    drain(stream_lines(spark, inp, max_files_per_trigger=1).writeStream.format("parquet").option("path", out)
          .option("checkpointLocation", ck).trigger(availableNow=True).start())
    assert_same(rows_of(spark.read.parquet(out)), [(line,) for line in lines])


def test_early_fire_stream(spark, sf001, scratch):
    import datetime as dt

    import pyarrow as pa

    inp = os.path.join(scratch, "in")
    split_table(sf001, "text_lines", inp, 3, "seq")
    # a made-up last line, arriving a day later, moves the arrival watermark past every real window
    late = pa.table({"seq": pa.array([2**62], pa.int64()),
                     "arrived_at": pa.array([dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)], pa.timestamp("us", tz="UTC")),
                     "line": pa.array(["sentinel"])})
    path = os.path.join(inp, "text_lines-999.parquet")
    pq.write_table(late, path)
    os.utime(path, (1_800_000_000, 1_800_000_000))
    got = memory_sink(jobs.word_early_fire(spark, inp), os.path.join(scratch, "ck"))
    expected = words.early_fire(spark, sf001)
    got = got.where("word <> 'sentinel'")
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_lateness_stream_equals_batch(spark, sf01, scratch):
    from ripple.plans import stocks

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "stock_ticks", inp, 4, "tick_id")
    drain(jobs.stock_lateness(spark, inp, out, ck))
    counts, dropped = jobs.lateness_results(spark, out)
    assert_same(rows_of(counts), rows_of(stocks.allowed_lateness(spark, sf01)))
    assert_same(rows_of(dropped), rows_of(stocks.late_side_output(spark, sf01)))


def test_native_sessions_stream(spark, sf001, scratch):
    from ripple.streaming.readers import stream_table

    inp = os.path.join(scratch, "in")
    split_table(sf001, "behavior_topic", inp, 3, ["topic_partition", "topic_offset"])
    frames = stream_table(spark, inp, "behavior_topic")
    got = memory_sink(jobs.user_sessions(spark, frames), os.path.join(scratch, "ck"))
    assert got.columns == ["user_id", "session_start", "session_end", "events"]
    assert got.count() > 0
    assert got.where("session_end - session_start < 5000 OR events < 1").count() == 0


def test_funnel_stream_with_late_events(spark, sf001, scratch):
    from ripple.plans import behavior
    from ripple.streaming.readers import stream_table

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    # cut by offset, not by event time: events arrive out of time order across batches
    split_table(sf001, "behavior_topic", inp, 3, ["topic_offset"])
    drain(jobs.behavior_funnel(spark, stream_table(spark, inp, "behavior_topic"), out, ck))
    assert_same(rows_of(jobs.funnel_matches(spark, out)), rows_of(behavior.funnel_match(spark, sf001)))


def test_exact_window_max_stream(spark, sf01, scratch):
    import pyarrow as pa

    from ripple.plans import stocks

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "stock_ticks", inp, 4, "tick_id")
    # a made-up final tick far in the future closes every real window
    last = pa.table({"tick_id": pa.array([2**62], pa.int64()), "symbol": ["ZZZZ"],
                     "ms": pa.array([4_000_000_000_000], pa.int64()), "price": [1.0]})
    path = os.path.join(inp, "stock_ticks-999.parquet")
    pq.write_table(last, path)
    os.utime(path, (1_800_000_000, 1_800_000_000))
    drain(jobs.stock_window_max_exact(spark, inp, out, ck))
    got = jobs.closed_windows(spark, out).where("symbol <> 'ZZZZ'")
    assert_same(rows_of(got), rows_of(stocks.window_max(spark, sf01)))


def test_exact_province_window_sums_stream(spark, sf01, scratch):
    import datetime as dt

    import pyarrow as pa

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf01, "case_lines", inp, 4, "seq")
    # a made-up final line far in the future closes every real window
    last = pa.table({"seq": pa.array([2**62], pa.int64()),
                     "arrived_at": pa.array([dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)], pa.timestamp("us", tz="UTC")),
                     "line": ["2030-1-1 zzzz 0 0 4000000000000"]})
    path = os.path.join(inp, "case_lines-999.parquet")
    pq.write_table(last, path)
    os.utime(path, (1_800_000_000, 1_800_000_000))
    drain(jobs.case_window_sums_exact(spark, inp, out, ck))
    got = spark.read.parquet(os.path.join(out, "closed")).where("province <> 'zzzz'")
    expected = cases.sql_tumble(spark, sf01)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_ingest_stream_events_and_quarantine(spark, sf001, scratch):
    from ripple.plans import behavior
    from ripple.streaming.readers import stream_table

    inp, events, bad, ck = (os.path.join(scratch, d) for d in ("in", "events", "bad", "ck"))
    split_table(sf001, "behavior_topic", inp, 3, ["topic_partition", "topic_offset"])
    drain(jobs.behavior_ingest(spark, stream_table(spark, inp, "behavior_topic"), events, bad, ck))
    expected = behavior.ingest(spark, sf001)
    assert_same(rows_of(spark.read.parquet(events).select(*expected.columns)), rows_of(expected))
    assert_same(rows_of(spark.read.parquet(bad)), rows_of(behavior.quarantine(spark, sf001)))


def test_native_window_max_stream(spark, sf001, scratch):
    from ripple.plans import stocks

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    split_table(sf001, "stock_ticks", inp, 3, "tick_id")
    drain(jobs.stock_window_max(spark, inp, out, ck))
    got = spark.read.parquet(out)
    assert got.columns == ["symbol", "window_start", "window_end", "max_price", "first_ms"]
    # every window Spark closed is a window of the batch result (its watermark only drops rows, never adds them)
    keys = {(r["symbol"], r["window_start"]) for r in stocks.window_span(spark, sf001).collect()} | {
        (r["symbol"], r["window_start"]) for r in stocks.ticks_dedup(spark, sf001).selectExpr(
            "symbol", "ms - pmod(ms, 5000) AS window_start").collect()}
    assert got.count() > 0
    assert all((r["symbol"], r["window_start"]) in keys for r in got.collect())
