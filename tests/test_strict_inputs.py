"""Inputs that look usable but are not, with answers written by hand."""

import time

import pytest
from ripple.plans import cases, members
from ripple.sources.topic import decode_behavior

EVENT = '{"user_id":"u","item_id":"1","ts":"2026-11-03T08:15:02.117Z"}'


@pytest.mark.parametrize("payload, usable", [
    (EVENT, True), ("\t" + EVENT, True), ('{"user_id":7,"ts":"2026-11-03T08:15:02Z"}', True),
    (EVENT + "]", False), (EVENT + "] x", False), (EVENT + "]]", False), ("{}," + EVENT, False), (EVENT + ",", False), (EVENT[:-1], False),
    ('{"user_id":"u","ts":"2026-11-03T08:15:02Z\\n"}', False), ('{"user_id":"u","x":{"a":[1,"]}"]},"ts":"2026-11-03T08:15:02Z"}', True),
    (EVENT + " trailing", False), (EVENT + "," + EVENT, False), ("[" + EVENT + "]", False), ("5", False), ("", False),
    ('{"user_id":"u","ts":"2026"}', False), ('{"user_id":"u","ts":"2026-11-02"}', False), ('{"user_id":"u","ts":"12:30"}', False),
])
def test_only_one_whole_object_with_an_instant_is_an_event(spark, payload, usable):
    frame = spark.createDataFrame([(0, 1, None, payload)], "topic_partition int, topic_offset long, broker_ts timestamp, payload string")
    assert [r.decoded for r in decode_behavior(frame).collect()] == [usable]


def test_event_times_have_milliseconds(spark):
    payload = '{"user_id":"u","ts":"2026-11-03T08:15:02.117999Z"}'
    frame = spark.createDataFrame([(0, 1, None, payload)], "topic_partition int, topic_offset long, broker_ts timestamp, payload string")
    assert [r.us for r in decode_behavior(frame).selectExpr("unix_micros(ts) us").collect()] == [1793693702117000]


def test_a_carriage_return_survives_both_file_sinks(spark, tmp_path):
    lines = [(1, None, "2026-11-2 a\rb 3 4 1793577600000")]
    spark.createDataFrame(lines, "seq long, arrived_at timestamp, line string").write.parquet(f"{tmp_path}/case_lines.parquet")
    expected = [r.province for r in cases.group_sum(spark, str(tmp_path)).collect()]
    assert [r.line for r in cases.totals_text_sink(spark, str(tmp_path)).collect()] == [f"({p},3)" for p in expected]
    assert [r.province for r in cases.totals_csv_sink(spark, str(tmp_path)).collect()] == expected


def test_a_large_dictionary_labels_rows(spark, tmp_path):
    spark.range(100_001).selectExpr("int(id) line_no", "int(id) code", "concat('l', id) label").write.parquet(f"{tmp_path}/code_labels.parquet")
    spark.sql("select 1L id, 1L seq, 'n' name, 1 age, 100000 code, 'a' address").write.parquet(f"{tmp_path}/members.parquet")
    assert [r.label for r in members.label_with_udf(spark, str(tmp_path)).collect()] == ["l100000"]
