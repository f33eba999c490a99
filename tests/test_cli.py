"""The command-line entry points run batch and streaming jobs end to end."""

from __future__ import annotations

import os

from ripple.jobs.__main__ import main
from ripple.plans import cases, temps, words
from tests.compare import assert_same, rows_of


def test_batch_job_from_the_command_line(spark, sf001, scratch):
    out = os.path.join(scratch, "counts")
    main(["batch_word_count", "--data", sf001, "--out", out])
    assert_same(rows_of(spark.read.parquet(out)), rows_of(words.batch_word_count(spark, sf001)))


def test_routes_written_to_their_own_outputs(spark, sf001, scratch):
    out = os.path.join(scratch, "routes")
    main(["temp_split_route", "--data", sf001, "--out", out])
    normal = spark.read.parquet(os.path.join(out, "normal"))
    abnormal = spark.read.parquet(os.path.join(out, "abnormal"))
    assert normal.where("route <> 'normal'").count() == 0 and abnormal.where("route <> 'abnormal'").count() == 0
    assert_same(rows_of(normal.unionByName(abnormal)), rows_of(temps.split_route(spark, sf001)))


def test_streaming_job_from_the_command_line(spark, sf001, scratch):
    import shutil

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    os.makedirs(inp)
    shutil.copy(os.path.join(sf001, "case_lines.parquet"), os.path.join(inp, "case_lines-000.parquet"))
    main(["case_parquet_archive", "--data", inp, "--out", out, "--checkpoint", ck])
    schema = "seq bigint, province string, adds int, possible int, ms bigint, arrived_at timestamp, dt string"
    back = spark.read.schema(schema).parquet(out).select("seq", "dt", "province", "adds", "possible", "ms", "arrived_at")
    assert_same(rows_of(back), rows_of(cases.parquet_archive(spark, sf001)))


def test_keyed_state_job_from_the_command_line(spark, sf001, scratch):
    import shutil

    from ripple.plans import patterns
    from ripple.streaming.jobs import sequence_matches

    inp, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    os.makedirs(inp)
    shutil.copy(os.path.join(sf001, "pattern_events.parquet"), os.path.join(inp, "pattern_events-000.parquet"))
    main(["event_sequence_match", "--data", inp, "--out", out, "--checkpoint", ck])
    assert_same(rows_of(sequence_matches(spark, out)), rows_of(patterns.sequence_match(spark, sf001)))
