"""Command-line entry points for the standalone jobs.

    python -m ripple.jobs <job> --data <table folder> --out <output folder> [options]

Batch jobs read the table folder, run one query and write Parquet (or the job's own
format). Streaming jobs read the folder as a stream, keep state and offsets under
``--checkpoint`` and resume from it when restarted; ``--continuous`` keeps them running
with a 10 s trigger instead of draining the backlog and stopping.
"""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Callable

from pyspark.sql import SparkSession

from ripple.session import build_session

CHECKPOINT_INTERVAL = {"processingTime": "10 seconds"}
RESTART_ATTEMPTS = 3
RESTART_DELAY_S = 10


def run_with_restarts(start: Callable[[], list], attempts: int = RESTART_ATTEMPTS, delay_s: int = RESTART_DELAY_S) -> None:
    """Start streaming queries and wait; after a failure restart from the checkpoint, a bounded number of times."""
    for attempt in range(1, attempts + 2):
        queries = start()
        try:
            while any(q.isActive for q in queries):
                for q in queries:
                    q.awaitTermination(1)  # raises if the query failed, whichever it is
            for q in queries:
                q.awaitTermination()
            return
        except Exception:
            for q in queries:
                if q.isActive:
                    q.stop()
            if attempt > attempts:
                raise
            time.sleep(delay_s)


def _batch(args: argparse.Namespace, spark: SparkSession) -> None:
    from ripple.plans import cases, members, temps, words

    jobs = {
        "batch_word_count": words.batch_word_count,
        "member_code_lookup": members.code_lookup,
        "temp_connect_map": temps.connect_map,
        "case_sql_tumble": cases.sql_tumble,
    }
    if args.job == "member_code_lookup_file":
        members.code_lookup_file(spark, args.data, args.dictionary).write.mode("overwrite").parquet(args.out)
    elif args.job == "temp_split_route":
        routed = temps.split_route(spark, args.data)
        for name, part in temps.route_outputs(routed).items():
            part.write.mode("overwrite").parquet(f"{args.out}/{name}")
    else:
        jobs[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)


def _append_parquet(df, out: str, checkpoint: str, trigger: dict | None):
    """Append a stream's rows to a Parquet folder; rows and offsets commit together."""
    return (
        df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**(trigger or {"availableNow": True})).start()
    )


def _stream(args: argparse.Namespace, spark: SparkSession) -> None:
    from ripple.sinks.keyed import DirectoryIndex, DirectoryKeyValueStore, DirectoryTopic
    from ripple.sinks.jdbc import upsert
    from ripple.sinks.report import ReportTable
    from ripple.sources.jdbc import JdbcOptions
    from ripple.sources.topic import open_topic
    from ripple.streaming import boards, jobs
    from ripple.streaming.readers import stream_table

    trigger = CHECKPOINT_INTERVAL if args.continuous else None
    ck = args.checkpoint
    store = JdbcOptions(args.jdbc_url, args.table, args.jdbc_driver, args.jdbc_user, args.jdbc_password) if args.jdbc_url else None
    out = args.out

    def start() -> list:
        j = args.job
        if j == "case_totals_upsert":
            return jobs.case_totals_upsert(spark, args.data, store, f"{out}/quarantine", ck, trigger)
        if j == "case_parquet_archive":
            return [jobs.case_parquet_archive(spark, args.data, out, ck, trigger)]
        if j == "case_lines_hourly_folders":
            return [jobs.case_lines_hourly(spark, args.data, out, ck, trigger)]
        if j == "case_sql_filter":
            return [jobs.case_sql_filter(spark, args.data, out, ck, trigger)]
        if j == "case_totals_to_topic":
            topic = f"{out}/topic"
            return jobs.case_totals_to_topic(spark, args.data, lambda: DirectoryTopic(topic), f"{out}/quarantine", ck, trigger)
        if j == "case_totals_to_kv":
            kv = f"{out}/store"
            return jobs.case_totals_to_kv(spark, args.data, lambda: DirectoryKeyValueStore(kv), f"{out}/quarantine", ck, trigger)
        if j == "case_totals_to_index":
            ix = f"{out}/index"
            return jobs.case_totals_to_index(spark, args.data, lambda: DirectoryIndex(ix), f"{out}/quarantine", ck, trigger)
        if j in ("stream_word_count", "word_count_resumable"):
            return [jobs.word_count_to_table(spark, args.data, out, ck, args.min_len, trigger)]
        if j == "behavior_topic_ingest":
            frames = stream_table(spark, args.data, "behavior_topic")
            return jobs.behavior_ingest(spark, frames, f"{out}/events", f"{out}/quarantine", ck, trigger)
        if j == "behavior_hourly_report":
            report = ReportTable(spark, f"{out}/report", ["dt"]).replace
            if store:  # a table with the columns DT, PV and UV, whose primary key is DT
                report = lambda hours, batch_id: upsert(hours, store, ["dt"], "DT VARCHAR(16)")
            return boards.hourly_report(stream_table(spark, args.data, "behavior_topic"), report, f"{out}/quarantine", ck, trigger)
        if j == "behavior_hot_items":
            return [boards.hot_items(spark, stream_table(spark, args.data, "behavior_topic"), out, ck, trigger=trigger)]
        if j == "stock_price_board":
            return [boards.price_board(spark, stream_table(spark, args.data, "stock_ticks"), out, ck, trigger)]
        if j == "topic_text_read":
            return [jobs.topic_text(open_topic(spark, args.servers, args.group, args.topic), out, ck, trigger)]
        if j == "event_sequence_match":
            return [jobs.event_sequence_match(spark, args.data, out, ck, trigger=trigger)]
        if j == "behavior_funnel_match":
            return [jobs.behavior_funnel(spark, stream_table(spark, args.data, "behavior_topic"), out, ck, trigger)]
        if j == "member_code_lookup_changing":
            return [jobs.member_code_lookup_changing(spark, args.data, out, ck, trigger)]
        if j == "stock_ticks_dedup":
            return [jobs.stock_ticks_dedup(spark, args.data, out, ck, trigger)]
        if j == "stock_window_max":
            return [jobs.stock_window_max_exact(spark, args.data, out, ck, trigger=trigger)]
        if j == "case_window_sums":
            return [jobs.case_window_sums_exact(spark, args.data, out, ck, trigger=trigger)]
        if j == "stock_lateness":
            return [jobs.stock_lateness(spark, args.data, out, ck, trigger=trigger)]
        keyed = {
            "word_early_fire": lambda: jobs.word_early_fire(spark, args.data),
            "case_pair_average": lambda: jobs.case_pair_average(spark, args.data),
        }
        if j in keyed:
            return [_append_parquet(keyed[j](), out, ck, trigger)]
        raise SystemExit(f"unknown streaming job {j}")

    run_with_restarts(start)


BATCH_JOBS = {"batch_word_count", "member_code_lookup", "member_code_lookup_file", "temp_connect_map",
              "temp_split_route", "case_sql_tumble"}
STREAM_JOBS = {"case_totals_upsert", "case_parquet_archive", "case_lines_hourly_folders", "case_sql_filter",
               "case_totals_to_topic", "case_totals_to_kv", "case_totals_to_index", "stream_word_count",
               "word_count_resumable", "behavior_topic_ingest", "behavior_hourly_report", "stock_ticks_dedup",
               "stock_window_max", "stock_lateness", "event_sequence_match", "member_code_lookup_changing",
               "word_early_fire", "case_pair_average", "behavior_funnel_match", "case_window_sums", "behavior_hot_items",
               "stock_price_board", "topic_text_read"}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, build the session and run one job."""
    p = argparse.ArgumentParser(prog="python -m ripple.jobs")
    p.add_argument("job", choices=sorted(BATCH_JOBS | STREAM_JOBS))
    p.add_argument("--data", help="folder holding the input tables; every job but topic_text_read needs it")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--checkpoint", help="checkpoint folder of a streaming job (shared storage on a cluster)")
    p.add_argument("--continuous", action="store_true", help="keep a streaming job running (10 s trigger)")
    p.add_argument("--dictionary", help="dictionary file of member_code_lookup_file")
    p.add_argument("--min-len", type=int, default=0, help="shortest word counted by stream_word_count")
    p.add_argument("--servers", help="message brokers of topic_text_read, host:port separated by commas")
    p.add_argument("--group", help="consumer group of topic_text_read")
    p.add_argument("--topic", help="topic of topic_text_read")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-driver")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--table", default="CASE_TOTALS")
    p.add_argument("--master", help="Spark master; taken from spark-submit when omitted")
    args = p.parse_args(argv)
    needed = ["servers", "group", "topic"] if args.job == "topic_text_read" else ["data"]
    if missing := [f"--{name}" for name in needed if getattr(args, name) is None]:
        p.error(f"{args.job} needs {', '.join(missing)}")
    spark = build_session(f"ripple-{args.job}", args.master)
    if args.job in BATCH_JOBS:
        _batch(args, spark)
    else:
        if not args.checkpoint:
            raise SystemExit("streaming jobs need --checkpoint")
        _stream(args, spark)


if __name__ == "__main__":
    main(sys.argv[1:])
