"""Streaming jobs: the continuous forms of the case, word, behaviour, tick and member jobs.

Every job reads its table folder as a stream, keeps its state in the checkpoint
folder it is given and writes through a sink that is either exactly-once (Spark's
file sink) or idempotent on replay (keyed upserts of absolute values). Restarting a
job on the same checkpoint resumes after the last committed micro-batch.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}``
drains the backlog and stops (finite input); ``{"processingTime": "10 seconds"}``
runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple.session import read_if_written
from ripple.operators.records import OK
from ripple.plans.behavior import funnel_columns
from ripple.plans.case_parsing import parse_case_lines
from ripple.plans.patterns import STAGES, named_matches
from ripple.sinks.files import stream_hourly_text, stream_parquet
from ripple.sinks.jdbc import execute, upsert
from ripple.sources.jdbc import JdbcOptions
from ripple.sources.topic import behavior_events, decode_behavior, message_texts
from ripple.streaming import state
from ripple.streaming.lookups import label_people
from ripple.streaming.readers import stream_table
from ripple.streaming.sequences import found_matches, match_stream

AVAILABLE_NOW = {"availableNow": True}


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None):
    return df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**(trigger or AVAILABLE_NOW))


def _parsed_stream(spark: SparkSession, folder: str, with_time: bool, files_per_batch: int | None) -> DataFrame:
    return parse_case_lines(stream_table(spark, folder, "case_lines", files_per_batch), with_time=with_time)


def quarantine_stream(parsed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected lines to a Parquet quarantine folder, exactly once."""
    rejected = parsed.where(F.col("status") != OK).select("seq", "arrived_at", "line")
    return stream_parquet(rejected, path, checkpoint, trigger=trigger)


# ---------------------------------------------------------------- case lines


def case_totals_upsert(spark: SparkSession, folder: str, store: JdbcOptions, quarantine: str, checkpoint: str,
                       trigger: dict | None = None, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Totals per (dt, province), upserted into ``store.table`` after every micro-batch.

    The totals live in Spark's aggregation state; update mode hands each batch the
    changed keys with their absolute totals, which replace the stored rows. A batch
    applied twice (after a crash between write and commit) leaves the table unchanged.
    """
    if not _table_exists(spark, store):
        execute(spark, store, [
            f"CREATE TABLE {store.table} (\"DT\" VARCHAR(64) NOT NULL, \"PROVINCE\" VARCHAR(256) NOT NULL, "
            f"\"ADDS\" BIGINT, \"POSSIBLE\" BIGINT, PRIMARY KEY (\"DT\", \"PROVINCE\"))"
        ])
    parsed = _parsed_stream(spark, folder, False, files_per_batch)
    totals = parsed.where(F.col("status") == OK).groupBy("dt", "province").agg(
        F.sum("adds").cast("bigint").alias("adds"), F.sum("possible").cast("bigint").alias("possible")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, store, ["dt", "province"], "DT VARCHAR(64), PROVINCE VARCHAR(256)")

    q_totals = _writer(totals, f"{checkpoint}/totals", "update", trigger).foreachBatch(apply).start()
    q_rejects = quarantine_stream(parsed, quarantine, f"{checkpoint}/quarantine", trigger)
    return [q_totals, q_rejects]


def _table_exists(spark: SparkSession, store: JdbcOptions) -> bool:
    try:
        execute(spark, store, [f"SELECT 1 FROM {store.table} WHERE 1 = 0"])
        return True
    except Exception:
        return False


def case_parquet_archive(spark: SparkSession, folder: str, archive: str, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Append parsed reports to a Parquet folder partitioned by ``dt``, exactly once across restarts."""
    parsed = _parsed_stream(spark, folder, True, files_per_batch).where(F.col("status") == OK)
    rows = parsed.select("seq", "dt", "province", "adds", "possible", "ms", "arrived_at")
    return stream_parquet(rows, archive, checkpoint, ["dt"], trigger)


def case_lines_hourly(spark: SparkSession, folder: str, out: str, checkpoint: str,
                      trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Raw lines into ``bucket=yyyyMMddHH`` folders by arrival hour, exactly once."""
    lines = stream_table(spark, folder, "case_lines", files_per_batch)
    return stream_hourly_text(lines, out, checkpoint, "arrived_at", "line", trigger)


def case_sql_filter(spark: SparkSession, folder: str, out: str, checkpoint: str,
                    trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """The user's SQL filter over the stream of parsed lines; matching rows are appended once."""
    from ripple.plans.cases import sql_filter_of

    parsed = _parsed_stream(spark, folder, False, files_per_batch).where(F.col("status") == OK)
    return stream_parquet(sql_filter_of(spark, parsed), out, checkpoint, trigger=trigger)


def case_running_totals(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming per-line running totals per (dt, province), kept in keyed state."""
    parsed = _parsed_stream(spark, folder, False, files_per_batch).where(F.col("status") == OK)
    return state.running_totals(
        parsed.select("seq", "dt", "province", "adds", "possible"), ["dt", "province"], "seq",
        ["adds", "possible"], ["adds_total", "possible_total"], [],
    )


def case_totals_to_topic(spark: SparkSession, folder: str, producer_factory, quarantine: str, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Publish ``dt_province_adds_possible`` for every parsed line, as UTF-8 bytes without a key.

    Delivery is at-least-once: a batch replayed after a restart is sent again. Each
    message carries the ``seq`` of the line that caused it in a ``seq`` header, by
    which consumers deduplicate.
    """
    from ripple.sinks.keyed import publish

    r = case_running_totals(spark, folder, files_per_batch)
    value = F.concat_ws("_", "dt", "province", F.col("adds_total").cast("string"), F.col("possible_total").cast("string"))

    def send(batch: DataFrame, batch_id: int) -> None:
        publish(batch, value, producer_factory, headers={"seq": F.col("seq")})

    q = _writer(r, f"{checkpoint}/messages", "append", trigger).foreachBatch(send).start()
    parsed = _parsed_stream(spark, folder, False, files_per_batch)
    return [q, quarantine_stream(parsed, quarantine, f"{checkpoint}/quarantine", trigger)]


def _latest_totals(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    parsed = _parsed_stream(spark, folder, False, files_per_batch).where(F.col("status") == OK)
    return parsed.groupBy("dt", "province").agg(
        F.sum("adds").cast("bigint").alias("adds"), F.sum("possible").cast("bigint").alias("possible")
    )


def case_totals_to_kv(spark: SparkSession, folder: str, client_factory, quarantine: str, checkpoint: str,
                      trigger: dict | None = None, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Keep ``dt_province -> adds_possible`` current in a key-value store (idempotent ``SET``)."""
    from ripple.sinks.keyed import write_key_values

    totals = _latest_totals(spark, folder, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_key_values(
            batch, F.concat_ws("_", "dt", "province"),
            F.concat_ws("_", F.col("adds").cast("string"), F.col("possible").cast("string")), client_factory,
        )

    q = _writer(totals, f"{checkpoint}/kv", "update", trigger).foreachBatch(apply).start()
    parsed = _parsed_stream(spark, folder, False, files_per_batch)
    return [q, quarantine_stream(parsed, quarantine, f"{checkpoint}/quarantine", trigger)]


def case_totals_to_index(spark: SparkSession, folder: str, client_factory, quarantine: str, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Index one document per (dt, province) with the latest totals as text; an id is replaced."""
    from ripple.sinks.keyed import write_documents

    totals = _latest_totals(spark, folder, files_per_batch).select(
        "dt", "province", F.col("adds").cast("string").alias("adds"), F.col("possible").cast("string").alias("possible")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_documents(batch, F.concat_ws("_", "dt", "province"), ["dt", "province", "adds", "possible"], client_factory)

    q = _writer(totals, f"{checkpoint}/index", "update", trigger).foreachBatch(apply).start()
    parsed = _parsed_stream(spark, folder, False, files_per_batch)
    return [q, quarantine_stream(parsed, quarantine, f"{checkpoint}/quarantine", trigger)]


def case_pair_average(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming pair averages per province; an unpaired line waits in state across batches."""
    parsed = _parsed_stream(spark, folder, False, files_per_batch).where(F.col("status") == OK)
    return state.pair_average(parsed.select("province", "seq", "adds"), "province", "seq", "adds")


def case_job_totals(spark: SparkSession, folder: str, out: str, counters: str, checkpoint: str,
                    trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Pass parsed lines to ``out`` while keeping job-wide counters of lines, adds and possible.

    Each micro-batch writes its rows, counting them on the way (an observation, not a
    second pass), then its counters into a ``batch_id=<n>`` partition that a replay
    of the batch overwrites; the job-wide
    totals are the sum over batch partitions (:func:`job_totals_from`), so every
    batch counts once even after a restart.
    """
    parsed = _parsed_stream(spark, folder, False, files_per_batch).where(F.col("status") == OK)
    rows = parsed.select("seq", "dt", "province", "adds", "possible")

    def apply(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation

        obs = Observation(f"case_job_totals_{batch_id}")
        observed = batch.observe(
            obs, F.count(F.lit(1)).alias("lines"), F.sum("adds").cast("bigint").alias("adds_total"),
            F.sum("possible").cast("bigint").alias("possible_total"),
        )
        observed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)
        m = obs.get
        spark.createDataFrame(
            [(int(m.get("lines") or 0), m.get("adds_total"), m.get("possible_total"), batch_id)],
            "lines bigint, adds_total bigint, possible_total bigint, batch_id bigint",
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counters)

    return _writer(rows, checkpoint, "append", trigger).foreachBatch(apply).start()


def job_totals_from(spark: SparkSession, counters: str) -> DataFrame:
    """Job-wide counters: the per-batch counters summed over all committed batches."""
    per_batch = spark.read.parquet(counters)
    return per_batch.agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("adds_total").cast("bigint").alias("adds_total"),
        F.sum("possible_total").cast("bigint").alias("possible_total"),
    )


# ---------------------------------------------------------------- words


def word_counts(spark: SparkSession, folder: str, min_len: int = 0, files_per_batch: int | None = 1) -> DataFrame:
    """Live word counts (a streaming aggregate; update mode emits changed counts per batch)."""
    from ripple.plans.words import tokens_of, word_counts as counts

    return counts(tokens_of(stream_table(spark, folder, "text_lines", files_per_batch)), min_len)


def word_count_to_table(spark: SparkSession, folder: str, out: str, checkpoint: str, min_len: int = 0,
                        trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Append each batch's updated counts, tagged with the batch id, to a Parquet folder.

    The latest row per word (largest ``batch_id``) is the current count; a replayed
    batch rewrites the same rows under the same id, which readers collapse.
    """
    counts = word_counts(spark, folder, min_len, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    return _writer(counts, checkpoint, "update", trigger).foreachBatch(apply).start()


def word_changelog(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming retract/add changelog of word counts, one count per word in state."""
    from ripple.plans.words import tokens_of

    lines = stream_table(spark, folder, "text_lines", files_per_batch).where(F.col("line") != "")
    return state.changelog_counts(tokens_of(lines), "word", ["seq", "pos"])


def word_early_fire(spark: SparkSession, folder: str, size_ms: int = 5000, every: int = 5,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Streaming early and final firings per word and arrival window (keyed state with a timeout)."""
    from ripple.plans.words import tokens_of

    tokens = tokens_of(stream_table(spark, folder, "text_lines", files_per_batch), ["arrived_at"])
    return state.early_firing_counts(tokens, "word", "arrived_at", size_ms, every)


def behavior_funnel(spark: SparkSession, topic_frames: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """View, later add-to-cart and later purchase of an item by a user, exact for late events; see :func:`funnel_matches`.

    Order is event time, then partition and offset.
    """
    e = behavior_events(topic_frames).where(F.col("item_id").isNotNull() & F.col("behavior").isin("pv", "cart", "buy"))
    e = e.select("user_id", "item_id", "behavior", F.unix_millis("ts").alias("ms"), "topic_partition", "topic_offset")
    return match_stream(spark, e, ["user_id", "item_id"], ["ms", "topic_partition", "topic_offset"], "behavior", ("pv", "cart", "buy"),
                        ["topic_partition", "topic_offset"], out, checkpoint, trigger=trigger)


def funnel_matches(spark: SparkSession, out: str) -> DataFrame:
    """The matches that :func:`behavior_funnel` has found."""
    places = ", ".join(f"{p}_topic_partition int, {p}_topic_offset long" for p in "abc")
    return funnel_columns(found_matches(spark, out, f"user_id string, item_id string, {places}"))


def user_sessions(spark: SparkSession, topic_frames: DataFrame, gap: str = "5 seconds", delay: str = "1 hour") -> DataFrame:
    """Events per user session on a stream, with Spark's native session windows.

    Sessions close once the watermark (largest event time minus ``delay``) passes
    their end; events later than that are dropped by the engine, so this form trades
    exactness for bounded state. The batch form counts every event.
    """
    events = behavior_events(topic_frames).withWatermark("ts", delay)
    s = events.groupBy("user_id", F.session_window("ts", gap).alias("sw")).agg(F.count(F.lit(1)).alias("events"))
    return s.select(
        "user_id", F.unix_millis("sw.start").alias("session_start"), F.unix_millis("sw.end").alias("session_end"), "events"
    )


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Collapse the appended updates to the current count per word."""
    updates = spark.read.parquet(out)
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


# ---------------------------------------------------------------- behaviour topic


def behavior_ingest(spark: SparkSession, topic_frames: DataFrame, events_out: str, quarantine: str, checkpoint: str,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Decode a topic stream into a typed events table and a quarantine, both exactly once."""
    decoded = decode_behavior(topic_frames)
    events = decoded.where("decoded").select(
        "topic_partition", "topic_offset", "broker_ts", "user_id", "item_id", "category_id", "behavior", "ts"
    )
    bad = decoded.where(~F.col("decoded")).select("topic_partition", "topic_offset", "broker_ts", "payload")
    return [
        stream_parquet(events, events_out, f"{checkpoint}/events", trigger=trigger),
        stream_parquet(bad, quarantine, f"{checkpoint}/quarantine", trigger=trigger),
    ]


def topic_text(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the text of every message of an open topic to a Parquet folder, each message once over all runs."""
    return stream_parquet(message_texts(messages), out, checkpoint, trigger=trigger)


# ---------------------------------------------------------------- ticks, patterns, members


def stock_ticks_dedup(spark: SparkSession, folder: str, out: str, checkpoint: str,
                      trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Drop replayed ticks; seen tick ids are kept in state across batches and restarts."""
    ticks = stream_table(spark, folder, "stock_ticks", files_per_batch).dropDuplicates(["tick_id"])
    return stream_parquet(ticks, out, checkpoint, trigger=trigger)


def stock_window_max(spark: SparkSession, folder: str, out: str, checkpoint: str, delay: str = "5 seconds",
                     trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Highest price per symbol in 5 s event-time windows, each window emitted once when it closes."""
    ticks = stream_table(spark, folder, "stock_ticks", files_per_batch).withColumn("ts", F.timestamp_millis("ms"))
    deduped = ticks.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["tick_id"])
    windows = deduped.groupBy("symbol", F.window("ts", "5 seconds")).agg(
        F.max("price").alias("max_price"), F.min_by("ms", "tick_id").alias("first_ms")
    )
    rows = windows.select(
        "symbol", F.unix_millis("window.start").alias("window_start"), F.unix_millis("window.end").alias("window_end"),
        "max_price", "first_ms",
    )
    return stream_parquet(rows, out, checkpoint, trigger=trigger)


def stock_lateness(spark: SparkSession, folder: str, out: str, checkpoint: str, size_ms: int = 3000,
                   delay_ms: int = 10000, lateness_ms: int = 2000, trigger: dict | None = None,
                   files_per_batch: int | None = 1) -> StreamingQuery:
    """Allowed lateness and the late side output on a stream, with the exact per-tick watermark.

    Replayed ticks are dropped with streaming deduplication. Each micro-batch then
    continues the watermark from the largest tick time of the batches before it
    (stored under ``out/carry`` by batch id), classifies its ticks, and writes three
    outputs partitioned by batch id, so a replayed batch overwrites its own files:
    ``out/counts`` (accepted ticks per window: every late one is a corrected firing),
    ``out/dropped`` (the side output) and the carried maximum. :func:`lateness_results`
    folds them into the final window counts.
    """
    from ripple.operators.running import Agg, running
    from ripple.operators.watermark import DROPPED, LATE_ACCEPTED, lateness_status
    from ripple.operators.windows import assign_tumbling

    ticks = stream_table(spark, folder, "stock_ticks", files_per_batch).dropDuplicates(["tick_id"])

    def write(df: DataFrame, name: str, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch feeds several outputs: keep it instead of re-running the deduplication
        batch = batch.persist()
        try:
            classify(batch, batch_id)
        finally:
            batch.unpersist()

    def classify(batch: DataFrame, batch_id: int) -> None:
        carry = read_if_written(spark, f"{out}/carry")
        carried = None if carry is None else carry.where(F.col("batch_id") < batch_id).agg(F.max("max_ms")).first()[0]
        r = running(batch, [], "tick_id", {"_prior": Agg("max", F.col("ms"))}, exclusive=True)
        prior = F.greatest(F.col("_prior"), F.lit(carried).cast("bigint")) if carried is not None else F.col("_prior")
        staged = assign_tumbling(r.withColumn("wm", prior - F.lit(delay_ms)), "ms", size_ms)
        staged = staged.withColumn("status", lateness_status(F.col("wm"), F.col("window_end"), lateness_ms))
        counts = staged.where(F.col("status") != DROPPED).groupBy("symbol", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("ticks"), F.count(F.when(F.col("status") == LATE_ACCEPTED, 1)).alias("late")
        )
        write(counts, "counts", batch_id)
        write(staged.where(F.col("status") == DROPPED).select("tick_id", "symbol", "ms", "window_start", "wm"), "dropped", batch_id)
        top = batch.agg(F.max("ms").alias("max_ms")).withColumn(
            "max_ms", F.greatest(F.col("max_ms"), F.lit(carried).cast("bigint")) if carried is not None else F.col("max_ms")
        )
        write(top, "carry", batch_id)

    return _writer(ticks, checkpoint, "append", trigger).foreachBatch(apply).start()


def exact_closing_windows(spark: SparkSession, stream: DataFrame, keys: list[str], order: str, time_ms: str,
                          size_ms: int, delay_ms: int, aggs: dict, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Tumbling-window aggregates on a stream, each window emitted once when it closes, exactly.

    The watermark is the per-row one of the batch forms (largest earlier ``time_ms`` in
    ``order``, minus ``delay_ms``), continued across micro-batches from the carried
    maximum; rows behind their window's close are dropped. ``aggs`` maps output names
    to ``(kind, column)`` with kind ``sum``, ``min`` or ``max`` (mergeable, so open
    windows keep partial results). Partials of open windows live under ``out/open``,
    closed windows go to ``out/closed`` in the batch where the watermark passes their
    end, and the carried maximum under ``out/carry``; all are keyed by batch id, so a
    replayed batch overwrites its own files.
    """
    from ripple.operators.running import Agg, running
    from ripple.operators.watermark import counts_in_window
    from ripple.operators.windows import assign_tumbling

    group = keys + ["window_start", "window_end"]
    fn = {"sum": F.sum, "min": F.min, "max": F.max}

    def write(df: DataFrame, name: str, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}")

    def latest(name: str, batch_id: int) -> DataFrame | None:
        written = read_if_written(spark, f"{out}/{name}")
        if written is None:
            return None
        done = written.where(F.col("batch_id") < batch_id)
        last = done.agg(F.max("batch_id")).first()[0]
        return None if last is None else done.where(F.col("batch_id") == last).drop("batch_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carry = latest("carry", batch_id)
            carried = carry.first()["max_ms"] if carry is not None else None
            r = running(batch, [], order, {"_prior": Agg("max", F.col(time_ms))}, exclusive=True)
            prior = F.greatest(F.col("_prior"), F.lit(carried).cast("bigint")) if carried is not None else F.col("_prior")
            kept = assign_tumbling(r.withColumn("wm", prior - F.lit(delay_ms)), time_ms, size_ms).where(
                counts_in_window(F.col("wm"), F.col("window_end")))
            fresh = kept.groupBy(*group).agg(*[fn[k](c).alias(n) for n, (k, c) in aggs.items()])
            previous = latest("open", batch_id)
            merged = fresh if previous is None else fresh.unionByName(previous)
            merged = merged.groupBy(*group).agg(*[fn[k](n).alias(n) for n, (k, _) in aggs.items()])
            seen = [v for v in (batch.agg(F.max(time_ms)).first()[0], carried) if v is not None]
            new_max = max(seen) if seen else None
            # closed: the watermark after this batch has passed the window's last millisecond
            closed = F.lit(False) if new_max is None else F.lit(new_max - delay_ms) >= F.col("window_end") - 1
            write(merged.where(closed), "closed", batch_id)
            write(merged.where(~closed), "open", batch_id)
            write(spark.createDataFrame([(new_max,)], "max_ms bigint"), "carry", batch_id)
        finally:
            batch.unpersist()

    return _writer(stream, checkpoint, "append", trigger).foreachBatch(apply).start()


def stock_window_max_exact(spark: SparkSession, folder: str, out: str, checkpoint: str, size_ms: int = 5000,
                           delay_ms: int = 5000, trigger: dict | None = None,
                           files_per_batch: int | None = 1) -> StreamingQuery:
    """Highest price per symbol and window from the tick stream, each window emitted once when it closes."""
    ticks = stream_table(spark, folder, "stock_ticks", files_per_batch).dropDuplicates(["tick_id"])
    aggs = {"max_price": ("max", F.col("price")), "first": ("min", F.struct("tick_id", "ms"))}
    return exact_closing_windows(spark, ticks, ["symbol"], "tick_id", "ms", size_ms, delay_ms, aggs, out, checkpoint,
                                 trigger)


def case_window_sums_exact(spark: SparkSession, folder: str, out: str, checkpoint: str, size_ms: int = 2000,
                           delay_ms: int = 2000, trigger: dict | None = None,
                           files_per_batch: int | None = 1) -> StreamingQuery:
    """Sum of adds per province in tumbling event-time windows, appended once when each window closes."""
    parsed = _parsed_stream(spark, folder, True, files_per_batch).where(F.col("status") == OK)
    aggs = {"adds_sum": ("sum", F.col("adds").cast("bigint"))}
    return exact_closing_windows(spark, parsed.select("seq", "province", "adds", "ms"), ["province"], "seq", "ms",
                                 size_ms, delay_ms, aggs, out, checkpoint, trigger)


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows :func:`stock_window_max_exact` has emitted, one row each."""
    rows = spark.read.parquet(f"{out}/closed")
    return rows.select("symbol", "window_start", "window_end", "max_price", F.col("first.ms").alias("first_ms"))


def lateness_results(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Final per-window counts and the dropped ticks of :func:`stock_lateness`."""
    counts = spark.read.parquet(f"{out}/counts").groupBy("symbol", "window_start", "window_end").agg(
        F.sum("ticks").cast("bigint").alias("ticks"), F.sum("late").cast("bigint").alias("late")
    )
    dropped = spark.read.parquet(f"{out}/dropped").select("tick_id", "symbol", "ms", "window_start", "wm")
    return counts, dropped


def event_sequence_match(spark: SparkSession, folder: str, out: str, checkpoint: str, within_ms: int | None = None,
                         trigger: dict | None = None, files_per_batch: int | None = 1) -> StreamingQuery:
    """Start, later middle and later end of a channel; see :func:`sequence_matches`."""
    events = stream_table(spark, folder, "pattern_events", files_per_batch).select("channel", "seq", "id", "name", "ms")
    return match_stream(spark, events, ["channel"], ["seq"], "name", STAGES, ["id", "seq"], out, checkpoint,
                        within=("ms", within_ms) if within_ms is not None else None, trigger=trigger)


def sequence_matches(spark: SparkSession, out: str) -> DataFrame:
    """The matches that :func:`event_sequence_match` has found."""
    return named_matches(found_matches(spark, out, f"channel string, {', '.join(f'{p}_id int, {p}_seq long' for p in 'abc')}"))


def member_code_lookup_changing(spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: dict | None = None,
                                files_per_batch: int | None = 1) -> StreamingQuery:
    """Label arriving persons from a dictionary that the code-change stream keeps updating."""
    people, updates = (stream_table(spark, folder, name, files_per_batch) for name in ("members", "code_changes"))
    return label_people(spark, people, updates, out, checkpoint, trigger)
