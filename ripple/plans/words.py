"""Text-line jobs: tokenizing, word counts in batch and by window, changelogs, cleaning.

Tokens follow the JVM rule of ``String.split(" ")`` (see
:func:`ripple.functions.text.jvm_split_space`); words compare exactly as sent.
Counts are aggregates, so the most frequent word (about 6 % of all tokens) is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.text import ends_with_any, first_word, jvm_split_space, jvm_trim
from ripple.operators.running import Agg, running
from ripple.operators.windows import assign_tumbling
from ripple.session import ship_package, use_utc
from ripple.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text lines with their arrival order and time."""
    use_utc(spark)
    return read_table(spark, data_dir, "text_lines")


def tokens_of(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per token: ``seq``, ``pos`` (0-based) and ``word``, plus ``extra`` columns."""
    keep = [F.col(c) for c in (extra or [])]
    return lines.select("seq", *keep, F.posexplode(jvm_split_space(F.col("line"))).alias("pos", "word"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line, with its position."""
    return tokens_of(text_lines(spark, data_dir)).select("seq", "pos", "word")


# DuckDB statement of the JVM split rule over a view named text_lines.
_TOKENS_SQL = """
SELECT seq, arrived_at, CAST(p - 1 AS INTEGER) AS pos, parts[p] AS word FROM (
  SELECT seq, arrived_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
    ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM text_lines
), LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS p)
"""

TEXT_TOKENIZE_SQL = f"SELECT seq, pos, word FROM ({_TOKENS_SQL})"


def word_counts(tokens: DataFrame, min_len: int = 0) -> DataFrame:
    """Occurrences per distinct word, optionally only for words of ``min_len`` characters or more."""
    if min_len > 0:
        tokens = tokens.where(F.length("word") >= min_len)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all lines."""
    return word_counts(tokens_of(text_lines(spark, data_dir)))


BATCH_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"


def stream_word_count(spark: SparkSession, data_dir: str, min_len: int = 0) -> DataFrame:
    """Final counts of the live word count (batch form of the streaming job)."""
    return word_counts(tokens_of(text_lines(spark, data_dir)), min_len)


def long_word_filter(spark: SparkSession, data_dir: str, longer_than: int = 5) -> DataFrame:
    """Tokens longer than ``longer_than`` characters."""
    toks = tokens_of(text_lines(spark, data_dir))
    return toks.where(F.length("word") > longer_than).select("seq", "pos", "word")


LONG_WORD_FILTER_SQL = f"SELECT seq, pos, word FROM ({_TOKENS_SQL}) WHERE length(word) > 5"


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts as retract/add pairs: a word's old count is withdrawn before its new one."""
    lines = text_lines(spark, data_dir).where(F.col("line") != "")
    toks = tokens_of(lines)
    counted = running(toks, ["word"], ["seq", "pos"], {"cnt": Agg("sum", F.lit(1).cast("bigint"))},
                      sample=text_lines(spark, data_dir).select("seq"))
    rows = F.when(
        F.col("cnt") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("c")))
    ).otherwise(
        F.array(
            F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).alias("c")),
            F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("c")),
        )
    )
    out = counted.select("seq", "pos", "word", F.explode(rows).alias("r"))
    return out.select("seq", "pos", F.col("r.is_add").alias("is_add"), "word", F.col("r.c").alias("cnt"))


WORD_COUNT_CHANGELOG_SQL = f"""
WITH t AS (
  SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
  FROM ({_TOKENS_SQL.replace("FROM text_lines", "FROM text_lines WHERE line <> ''")})
)
SELECT seq, pos, true AS is_add, word, cnt FROM t
UNION ALL
SELECT seq, pos, false AS is_add, word, cnt - 1 FROM t WHERE cnt > 1
"""


def tumble_processing_time(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Word counts per window of arrival time (the receive time the source stamps)."""
    toks = tokens_of(text_lines(spark, data_dir), ["arrived_at"]).withColumn("arrival_ms", F.unix_millis("arrived_at"))
    w = assign_tumbling(toks, "arrival_ms", size_ms)
    return w.groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


WORD_TUMBLE_PROCESSING_TIME_SQL = f"""
SELECT word, epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 AS window_start,
  epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 + 5000 AS window_end, count(*) AS count
FROM ({_TOKENS_SQL}) GROUP BY ALL
"""


def early_fire(spark: SparkSession, data_dir: str, size_ms: int = 5000, every: int = 5) -> DataFrame:
    """Per word and arrival window: the running count at every ``every``-th token, then the final count.

    The early firings are exactly the multiples of ``every`` up to the window's count,
    so they follow from the count alone: one aggregate, then a generator.
    """
    toks = tokens_of(text_lines(spark, data_dir), ["arrived_at"]).withColumn("arrival_ms", F.unix_millis("arrived_at"))
    counts = assign_tumbling(toks, "arrival_ms", size_ms).groupBy("word", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total")
    )
    step = F.lit(every).cast("bigint")
    early = F.transform(
        F.when(F.col("total") >= every, F.sequence(step, F.col("total"), step)).otherwise(F.array().cast("array<bigint>")),
        lambda n: F.struct(F.lit("early").alias("fire_kind"), n.alias("n"), n.alias("count")),
    )
    final = F.array(F.struct(F.lit("final").alias("fire_kind"), F.lit(0).cast("bigint").alias("n"), F.col("total").alias("count")))
    fired = counts.select("word", "window_start", "window_end", F.explode(F.concat(early, final)).alias("f"))
    return fired.select("word", "window_start", "window_end", "f.fire_kind", "f.n", "f.count")


WORD_EARLY_FIRE_SQL = f"""
WITH c AS (
  SELECT word, epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 AS window_start,
    epoch_ms(arrived_at) - epoch_ms(arrived_at) % 5000 + 5000 AS window_end, count(*) AS total
  FROM ({_TOKENS_SQL}) GROUP BY ALL
)
SELECT word, window_start, window_end, 'early' AS fire_kind, n, n AS count
FROM c, LATERAL (SELECT unnest(range(5, total + 1, 5)) AS n) WHERE total >= 5
UNION ALL
SELECT word, window_start, window_end, 'final', 0, total FROM c
"""


def line_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, measure and test each line by the JVM string rules."""
    lines = text_lines(spark, data_dir).withColumn("trimmed", jvm_trim("line"))
    return lines.select(
        "seq",
        "trimmed",
        F.length("trimmed").alias("trimmed_len"),
        (F.length("trimmed") > 0).alias("nonblank"),
        F.when(F.length("trimmed") > 0, first_word("trimmed")).alias("first_word"),
        ends_with_any(F.col("trimmed"), [",", ".", "!", "?"]).alias("ends_punct"),
    )


TEXT_LINE_CLEAN_SQL = r"""
SELECT seq, trimmed, CAST(length(trimmed) AS INTEGER) AS trimmed_len, length(trimmed) > 0 AS nonblank,
  CASE WHEN length(trimmed) > 0 THEN split_part(trimmed, ' ', 1) END AS first_word,
  coalesce(right(trimmed, 1) IN (',', '.', '!', '?'), false) AS ends_punct
FROM (SELECT seq, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM text_lines)
"""


def udtf_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user table function that emits any number of rows per line: a tokenizer.

    Registered as a Python UDTF with Arrow transfer and applied with a lateral join.
    It yields ``(pos, word)`` by the same splitting rule as :func:`tokenize`.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos int, word string", useArrow=True)
    class SplitTokens:
        def eval(self, line: str):
            if line is None:
                return
            if line == "":
                yield 0, ""
                return
            parts = line.rstrip(" ").split(" ")
            if parts == [""]:
                return
            for i, w in enumerate(parts):
                yield i, w

    ship_package(spark)
    spark.udtf.register("split_tokens", SplitTokens)
    lines = text_lines(spark, data_dir).select("seq", "line")
    return spark.sql(
        "SELECT l.seq, t.pos, t.word FROM {lines} l, LATERAL split_tokens(l.line) t", lines=lines
    )
