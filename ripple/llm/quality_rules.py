"""Rule measures of texts as column expressions, and a content rule over hashed n-grams.

The content rule compares two multinomials over hashed n-grams, one of trusted documents and one of
the whole collection. The n-grams are all words and all pairs of neighbouring words, unchanged. A text whose mean log-likelihood ratio
per n-gram is too low reads unlike trusted text, whatever its length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import documents

BUCKETS = 1 << 14
TRUSTED_ROWS = 20_000
THRESHOLD = -0.05
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BLANKS = "[ \\t-\\r]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BLANKS), "")


def _covered(windows: Column) -> Column:
    """Words in windows of three that occur twice or more, given every window's hash by position."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = F.transform(F.array(placed), lambda s: F.filter(
        s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True)))[0]
    starts = F.transform(F.array(F.sort_array(F.transform(repeated, lambda x: x["at"]))), lambda p: F.transform(
        p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))))[0]
    return F.aggregate(starts, F.lit(0).cast("long"), lambda total, n: total + n)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({"_words": _words(whole), "_lines": F.split(whole, "\n")})
    filled = F.filter("_lines", lambda line: line.rlike("[^ \\t-\\r]"))
    hashed = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    measured = split.withColumn("_windows", F.slice(hashed, 1, F.greatest(F.lit(0), F.size("_words") - 2)))
    return measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": F.when(F.size(F.array_distinct("_lines")) < F.size("_lines"), F.size(filled) - F.size(F.array_distinct(filled))).otherwise(0).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered(F.col("_windows"))).otherwise(F.lit(0).cast("long")),
    }).drop("_lines", "_windows")


def with_rule_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words in windows of three words that the text has at least twice.
    Null texts measure as empty. Columns with these names are replaced.
    """
    return _measured(docs, text).drop("_words")


def hashed_grams(words: str) -> Column:
    """Hashes of a text's words and of its pairs of neighbouring words, from the column that lists the words."""
    hashes = F.array(F.transform(words, lambda word: F.xxhash64(word)))
    return F.transform(hashes, lambda h: F.concat(h, F.zip_with(
        F.slice(h, 1, F.greatest(F.lit(0), F.size(h) - 1)), F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b))))[0]


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Log ratio of each bucket's share in trusted documents to its share in all documents.

    The collection is counted whole; at most ``trusted_rows`` trusted keys are used, chosen by a hash.
    """
    chosen = trusted.select(F.col(key).alias("_key")).distinct().orderBy(F.xxhash64("_key"), "_key").limit(trusted_rows).withColumn("_trusted", F.lit(True))
    marked = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_key"), "left")
    split = marked.select("_trusted", _words(F.coalesce(F.col(text), F.lit(""))).alias("_words"))
    # the plain explode first filters out empty arrays, and would hash all words twice for that
    grams = split.select("_trusted", hashed_grams("_words").alias("_grams")).select("_trusted", F.explode_outer("_grams").alias("gram")).where("gram is not null")
    counted = grams.groupBy(_bucket(F.col("gram")).alias("gram")).agg(F.count("*").alias("every"), F.count("_trusted").alias("own")).toArrow()
    gram, every, own = (counted[c].to_numpy() for c in ("gram", "every", "own"))
    ratios = np.zeros(BUCKETS)
    # one more n-gram a bucket, spread like the collection's: what few trusted texts happen to lack says little
    share = every / max(every.sum(), 1)
    ratios[gram] = np.log((own + BUCKETS * share) / (own.sum() + BUCKETS)) - np.log(share)
    return ratios


def with_verdict(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the rule measures, ``base_failed``, ``ratio`` and ``kept``.

    A text fails the base rules below 50 words or when more than half its words are in repeated
    windows. Else it is kept if its mean ratio is at least ``threshold``; without trusted rows all ratios are 0.
    """
    ratios = F.split(F.lit(",".join(map(repr, likelihood_ratios(docs, trusted, key, text).tolist()))), ",").cast("array<double>")
    measured = _measured(docs, text).withColumn("_grams", hashed_grams("_words"))
    total = F.aggregate("_grams", F.lit(0.0), lambda sum_, gram: sum_ + F.get(ratios, _bucket(gram)))
    measured = measured.withColumn("ratio", total / F.greatest(F.size("_grams"), F.lit(1)))
    # generated as one row of columns: a later filter on them then can't repeat the splitting of texts
    kept = [c for c in docs.columns if c not in (*MEASURES, "ratio")]
    return measured.select(*kept, F.inline(F.array(F.struct(*MEASURES, "ratio")))).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document; trusted are the documents labelled as good."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return with_verdict(documents(spark, folder).select("doc_id", "text"), trusted).drop("text")
