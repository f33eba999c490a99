"""Quality of documents from their text and from where they were found.

A linear classifier over hashed words gives each document its own evidence. Sites and the paths
below them are then judged by the evidence of all their documents: a path's share of good documents
is drawn towards its site's, and a site's towards the global share, the more so the fewer documents they have
(empirical Bayes; the strength of the pull is estimated from how much sites differ). The document's log odds
and its path's log odds against the global ones add up to the verdict.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import add_columns, documents, map_batches, raw_texts, record_batch
from ripple.session import materialize

BUCKETS = 1 << 18
TRAINING_ROWS = 20_000
_MARKS = string.punctuation.encode()
_CLASSES = {b"upper": string.ascii_uppercase.encode(), b"digit": string.digits.encode(), b"mark": b".,;:!?'\"-()", b"symbol": b"#*$%&|<>=+/\\^~_@[]{}"}


def features(text: bytes) -> np.ndarray:
    """Buckets of the text's distinct words, of how common some character classes are, and of repetition."""
    tokens = text.lower().split()
    distinct = set(tokens)
    lines = text.split(b"\n")
    shares = {name: 1 - len(text.translate(None, letters)) / max(1, len(text)) for name, letters in _CLASSES.items()}
    shares |= {b"line": 1 - len(set(lines)) / len(lines), b"word": 1 - len(distinct) / max(1, len(tokens))}
    words = {w.strip(_MARKS) for w in distinct}
    words |= {b"\0%b%d" % (name, min(9, int(-np.log2(share)))) if share > 0 else b"\0" + name for name, share in shares.items()}
    return np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS)


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 120, penalty: float = 1e-4, least: int = 4) -> tuple[np.ndarray, float]:
    """Logistic regression on presence of buckets that at least ``least`` rows have; weights and offset."""
    flat = np.concatenate([*rows, np.empty(0, np.int32)])
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    common = np.bincount(flat, minlength=BUCKETS) >= least
    flat, owner = flat[common[flat]], owner[common[flat]]
    weights, offset = np.zeros(BUCKETS), 0.0
    if not len(rows):
        return weights, offset
    speed, offset_speed = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds):
        odds = np.bincount(owner, weights[flat], len(rows)) + offset
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good
        slope = np.bincount(flat, error[owner], BUCKETS) / len(rows) + penalty * weights
        speed += slope**2
        offset_speed += error.mean() ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
        offset -= 0.3 * error.mean() / np.sqrt(offset_speed)
    return weights, float(offset)


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights and offset from all rows of a partition; none without rows."""
    rows, good = [], []
    for batch in batches:
        buckets = batch.column("buckets")
        ends = buckets.value_lengths().to_numpy(zero_copy_only=False).cumsum()
        rows += np.split(buckets.flatten().to_numpy().astype(np.int32), ends[:-1])[: len(ends)]
        good += batch.column("good").to_pylist()
    if good:
        weights, offset = fit(rows, np.array(good, float))
        yield record_batch(weights=pa.array([weights.astype("<f4").tobytes()], pa.binary()), offset=[offset])


def with_evidence(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``evidence``, the classifier's probability that the document is good.

    ``labelled`` has the key and a boolean ``good``. The classifier learns from at most
    ``training_rows`` of its rows, chosen by a hash of the key; without any, the evidence is 0.5.
    """
    chosen = labelled.select(key, "good").where("good is not null").orderBy(F.xxhash64(key), key).limit(training_rows)
    sample = add_columns(docs.select(key, text).join(F.broadcast(chosen), key),
                         lambda batch: {"buckets": pa.array([features(t) for t in raw_texts(batch, text)], pa.list_(pa.int32()))}, "buckets array<int>")
    # one task fits on the sample, whose size is bounded; only the weights come to the driver
    trained = map_batches(sample.select("buckets", "good").repartition(1), _trained, "weights binary, offset double").collect()
    weights, offset = (np.frombuffer(trained[0].weights, "<f4"), trained[0].offset) if trained else (np.zeros(BUCKETS, np.float32), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast((weights, offset))

    def score(batch: pa.RecordBatch) -> dict:
        weight, start = shared.value
        odds = np.array([float(weight[features(t)].sum(dtype=float)) + start for t in raw_texts(batch, text)])
        return {"evidence": pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())}

    return add_columns(docs, score, "evidence double")


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _pull(groups: DataFrame, parent: str) -> float:
    """How many documents the parent's share counts for: large when groups differ no more than by chance.

    By moments of the beta-binomial model, from all groups.
    """
    share = F.col("good") / F.col("n")
    m = groups.select(F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * (share - F.col(parent)) ** 2).alias("spread"),
                      F.sum(F.col("n") * F.col(parent) * (1 - F.col(parent))).alias("chance")).first()
    if not m.n or not m.chance:
        return 1.0
    between = (m.spread - m.k * m.chance / m.n) / m.chance
    between = min(max(between, 1e-4), 0.99)
    return (1 - between) / between


def with_site_posteriors(judged: DataFrame, site: str = "source", path: str = "lang", threshold: float = 0.5) -> DataFrame:
    """``judged`` (rows with ``evidence``) with ``site_share``, ``path_share``, ``quality`` and ``kept``.

    The shares are posterior means over all documents of the site, and of the path within it; null
    sites and paths are groups like others. ``kept`` is true where ``quality`` reaches ``threshold``. Columns
    with these names are replaced.
    """
    judged = materialize(judged.drop("site_share", "path_share", "quality", "kept"), "judged")
    site_key, path_key = F.struct(site).alias("_site"), F.struct(site, path).alias("_path")
    paths = materialize(judged.groupBy(site_key, path_key).agg(F.sum("evidence").alias("good"), F.count("*").alias("n")), "paths")
    total = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = min(max(total[0] / total[1], 1e-6), 1 - 1e-6) if total[1] else 0.5
    sites = paths.groupBy("_site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("overall", F.lit(overall))
    pull = _pull(sites, "overall")
    sites = sites.select("_site", ((F.col("good") + pull * overall) / (F.col("n") + pull)).alias("site_share"))
    below = materialize(paths.join(sites, "_site"), "paths")
    pull = _pull(below, "site_share")
    shares = materialize(below.select("_path", "site_share", ((F.col("good") + pull * F.col("site_share")) / (F.col("n") + pull)).alias("path_share")), "shares")
    odds = _log_odds(F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), "evidence"))) + _log_odds(F.col("path_share")) - _log_odds(F.lit(overall))
    combined = judged.withColumn("_path", path_key).join(shares, "_path").withColumn("quality", 1 / (1 + F.exp(-odds)))
    return combined.withColumn("kept", F.col("quality") >= threshold).drop("_path")


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good ones have quality and are not toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document, with the evidence and the shares behind it."""
    judged = with_evidence(documents(spark, folder).select("doc_id", "text", "source", "lang"), good_labels(spark, folder))
    return with_site_posteriors(judged.drop("text"))
