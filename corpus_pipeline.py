"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns the documents it leaves, in the columns of the
``documents`` table; the last returns the packed token pieces. Stages are joined through Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import documents
from ripple.llm.byte_pairs import vocabulary_file
from ripple.llm.near_duplicates import near_duplicate_groups
from ripple.llm.packing import pack, token_pieces
from ripple.llm.quality_classifier import good_labels, with_evidence, with_site_posteriors
from ripple.llm.repeated_passages import remove_repeated_passages
from ripple.llm.secrets import find_secrets, train
from ripple.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents`` with a new text and its length."""
    return docs.withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")}).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return with_site_posteriors(with_evidence(docs, good_labels(spark, folder))).where("kept").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, since ids may be missing or repeated; rows without an id come last.
    The rows to keep are sent to all tasks as one bit each, so that no text has to move.
    """
    numbered = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicate_groups(numbered, "row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(numbered.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("row"))
    bits = materialize(kept.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("bits")), "kept")
    placed = numbered.withColumns({"bucket": F.bitmap_bucket_number("row"), "bit": F.bitmap_bit_position("row")})
    is_kept = F.expr("getbit(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1")
    return placed.join(F.broadcast(bits), "bucket").where(is_kept).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur more than once; those that lose every word go."""
    return _with_text(remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    return _with_text(find_secrets(docs, train(docs)), "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces with their place in training sequences."""
    pieces = token_pieces(docs, vocabulary_file("byte_bpe_50k.tiktoken"))
    return pack(pieces, ["doc_id", "piece"])


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next begins."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
