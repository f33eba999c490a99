"""Person-record jobs: whole-table aggregates, one row per code, and code-label lookups.

Three lookup styles: a join to the dictionary, a dictionary
kept current by a stream of updates (an as-of join in arrival order), and a
dictionary file shipped to every task and read once per task.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.lookups import asof_lookup, latest_per_key, lookup_join, with_default
from ripple.session import ship_package, use_utc
from ripple.sources.tables import read_table

MISS_LABEL = "妖"  # default label for a code missing from the dictionary
MISS_LABEL_CHANGING = "o"  # default of the stream-updated dictionary
MISS_LABEL_FILE = "X"  # default of the dictionary file


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person records."""
    use_utc(spark)
    return read_table(spark, data_dir, "members")


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of ids and smallest age over the whole table, both from the input itself."""
    m = members(spark, data_dir)
    return m.agg(F.sum("id").cast("bigint").alias("id_sum"), F.min("age").alias("min_age"))


MEMBER_GLOBAL_AGGREGATE_SQL = "SELECT CAST(sum(id) AS BIGINT) AS id_sum, min(age) AS min_age FROM members"


def first_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person per code (null code included), the one that arrived first.

    ``min_by`` over ``seq`` is an ordinary aggregate: partial results per task, so a
    common code is not gathered into one task.
    """
    m = members(spark, data_dir)
    first = m.groupBy("code").agg(F.min_by(F.struct("id", "seq", "name"), "seq").alias("f"))
    return first.select("code", "f.id", "f.seq", "f.name")


MEMBER_FIRST_PER_CODE_SQL = """
SELECT code, arg_min_null(id, seq) AS id, min(seq) AS seq, arg_min_null(name, seq) AS name FROM members GROUP BY code
"""


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code dictionary with one label per code: the line with the largest line number wins."""
    return latest_per_key(read_table(spark, data_dir, "code_labels"), "code", "label", "line_no")


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person with the label of their code; a miss gets the default label."""
    m = members(spark, data_dir).select("id", "code")
    joined = lookup_join(m, code_dictionary(spark, data_dir), ["code"])
    return joined.select("id", "code", with_default(F.col("label"), MISS_LABEL).alias("label"))


MEMBER_CODE_LOOKUP_SQL = f"""
SELECT m.id, m.code, coalesce(d.label, '{MISS_LABEL}') AS label
FROM members m LEFT JOIN (SELECT code, arg_max(label, line_no) AS label FROM code_labels GROUP BY code) d ON m.code = d.code
"""


def code_lookup_changing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each person from the latest dictionary update that arrived before them."""
    m = members(spark, data_dir).select("id", "seq", "code")
    updates = read_table(spark, data_dir, "code_changes").select("seq", "code", "label")
    looked = asof_lookup(m, updates, "code", "seq", "label", "label", sample=m.select("seq"))
    label = F.when(F.col("code").isNull(), F.lit(MISS_LABEL_CHANGING)).otherwise(with_default(F.col("label"), MISS_LABEL_CHANGING))
    return looked.select("id", "seq", "code", label.alias("label"))


MEMBER_CODE_LOOKUP_CHANGING_SQL = f"""
SELECT m.id, m.seq, m.code, coalesce((
  SELECT arg_max_null(c.label, c.seq) FROM code_changes c WHERE c.code = m.code AND c.seq < m.seq
  HAVING count(*) > 0), '{MISS_LABEL_CHANGING}') AS label
FROM members m
"""


def parse_dictionary_lines(lines: list[str]) -> dict[int, str]:
    """``code label`` lines to a dict; a later line overrides an earlier one.

    The label is the first character of the text after the first space, with
    surrounding characters up to U+0020 removed.
    """
    out: dict[int, str] = {}
    for raw in lines:
        line = raw.rstrip("\n")
        head, sep, rest = line.partition(" ")
        if not sep:
            continue
        try:
            code = int(head.strip())
        except ValueError:
            continue
        label = _jvm_strip(rest)
        if label:
            out[code] = label[0]
    return out


def _jvm_strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def code_lookup_file(spark: SparkSession, data_dir: str, dictionary_file: str) -> DataFrame:
    """Label persons from a ``code label`` dictionary file shipped to every task.

    The file is added to the job once (``addFile``); each task reads and parses it
    once, in the set-up of an Arrow-batched iterator function, and then maps its
    batches with a vectorized dictionary lookup. Shipped files are known by their
    base name, so one session cannot ship two different files of the same name.
    """
    spark.sparkContext.addFile(dictionary_file)
    name = os.path.basename(dictionary_file)

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(name), encoding="utf-8") as fh:
            table = parse_dictionary_lines(fh.readlines())
        for pdf in batches:
            labels = pdf["code"].map(lambda c: table.get(int(c), MISS_LABEL_FILE) if pd.notna(c) else MISS_LABEL_FILE)
            yield pd.DataFrame({"id": pdf["id"], "code": pdf["code"], "label": labels.astype(object)})

    ship_package(spark)
    m = members(spark, data_dir).select("id", "code")
    return m.mapInPandas(label_batches, "id bigint, code int, label string")


def label_with_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user code per row with one set-up per task: a dictionary loaded before mapping.

    The deduplicated ``code_labels`` go into a file, row by row, which Spark ships to every
    executor; each task reads it once.
    """
    name = f"code-labels-{uuid.uuid4().hex}.jsonl"
    path = os.path.join(tempfile.mkdtemp(prefix="ripple-dictionary-"), name)
    with open(path, "w", encoding="utf-8") as file:
        for row in code_dictionary(spark, data_dir).toLocalIterator():
            file.write(json.dumps([row["code"], row["label"]]) + "\n")
    spark.sparkContext.addFile(path)

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            table = dict(map(json.loads, file))  # set-up, once per task
        for pdf in batches:
            labels = pdf["code"].map(lambda c: table.get(int(c), MISS_LABEL) if pd.notna(c) else MISS_LABEL)
            yield pd.DataFrame({"id": pdf["id"], "code": pdf["code"], "label": labels.astype(object)})

    ship_package(spark)
    m = members(spark, data_dir).select("id", "code")
    return m.mapInPandas(label_batches, "id bigint, code int, label string")


def age_sum_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a headerless ``name,age`` CSV with a declared schema, failing on malformed records."""
    people = (
        spark.read.schema("name string, age int")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(csv_path)
    )
    return people.groupBy("name").agg(F.sum("age").cast("bigint").alias("agesum"))


MEMBER_CSV_AGE_SUM_SQL = "SELECT name, CAST(sum(age) AS BIGINT) AS agesum FROM members GROUP BY name"


def write_people_csv(people: DataFrame, path: str) -> None:
    """Headerless ``name,age`` CSV that keeps padding exactly as stored."""
    (
        people.select("name", "age").write.mode("overwrite")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
