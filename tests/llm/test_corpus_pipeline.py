"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import random

from corpus_pipeline import keep_one_of_each_group
from ripple.llm.near_duplicates import near_duplicate_groups


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(7)
    one, two, three, four = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(5, one), (3, one), (None, one), (7, two), (7, two), (7, three), (None, four), (None, four)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs.repartition(3), "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (7, two), (7, three), (None, four)], key=str)


def test_texts_stay_in_place_when_copies_go(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, f"text number {i // 2} of these {i // 2 * 7919}", "en", "web", 1) for i in range(400)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
        kept = keep_one_of_each_group(spark, docs, "")
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        groups = {r.component_id for r in near_duplicate_groups(docs).collect()}
        assert sorted(ids) == sorted(groups)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
