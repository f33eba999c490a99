"""Quality rules against plain counts, and the classifier on texts it has not seen."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ripple.llm.quality_classifier import with_evidence, with_site_posteriors
from ripple.llm.quality_rules import with_rule_measures, with_verdict

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_rule_measures_equal_plain_counts(spark):
    rng = random.Random(6)
    texts = [None, "", "\n\n \n", "a", "a b c", "a b c a b c", "x " * 500, "é|ü\x1c#\n\té|ü\x1c#\n", "日本 語\x85x"]
    texts += ["".join(rng.choices(["a", "b", "cd", " ", " ", "\n", "\t", "#", "\r\n"], k=rng.randrange(200))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in with_rule_measures(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert with_rule_measures(docs.limit(0)).count() == 0


def made_up(rng, kind):
    """Invented documents: plain prose, or the same words shouted or strewn with symbols."""
    n = rng.randrange(55, 90)
    words = ["".join(pair) for pair in zip(*(rng.choices(["ing", "tion", "an", "er", "re", "st", "ou", "ha"], k=n) for _ in range(3)))]
    return " ".join({"good": lambda w: w, "loud": lambda w: w.upper() + "!!", "symbols": lambda w: w + "%%%"}[kind](w) for w in words)


def labelled_documents(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, kind), kind == "good", f"site{i % 5}", "en") for i, kind in enumerate(rng.choices(["good", "good", "loud", "symbols"], k=3000))]
    rows += [(5000, None, None, None, None), (5001, "", None, "site0", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, good boolean, source string, lang string")


def test_both_verdicts_hold_on_unseen_documents(spark):
    docs = labelled_documents(spark).cache()
    seen = docs.where("doc_id % 2 = 0").select("doc_id", "good")
    rules = with_verdict(docs.drop("good"), seen.where("good")).join(docs.select("doc_id", "good"), "doc_id")
    judged = with_site_posteriors(with_evidence(docs.drop("good"), seen)).join(docs.select("doc_id", "good"), "doc_id")
    for verdicts, least in ((rules, 0.98), (judged, 0.9)):
        assert verdicts.count() == 3002
        unseen = verdicts.where("doc_id % 2 = 1 and good is not null")
        assert unseen.where("kept = good").count() >= least * unseen.count()


def test_sparse_sites_are_drawn_to_the_global_share(spark):
    rows = [("big", "a", 0.9)] * 500 + [("low", "a", 0.1)] * 500 + [("tiny", "a", 0.1)] + [(None, None, 0.5)]
    judged = spark.createDataFrame(rows, "source string, lang string, evidence double")
    shares = {r.source: r.share for r in with_site_posteriors(judged).groupBy("source").agg(F.first("site_share").alias("share")).collect()}
    assert shares["low"] < shares["tiny"] < 0.5 < shares["big"] and None in shares


def test_no_documents_and_no_labels(spark):
    docs = labelled_documents(spark)
    none = docs.where("false").select("doc_id", "good")
    assert {r.evidence for r in with_evidence(docs.drop("good"), none).select("evidence").collect()} == {0.5}
    assert with_site_posteriors(with_evidence(docs.limit(0).drop("good"), none)).count() == 0
    assert with_verdict(docs.limit(0).drop("good"), none).count() == 0


def test_scrambled_words_read_unlike_trusted_text(spark):
    # made-up sentences; the poor texts have the same words in any order
    rng = random.Random(8)
    sentences = [[f"w{rng.randrange(60)}" for _ in range(12)] for _ in range(40)]
    rows = []
    for i in range(600):
        words = [w for s in rng.sample(sentences, 6) for w in s]
        if i % 3 == 0:
            rng.shuffle(words)
        rows.append((i, " ".join(words), i % 3 > 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    judged = with_verdict(docs, docs.where("good and doc_id % 2 = 0"))
    assert judged.where("doc_id % 2 = 1 and kept <> good").isEmpty()


def test_rules_are_column_expressions(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    plan = with_verdict(docs, docs.where("doc_id = 1"))._jdf.queryExecution().executedPlan().toString()
    assert "n_repeat_words" in plan and "InArrow" not in plan and "Python" not in plan
