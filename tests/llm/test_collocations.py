"""Collocations against a separate count of every phrase length."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ripple.llm import collocations as module
from ripple.llm.collocations import DOCUMENT_COLLOCATIONS_SQL, LEADS, collocations, document_collocations
from tests.compare import assert_same, rows_of
from tests.conftest import duck


def plain_collocations(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            inside = (f for q, f in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if any(f >= a for f in inside):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_rows():
    rng = random.Random(5)
    fixed = ["New York City", "new york", "à la carte", "a\x00b \x1cc", "x\x85y z"]
    rows = [("en", None), (None, "new york. new\nyork new\tyork"), ("en", ""), ("de", " \n.,"), ("en", "long " * 3000)]
    for _ in range(150):
        rows.append((rng.choice(["en", "en", "de", None]), "".join(rng.choice(fixed + list("abcde")) + rng.choice("    \t,.;\n") for _ in range(40))))
    return rows + rows[-5:]


def test_equals_a_count_of_all_phrases(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, n int, word_1 string").repartition(3)
    for min_count, top in ((4, 50), (1, 10_000)):
        assert_same(rows_of(collocations(docs, min_count, top)), plain_collocations(rows, min_count, top))


def test_blocks_cut_no_window(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": [r[0] for r in made_up_rows()], "text": [(r[1] or "").encode() for r in made_up_rows()]})
    every_pair = np.full(1 << 10, 2**64 - 1, np.uint64)

    def windows():
        found = Counter()
        for part in module._windows(iter([batch]), every_pair, 16):
            for row in part.to_pylist():
                found[tuple(row[c] for c in ["lang", *LEADS])] += row["n"]
        return found

    whole = windows()
    monkeypatch.setattr(module, "_BLOCK", 16)
    monkeypatch.setattr(module, "_SLICE", 50)
    assert windows() == whole and len(whole) > 1000


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_equals_its_statement(spark, sf01):
    expected = duck(sf01).execute(DOCUMENT_COLLOCATIONS_SQL).fetchall()
    assert expected
    assert_same(rows_of(document_collocations(spark, sf01)), expected)
