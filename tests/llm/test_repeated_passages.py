"""Removal of repeated windows against a plain count of all windows."""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ripple.llm.batches import record_batch
from ripple.llm.repeated_passages import _candidates, remove_repeated_passages, sliding, window_hashes

WORD = r"[^\x20\x09-\x0D]+"


def plain_removal(texts, size):
    split = [re.findall(WORD, t or "") for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - size + 1) if count[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]))
    return out


def test_window_hashes_and_extremes():
    words = np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64)
    base = np.uint64(0x9E3779B97F4A7C15)
    for size in (1, 2, 5, 35, 50):
        got = window_hashes(words, size, base)
        plain = [sum(int(w) * int(base) ** (size - 1 - k) for k, w in enumerate(words[i:i + size])) % 2**64 for i in range(51 - size)]
        assert got.tolist() == plain
        assert sliding(np.minimum, words, size).tolist() == [min(words[i:i + size]) for i in range(51 - size)]


def test_removal_equals_the_plain_count(spark):
    rng = random.Random(5)
    shared = [" ".join(rng.choices("abcdefgh", k=n)) for n in (6, 7, 9, 30)]
    texts = [None, "", "a b", "x " * 40, " ".join("pq" * 12), shared[3], shared[3], shared[3].replace(" ", "\n")]
    for _ in range(120):
        own = [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(12))]
        own.insert(rng.randrange(len(own) + 1), rng.choice(shared))
        texts.append(rng.choice(["", "\n ", ""]) + rng.choice([" ", "\t", "\r\n"]).join(own))
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(5)
    for size in (2, 7):
        rows = {r.doc_id: r for r in remove_repeated_passages(docs, size=size, sketch_bits=20).collect()}
        for i, (n_words, n_removed, kept) in enumerate(plain_removal(texts, size)):
            assert (rows[i].n_words, rows[i].n_removed) == (n_words, n_removed), texts[i]
            assert re.findall(WORD, rows[i].text or "") == kept
        assert rows[0].text is None
        untouched = [i for i in rows if not rows[i].n_removed]
        assert all(rows[i].text == texts[i] for i in untouched)


def test_repeated_rows_are_copies_and_no_rows_give_none(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + "x")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(1, 40), (1, 40), (2, 39)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_memory_does_not_follow_the_size_of_a_batch():
    # made-up words
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)).encode() for _ in range(1500)]
    batch = record_batch(document=np.arange(len(texts)), text=pa.array(texts))
    nothing_repeated = SimpleNamespace(value=np.zeros((2, 1 << 17), np.uint8))
    peaks = []
    for rows in (500, 1500):
        tracemalloc.start()
        assert not list(_candidates(iter([batch.slice(0, rows)]), 35, 20, nothing_repeated))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]
