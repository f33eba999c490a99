"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ripple.llm.near_duplicates import near_duplicate_groups, simhash, spanning_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                x, y = sorted((root(i), root(j)))
                label[y] = x
    return [root(i) for i in range(len(prints))]


@given(st.text(alphabet="aB é\t\n\x1c\x85x", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert simhash(text.encode()) == plain_fingerprint(text)


@settings(max_examples=50)
@given(st.lists(st.integers(0, 2**12 - 1), unique=True, max_size=40))
def test_spanning_links_connect_what_all_pairs_connect(values):
    prints = np.array(values, np.uint64)
    label = list(range(len(values)))
    for one, others in spanning_links(prints, 3):
        for other in others.tolist():
            old, new = label[other], label[one]
            label = [new if x == old else x for x in label]
    expected = plain_components(values, 3)
    assert all((label[i] == label[j]) == (expected[i] == expected[j]) for i in range(len(values)) for j in range(i))


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \n\t", "one", "ONE", "two words"]
    for _ in range(30):
        base = rng.choices(words, k=rng.choice([5, 200, 400]))
        texts.append(" ".join(base))
        for _ in range(3):
            base = list(base)
            base[rng.randrange(len(base))] = "edit"
            texts.append("  ".join(base))
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    for max_bits in (1, 3):
        got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in near_duplicate_groups(docs, max_bits=max_bits).collect()}
        prints = [plain_fingerprint(t or "") for t in texts]
        expected = plain_components(prints, max_bits)
        assert got == {i * 3 + 1: (prints[i], expected[i] * 3 + 1) for i in range(len(texts))}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (None, "lone")], "doc_id long, text string")
    by_row = [(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()]
    assert sorted(by_row, key=str) == sorted([(2, 2), (2, 2), (None, 2), (None, None)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
