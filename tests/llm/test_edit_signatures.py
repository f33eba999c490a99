"""Order min-hash signatures against a direct computation."""

import random

import xxhash
from pyspark.sql import functions as F

from ripple.llm.edit_signatures import BINS, likeness, with_signature

MASK = 2**64 - 1


def chained(*values):
    """Spark's ``xxhash64`` of several columns: each value is hashed with the last result as seed; nulls are skipped."""
    seed = 42
    for v in values:
        if v is not None:
            data = v.encode() if isinstance(v, str) else v.to_bytes(4 if isinstance(v, int) and v < 2**20 else 8, "little")
            seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def plain_signature(text):
    words = (text or "").split()
    pairs = list(zip(words, words[1:])) or [(w, None) for w in words]
    seen, members = {}, []
    for at, pair in enumerate(pairs):
        high = chained(*pair) >> 30 << 30
        n = seen[high] = seen.get(high, -1) + 1
        members.append(((chained(high, n - 1) >> 30 << 30) if n else high, at))
    out = []
    for number in range(BINS):
        own = sorted(m for m in members if m[0] >> 59 == number)[:2]
        value = chained(*(h for h, _ in sorted(own, key=lambda m: m[1]))) if own else None
        out.append(" " * 8 if value is None else f"{value:016x}"[-8:])
    return "".join(out)


def test_signatures_equal_the_direct_computation(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "a b", "a a a a a a", "x y " * 300]
    texts += [" ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 400))) for _ in range(40)]
    texts += [" ".join(str(rng.random()) for _ in range(n)) for n in (3, 40, 900)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, mark int")
    got = {r.doc_id: r.mark for r in with_signature(docs, "mark", "text").collect()}
    assert got == {i: plain_signature(t) for i, t in enumerate(texts)}
    assert with_signature(docs.limit(0), "mark", "text").count() == 0


def test_likeness_falls_with_edits_and_reordering(spark):
    words = [str(random.Random(9).random())[2:8] + str(i) for i in range(600)]
    rows = [("same", words), ("few edits", [w + "z" * (i % 30 == 0) for i, w in enumerate(words)]), ("half new", words[:300] + [w + "x" for w in words[300:]]),
            ("other", [w + "y" for w in words])]
    docs = spark.createDataFrame([(n, " ".join(words), " ".join(w)) for n, w in rows], "name string, a string, b string")
    marked = with_signature(with_signature(docs, "x", "a"), "y", "b")
    near = {r.name: r.near for r in marked.select("name", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert near["same"] == 1.0 > near["few edits"] > near["half new"] > near["other"] == 0.0
