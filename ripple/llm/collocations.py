"""Collocations: word sequences that stand together far more often than their parts would by chance.

Every word occurrence opens exactly one window: the word and its next four, padded where the piece of
text ends. Only these longest windows are counted; Spark's ``ROLLUP`` then sums them over ever shorter
prefixes, which gives the exact count of every shorter phrase as well, and of all words of a language.

A phrase can only be frequent if each two neighbours in it are. A first pass therefore counts neighbours,
and windows are padded from the first rare pair on. The set of frequent pairs is held as a table of bits: a pair
that shares its bit with another one makes a window longer than needed, and never loses a phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.batches import documents, map_batches, record_batch, text_bytes
from ripple.session import materialize

LONGEST = 5  # words in a window
LEADS = [f"word_{i}" for i in range(1, LONGEST + 1)]
SEPARATORS = b".,;:!?\n\v\f\r"  # a phrase never reaches across one of these
MAX_PAIR_BITS = 28  # the table of frequent pairs takes at most 2^28 bits (32 MB), whatever the corpus

_BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
_FOLD = bytes.maketrans(SEPARATORS, _BREAK * len(SEPARATORS))
_BLOCK = 1 << 20  # words numbered at a time
_SLICE = 1 << 22  # bytes of one text split at a time
_GAP = re.compile(rb"[ \t\xff]")


class _Words:
    """Numbers for the words of a block, apart for each language; 0 is the break between pieces."""

    def __init__(self) -> None:
        self.words: list[bytes | None] = [None]
        self.langs: list[str | None] = [None]
        self._known: dict[str | None, dict[bytes, int]] = {}

    def numbers(self, lang: str | None, tokens: list[bytes]) -> np.ndarray:
        known = self._known.setdefault(lang, {_BREAK: 0})
        for word in set(tokens).difference(known):
            known[word] = len(self.words)
            self.words.append(word)
            self.langs.append(lang)
        return np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))


def _slices(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _SLICE)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, np.ndarray, int]]:
    """``(words, ids, starts)``: the word stream in blocks; windows open at the first ``starts`` ids.

    The rest of a block is repeated at the head of the next, so that its windows are whole there.
    """
    words, runs, held = _Words(), [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in _slices(text.as_py().lower().translate(_FOLD) + _BREAK):
                runs.append(words.numbers(lang, part.replace(_BREAK, b" \xff ").split()))
                held += len(runs[-1])
                if held >= _BLOCK:
                    ids = np.concatenate(runs)
                    yield words, ids, len(ids) - LONGEST + 1
                    rest = [(words.langs[i], words.words[i] or _BREAK) for i in ids[1 - LONGEST:].tolist()]
                    words = _Words()
                    runs, held = [words.numbers(lang, [word]) for lang, word in rest], len(rest)
    if held:
        ids = np.concatenate(runs)
        yield words, ids, len(ids)


def _pair_keys(words: _Words, ids: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word with its successor."""
    seeds = {lang: xxhash.xxh32_intdigest(lang or "") for lang in set(words.langs)}
    hashes = np.fromiter((xxhash.xxh64_intdigest(w or b"", seeds[lang]) for w, lang in zip(words.words, words.langs)),
                         np.uint64, len(words.words))
    return (hashes[ids[:-1]] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[ids[1:]]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, ids, starts in _blocks(batches):
        inside = ((ids[:-1] > 0) & (ids[1:] > 0))[:starts]
        pairs, counts = np.unique(_pair_keys(words, ids)[:starts][inside], return_counts=True)
        yield record_batch(pair=pairs.view(np.int64), n=counts)


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(first, count)`` of every distinct row of the columns."""
    key = columns[0]
    for column in columns[1:]:
        key = np.unique(key, return_inverse=True)[1] << 32 | column
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def _windows(batches: Iterator[pa.RecordBatch], table: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    for words, ids, starts in _blocks(batches):
        cells = _pair_keys(words, ids) >> np.uint64(64 - bits)
        joined = (ids[:-1] > 0) & (ids[1:] > 0) & (table[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)
        joined = np.concatenate([joined, np.zeros(LONGEST, bool)])
        padded = np.concatenate([ids, np.zeros(LONGEST, np.int64)])
        opens = np.flatnonzero(ids[:starts])
        leads, going = [ids[opens]], np.ones(len(opens), bool)
        for ahead in range(1, LONGEST):
            going = going & joined[opens + ahead - 1]
            leads.append(np.where(going, padded[opens + ahead], 0))
        first, counts = _distinct(leads)
        text = pa.array(words.words, pa.binary()).cast(pa.string())
        yield record_batch(lang=pa.array(words.langs, pa.string()).take(pa.array(leads[0][first])),
                           **{name: text.take(pa.array(lead[first])) for name, lead in zip(LEADS, leads)}, n=counts)


def _frequent_pairs(texts: DataFrame, min_count: int) -> tuple[np.ndarray, int]:
    """A table of bits in which every pair that occurs ``min_count`` times has its bit set, and its size as a power of two."""
    counted = map_batches(texts, _pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent = materialize(counted.where(F.col("n") >= min_count).select("pair"), "frequent-pairs")
    bits = min(MAX_PAIR_BITS, max(16, (16 * frequent.count()).bit_length()))
    cell = F.shiftrightunsigned("pair", 64 - bits)
    rows = frequent.groupBy(F.shiftright(cell, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned(pair, {64 - bits}) & 63)))").alias("set"))
    found = rows.toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[found["at"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    return table, bits


def phrase_counts(docs: DataFrame, min_count: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, words, count)``: every phrase of one to five words that occurs ``min_count`` times, with exact counts.

    The row of a language without words holds the number of all its words, rare ones included.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), text_bytes(text).alias("text"))
    table, bits = _frequent_pairs(texts, min_count)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    windows = map_batches(texts, lambda b: _windows(b, shared.value, bits),
                          f"lang string, {', '.join(f'{name} string' for name in LEADS)}, n long")
    longest = windows.groupBy("lang", *LEADS).agg(F.sum("n").alias("n"))
    # a rolled-up column adds a bit to the grouping id; the total over all languages has every bit
    prefixes = longest.rollup("lang", *LEADS).agg(F.sum("n").alias("count"), F.grouping_id().alias("rolled"))
    words = F.array_compact(F.array(*LEADS))
    length = LONGEST - F.bit_count("rolled")
    whole = prefixes.where((length >= 0) & (F.size(words) == length) & ((F.col("count") >= min_count) | (length == 0)))
    return whole.select("lang", words.alias("words"), "count")


def _ranked(phrases: DataFrame, top: int, *within: Column | str) -> DataFrame:
    order = Window.partitionBy("lang", *within).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the strongest phrases of two to five words of each language.

    A phrase with count ``a`` is cut in two at every place; with the counts ``l`` and ``r`` of its parts and ``n``
    words in all, a cut scores ``floor(1000 * a * n / (l * r))``. The lowest cut counts, ties to the first. Phrases that
    never occur outside one longer phrase are left out. Ties in rank go to the larger count, then to the smaller text.

    A null language is ``und``; null and empty texts hold no words; repeated rows count again. No rows give no rows,
    and further columns of ``docs`` are ignored.
    """
    counts = materialize(phrase_counts(docs, min_count, text, lang), "phrases")
    size = F.size("words")
    phrases = counts.where(size > 1)
    # a phrase that is as frequent as one with a word more, in front or behind, only occurs inside that one
    longer = phrases.where(size > 2).select("lang", "count", F.explode(F.array(
        F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"))
    kept = phrases.join(longer, ["lang", "words", "count"], "left_anti")
    cuts = kept.select("lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.expr("slice(words, 1, cut)").alias("left"), F.expr("slice(words, cut + 1, size(words) - cut)").alias("right"))
    parts = cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("count").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("words").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    totals = counts.where(size == 0).select("lang", F.col("count").alias("n"))
    exact = "(cast(1000 * a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)"
    scored = parts.join(totals, "lang").withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    named = lowest.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "lowest.l", "lowest.r", "n", "lowest.score")
    # a first choice inside slices of a language, so that no task ranks all phrases of a large one
    sliced = _ranked(named, top, F.pmod(F.hash("phrase"), F.lit(256)))
    return _ranked(sliced, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations(documents(spark, folder))


# DuckDB statement of the same result, counting every phrase length separately.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
split AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces),
sizes AS (SELECT unnest(range(1, 6)) AS size),
phrases AS (
  SELECT lang, words, size, count(*) AS f FROM (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM split, sizes WHERE len(words) >= size)
  GROUP BY ALL HAVING count(*) >= 100),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
cuts AS (
  SELECT p.lang, p.words, p.f AS a, x.f AS l, y.f AS r, n, k,
    (1000::HUGEINT * p.f * n) // (x.f::HUGEINT * y.f) AS score
  FROM (SELECT *, unnest(range(1, size)) AS k FROM phrases WHERE size > 1) p JOIN totals t ON t.lang = p.lang
  JOIN phrases x ON x.lang = p.lang AND x.words = p.words[1:k] JOIN phrases y ON y.lang = p.lang AND y.words = p.words[k + 1:]),
lowest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1),
inner_parts AS (
  SELECT lang, f, unnest(flatten(list_transform(range(2, size), lambda s: list_transform(range(1, size - s + 2), lambda i: words[i:i + s - 1])))) AS words
  FROM phrases WHERE size > 2)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM lowest WHERE NOT EXISTS (
  SELECT 1 FROM inner_parts i WHERE i.lang = lowest.lang AND i.words = lowest.words AND i.f >= lowest.a))
QUALIFY rank <= 2000
"""
