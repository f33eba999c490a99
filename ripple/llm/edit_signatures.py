"""Fingerprints whose likeness follows edit distance: order min-hash over words.

Every pair of neighbouring words is numbered by how often the text had it before, hashed, and dealt to one of
``BINS`` bins by its hash. A bin keeps its two smallest members, puts them back into text order and
hashes that tuple. Two texts agree in a bin only if they share its smallest members in the same order, so moved
and replaced passages both lower the likeness. All work is done by column expressions, linear in the text
but for two sorts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
_POSITION_BITS = 30
_DIGITS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _high(value: Column) -> Column:
    """A hash's upper bits with room for a position below them."""
    return F.shiftleft(F.shiftright(value, _POSITION_BITS), _POSITION_BITS)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 59).cast("int")


def _renumbered(again: Column) -> Column:
    """New hashes for second and later occurrences, which come sorted by hash and position."""
    starts = F.filter(F.transform(again, lambda x, i: F.when((i == 0) | (_high(x) != _high(F.get(again, i - 1))), i).otherwise(-1)), lambda i: i >= 0)
    runs = _let(starts, lambda at: F.transform(at, lambda start, k: F.transform(
        F.slice(again, start + 1, F.coalesce(F.get(at, k + 1), F.size(again)) - start),
        lambda x, n: _high(F.xxhash64(_high(x), n)).bitwiseOR(_position(x).cast("long")))))
    return F.flatten(runs)


def _tuples(kept: Column) -> Column:
    """Bin and digest of each bin's one or two members, in text order."""
    firsts = F.filter(F.transform(kept, lambda x, i: F.when((i == 0) | (_bin(x) != _bin(F.get(kept, i - 1))), i).otherwise(-1)), lambda i: i >= 0)

    def digest(i: Column) -> Column:
        one, two = F.get(kept, i), F.get(kept, i + 1)
        both = two.isNotNull() & (_bin(one) == _bin(two))
        later = both & (_position(two) < _position(one))
        value = F.when(later, F.xxhash64(_high(two), _high(one))).when(both, F.xxhash64(_high(one), _high(two))).otherwise(F.xxhash64(_high(one)))
        return F.struct(_bin(one).alias("bin"), F.right(F.lpad(F.lower(F.hex(value)), F.lit(16), F.lit("0")), F.lit(_DIGITS)).alias("digits"))

    return F.transform(firsts, digest)


def with_signature(docs: DataFrame, name: str, text: str) -> DataFrame:
    """``docs`` with the signature of the column ``text`` under ``name``, which is replaced if it exists.

    A signature is ``BINS`` groups of eight hex digits; a bin without members is blank. Texts are read as
    words, case and all; a text of one word uses that word in place of pairs, and null counts as empty.
    """
    # each step is a column of its own, so that none is computed twice
    docs = docs.withColumn("_words", F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), ""))
    pairs = F.transform("_words", lambda a, i: _high(F.xxhash64(a, F.get("_words", i + 1))).bitwiseOR(i.cast("long")))
    docs = docs.withColumn("_pairs", F.sort_array(F.slice(pairs, 1, F.greatest(F.least(F.size("_words"), F.lit(1)), F.size("_words") - 1))))
    docs = docs.withColumn("_again", F.filter("_pairs", lambda x, i: (i > 0) & (_high(x) == _high(F.get("_pairs", i - 1)))))
    # later occurrences stand between first ones, so a bin's two smallest may be that much further on
    docs = docs.withColumn("_reach", F.size("_again") + 2)
    first = F.filter("_pairs", lambda x, i: ((i < F.col("_reach")) | (F.shiftright(x, 59) != F.shiftright(F.get("_pairs", i - F.col("_reach")), 59)))
                     & ((i == 0) | (_high(x) != _high(F.get("_pairs", i - 1)))))
    docs = docs.withColumn("_members", F.sort_array(F.concat(first, _renumbered(F.col("_again")))))
    smallest = F.filter("_members", lambda x, i: (i < 2) | (_bin(x) != _bin(F.get("_members", i - 2))))
    filled = _let(smallest, _tuples)
    by_bin = _let(filled, lambda f: F.map_from_arrays(F.transform(f, lambda x: x["bin"]), F.transform(f, lambda x: x["digits"])))
    digits = _let(by_bin, lambda m: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(F.element_at(m, b), F.lit(" " * _DIGITS))), ""))
    return docs.withColumn(name, digits).drop("_words", "_pairs", "_again", "_reach", "_members")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either signature fills, from 0 to 1; two empty signatures are alike."""
    bins = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.struct(
        F.substring(a, i * _DIGITS + 1, F.lit(_DIGITS)).alias("a"), F.substring(b, i * _DIGITS + 1, F.lit(_DIGITS)).alias("b")))
    filled = F.filter(bins, lambda x: (F.trim(x["a"]) != "") | (F.trim(x["b"]) != ""))
    equal = _let(filled, lambda f: F.size(F.filter(f, lambda x: x["a"] == x["b"])) / F.nullif(F.size(f), F.lit(0)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(equal, F.lit(1.0)))

