"""Ordered three-stage pattern matching: every ``a`` before ``b`` before ``c`` within a key.

The pattern is ``begin(a).followedByAny(b).followedByAny(c)``: other events may lie
between the stages and every combination is a match, so the result is inherently a
set of combinations. The plan keeps the intermediate small before producing it:

1. Stage events are filtered by exact name (never a cross product of all events).
2. ``b`` events are kept only when some ``a`` of the key comes before them, and ``c``
   events only when some kept ``b`` comes before them; both tests compare with a
   per-key minimum (an aggregate), so no pairs are formed for events that cannot
   complete a match.
3. Pairs ``(b, c)`` are joined on the key with ``b < c``, then ``a`` is joined with
   ``a < b`` (and the optional ``within`` bound between ``a`` and ``c``).

All joins are equi-joins on the key with a range condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _before(left: list[Column], right: list[Column]) -> Column:
    """Lexicographic ``left < right`` over equal-length column lists."""
    cond = F.lit(False)
    eq = F.lit(True)
    for lc, rc in zip(left, right):
        cond = cond | (eq & (lc < rc))
        eq = eq & (lc == rc)
    return cond


def ordered_triples(
    events: DataFrame,
    keys: list[str],
    order: list[str],
    name_col: str,
    stages: tuple[str, str, str],
    carry: list[str],
    *,
    within: tuple[str, int] | None = None,
) -> DataFrame:
    """All ``(a, b, c)`` of one key with names ``stages`` in strictly increasing ``order``.

    Output: the key columns and ``a_<col>``, ``b_<col>``, ``c_<col>`` for every column
    of ``carry``. ``within=(time_col, ms)`` keeps matches whose ``c`` is at most ``ms``
    after ``a`` on ``time_col``.
    """
    cols = list(dict.fromkeys(order + carry + ([within[0]] if within else [])))

    def stage(name: str, prefix: str) -> DataFrame:
        s = events.where(F.col(name_col) == F.lit(name))
        return s.select(*[F.col(k) for k in keys], *[F.col(c).alias(f"{prefix}_{c}") for c in cols])

    a, b, c = stage(stages[0], "a"), stage(stages[1], "b"), stage(stages[2], "c")
    ord_a = [F.col(f"a_{o}") for o in order]
    ord_b = [F.col(f"b_{o}") for o in order]
    ord_c = [F.col(f"c_{o}") for o in order]

    first_a = a.groupBy(*keys).agg(F.min(F.struct(*ord_a)).alias("_first_a"))
    b = b.join(first_a, keys).where(_before([F.col(f"_first_a.a_{o}") for o in order], ord_b)).drop("_first_a")
    first_b = b.groupBy(*keys).agg(F.min(F.struct(*ord_b)).alias("_first_b"))
    c = c.join(first_b, keys).where(_before([F.col(f"_first_b.b_{o}") for o in order], ord_c)).drop("_first_b")

    bc = b.join(c, keys).where(_before(ord_b, ord_c))
    abc = a.join(bc, keys).where(_before(ord_a, ord_b))
    if within:
        t, ms = within
        abc = abc.where(F.col(f"c_{t}") - F.col(f"a_{t}") <= ms)
    return abc.select(*keys, *[F.col(f"{p}_{c}") for p in ("a", "b", "c") for c in carry])
