"""Strict number parsing and JVM integer arithmetic as column expressions.

A JVM record parser reads integers with ``toInt``/``toLong``: an optional sign
followed by decimal digits of any script, within the type's range. Anything else
(``1.5``, ``x3``, ``NaN``, an empty field) is a bad number. Spark's casts accept
other forms under some settings and reject non-ASCII digits, so parsing is spelled
out here and does not depend on the session's ANSI setting.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and the ASCII digit of the same value.

    Built from the Unicode database by rule, so ``translate`` can fold any script's
    digits to ASCII before a cast.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Fold all Unicode decimal digits to ASCII ones."""
    src, dst = decimal_digit_map()
    return F.translate(col, src, dst)


def parse_integer(col: Column, type_name: str = "int") -> Column:
    """Parse ``[+-]digits`` into ``int`` or ``bigint``; null when malformed or out of range.

    ASCII input (the common case) is checked and cast directly; only text with other
    characters is folded through the digit map first.
    """
    pattern = "^[+-]?[0-9]+$"
    folded = ascii_digits(col)
    return (
        F.when(col.rlike(pattern), col.try_cast(type_name))
        .when(folded.rlike(pattern), folded.try_cast(type_name))
    )


def trunc_div(a: str, b: str) -> Column:
    """``a div b`` on integer columns, truncated toward zero as on the JVM; null when b is 0.

    Takes column names because Spark exposes integral division only in SQL.
    """
    return F.expr(f"CASE WHEN `{b}` = 0 THEN NULL ELSE `{a}` div `{b}` END")
