"""String rules of JVM record parsers, as Spark column expressions.

Line-oriented jobs trim, split and measure text the way ``String.trim`` and
``String.split(" ")`` do on the JVM. Spark's own ``trim`` strips spaces only and its
``split`` keeps trailing empty tokens, so these helpers restate the JVM rules with
built-in expressions; everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that String.trim removes: every code point up to and including U+0020.
_CONTROL_OR_SPACE = "".join(chr(i) for i in range(0x21))


def jvm_trim(col: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (space, tab, CR, controls).

    Other Unicode spaces such as U+3000 are kept, as on the JVM. ``btrim`` with an
    explicit character set does this without a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_CONTROL_OR_SPACE))


def jvm_split_space(col: Column | str) -> Column:
    """Split at every single space U+0020 and drop trailing empty tokens.

    Leading and inner empty tokens stay; ``""`` gives ``[""]`` and a line of spaces
    only gives ``[]``. Tabs and other whitespace are ordinary characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, " +$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def split_fields(col: Column | str) -> Column:
    """Split an already trimmed record at every single space, keeping all fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based) of an array, null when the array is shorter."""
    return F.get(fields, i)


def first_word(col: Column | str) -> Column:
    """Text up to the first space U+0020, or all of it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)


def ends_with_any(col: Column | str, suffixes: list[str]) -> Column:
    """True when the text ends with one of the suffixes; false for empty text."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | c.endswith(s)
    return cond

