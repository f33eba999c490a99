"""Delimited text records to typed rows, with a status instead of an exception.

A record parser on the JVM throws on a bad line and takes the job down. Here every
non-blank line yields one row with ``status`` ``ok`` or ``rejected``; rejected rows
carry null fields and go to a quarantine output, ok rows go on. Parsing is a pure
projection (no shuffle), so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions.numbers import parse_integer
from ripple.functions.text import jvm_trim, split_fields

OK = "ok"
REJECTED = "rejected"


@dataclass(frozen=True)
class FieldSpec:
    """One positional field: its output name and type (``string``, ``int``, ``bigint``)."""

    name: str
    type_name: str = "string"


def parse_delimited(df: DataFrame, line_col: str, fields: list[FieldSpec], *, keep_line: bool = True) -> DataFrame:
    """Parse space-delimited records by the JVM rules.

    The line is trimmed of characters up to U+0020, blank lines are skipped, the rest
    is split at every single space (runs of spaces give empty fields) and each field is
    trimmed the same way. Field ``i`` of ``fields`` is read from position ``i``; fields
    beyond them are ignored. A line with too few fields, or a numeric field that is not
    ``[+-]digits`` within range, is rejected.
    """
    # Trimmed line and fields come out of generators (one row in, one row out), so a
    # later filter on the status stays above them and every line is split and every
    # field parsed exactly once; as plain projections the optimizer would copy the
    # split and the casts into each filter that mentions the status.
    trimmed = jvm_trim(F.col(line_col))
    staged = df.select(
        "*", F.inline(F.array(F.struct(trimmed.alias("_ripple_trimmed"), split_fields(trimmed).alias("_ripple_parts"))))
    ).where(F.col("_ripple_trimmed") != "")
    parsed: dict[str, Column] = {}
    for i, spec in enumerate(fields):
        raw = jvm_trim(F.get(F.col("_ripple_parts"), i))
        parsed[spec.name] = raw if spec.type_name == "string" else parse_integer(raw, spec.type_name)
    staged = staged.select("*", F.inline(F.array(F.struct(*[v.alias(f"_ripple_f_{k}") for k, v in parsed.items()]))))
    valid = F.size("_ripple_parts") >= len(fields)
    for spec in fields:
        if spec.type_name != "string":
            valid = valid & F.col(f"_ripple_f_{spec.name}").isNotNull()
    out = staged.withColumn("_ripple_valid", F.coalesce(valid, F.lit(False)))
    out = out.withColumn("status", F.when(F.col("_ripple_valid"), F.lit(OK)).otherwise(F.lit(REJECTED)))
    out = out.withColumns({k: F.when(F.col("_ripple_valid"), F.col(f"_ripple_f_{k}")) for k in parsed})
    drop = ["_ripple_trimmed", "_ripple_parts", "_ripple_valid"] + [f"_ripple_f_{k}" for k in parsed]
    if not keep_line:
        drop.append(line_col)
    return out.drop(*drop)
