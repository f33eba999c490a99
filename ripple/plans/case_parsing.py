"""Case-report lines: the shared parse step and its SQL statement.

A case line is ``dt province adds possible ms``, single-space separated. Two parse
variants exist: the full one (five fields, ``ms`` is the event time) and the
totals one (four fields suffice; ``ms`` is not read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.numbers import decimal_digit_map
from ripple.functions.text import jvm_trim, split_fields
from ripple.operators.records import OK, FieldSpec, parse_delimited
from ripple.session import use_utc
from ripple.sources.tables import read_table

CASE_FIELDS = [
    FieldSpec("dt"),
    FieldSpec("province"),
    FieldSpec("adds", "int"),
    FieldSpec("possible", "int"),
    FieldSpec("ms", "bigint"),
]


def parse_case_lines(lines: DataFrame, *, with_time: bool = True) -> DataFrame:
    """Parse case lines into ``status, dt, province, adds, possible[, ms]``; keeps input columns."""
    fields = CASE_FIELDS if with_time else CASE_FIELDS[:4]
    return parse_delimited(lines, "line", fields)


def adds_text(line: str = "line") -> F.Column:
    """The adds field exactly as sent, after trimming (``'+2'`` stays ``'+2'``)."""
    return jvm_trim(F.get(split_fields(jvm_trim(F.col(line))), 2))


def case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw case-report lines with their arrival order and time."""
    use_utc(spark)
    return read_table(spark, data_dir, "case_lines")


def parsed_ok(spark: SparkSession, data_dir: str, *, with_time: bool = True) -> DataFrame:
    """Parsed lines with status ok only; the rejected ones belong to the quarantine."""
    parsed = parse_case_lines(case_lines(spark, data_dir), with_time=with_time)
    return parsed.where(F.col("status") == OK)


def _sql_parse(with_time: bool) -> str:
    src, dst = decimal_digit_map()
    trim = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

    def fld(i: int) -> str:
        return f"regexp_replace(parts[{i + 1}], {trim}, '', 'g')"

    def num(i: int, t: str) -> str:
        folded = f"translate({fld(i)}, '{src}', '{dst}')"
        return f"CASE WHEN regexp_full_match({folded}, '[+-]?[0-9]+') THEN TRY_CAST({folded} AS {t}) END"

    n = 5 if with_time else 4
    cols = {"dt": fld(0), "province": fld(1), "adds": num(2, "INTEGER"), "possible": num(3, "INTEGER")}
    if with_time:
        cols["ms"] = num(4, "BIGINT")
    checks = " AND ".join([f"len(parts) >= {n}"] + [f"{k} IS NOT NULL" for k in cols if k not in ("dt", "province")])
    select = ",\n  ".join(f"CASE WHEN ok THEN {k} END AS {k}" for k in cols)
    inner = ",\n    ".join(f"{c} AS {k}" for k, c in cols.items())
    return f"""
SELECT seq, arrived_at, line, adds_text, CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status,
  {select}
FROM (
  SELECT *, coalesce({checks}, false) AS ok FROM (
    SELECT seq, arrived_at, line, parts, {fld(2)} AS adds_text,
    {inner}
    FROM (
      SELECT seq, arrived_at, line, string_split(regexp_replace(line, {trim}, '', 'g'), ' ') AS parts
      FROM case_lines WHERE regexp_replace(line, {trim}, '', 'g') <> ''
    )
  )
)"""


# DuckDB statement of the full parse (five fields, ms read), over a view named case_lines.
PARSED_CASE_LINES_SQL = _sql_parse(True)
# DuckDB statement of the totals parse (four fields suffice).
PARSED_CASE_TOTAL_LINES_SQL = _sql_parse(False)
