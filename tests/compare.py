"""Order-insensitive comparison of a Spark result with rows from DuckDB or literals."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, Decimal):
        return (1, round(float(v), 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, dict):
        return (1, tuple(sorted(v.items())))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return (1, int(v))
    return (1, v)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    return a == b


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not same_rows(actual, expected):
        a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
        b = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")
