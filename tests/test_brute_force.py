"""Jobs without a SQL statement, checked against direct Python computations or round trips."""

from __future__ import annotations

import pyarrow.parquet as pq

from ripple.plans import cases, stocks
from ripple.sources.tables import table_path
from tests.compare import assert_same, rows_of


def test_late_corrections_by_simulation(spark, sf01):
    ticks = pq.read_table(table_path(sf01, "stock_ticks")).to_pylist()
    unique = sorted({t["tick_id"]: t for t in ticks}.values(), key=lambda t: t["tick_id"])
    size, delay, lateness = 3000, 10000, 2000
    seen_max = None
    counts: dict[tuple, list[int]] = {}
    expected = []
    for t in unique:
        wm = None if seen_max is None else seen_max - delay
        start = t["ms"] - t["ms"] % size
        end = start + size
        if wm is None or wm < end - 1:
            status = "on_time"
        elif wm < end - 1 + lateness:
            status = "late"
        else:
            status = "dropped"
        if status != "dropped":
            c = counts.setdefault((t["symbol"], start), [0, 0])
            c[0] += 1
            if status == "late":
                c[1] += 1
                expected.append((t["symbol"], start, end, t["tick_id"], c[0], c[1]))
        seen_max = t["ms"] if seen_max is None else max(seen_max, t["ms"])
    assert_same(rows_of(stocks.corrections(spark, sf01)), expected)
    final = {(s, w): (n, late) for s, w, _, _, n, late in expected}
    allowed = {(r["symbol"], r["window_start"]): (r["ticks"], r["late"]) for r in stocks.allowed_lateness(spark, sf01).collect()}
    for k, v in final.items():
        assert allowed[k] == v


def test_doc_map_round_trip(spark, sf01):
    docs = cases.doc_map(spark, sf01).collect()
    totals = {(r["dt"], r["province"]): (r["adds"], r["possible"]) for r in cases.totals_upsert(spark, sf01).collect()}
    assert len(docs) == len(totals)
    for d in docs:
        m = d["doc"]
        assert set(m) == {"dt", "province", "adds", "possible"}
        assert d["id"] == f"{m['dt']}_{m['province']}"
        assert totals[(m["dt"], m["province"])] == (int(m["adds"]), int(m["possible"]))
        assert d["adds_or_zero"] == m["adds"] and d["city_or_none"] == "none"


def test_window_function_per_window_equals_batched(spark, sf01):
    one = stocks.window_udf(spark, sf01, batched=False)
    many = stocks.window_udf(spark, sf01, batched=True)
    assert_same(rows_of(one), rows_of(many))
