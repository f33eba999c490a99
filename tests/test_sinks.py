"""Keyed sinks replace by key: writing the same batch twice leaves them unchanged."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from ripple.plans import cases
from ripple.sinks.keyed import DirectoryIndex, DirectoryKeyValueStore, write_documents, write_key_values
from tests.compare import assert_same, rows_of

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_key_values_and_documents_replace(spark, sf001, scratch):
    totals = cases.totals_upsert(spark, sf001)
    kv, ix = os.path.join(scratch, "kv"), os.path.join(scratch, "ix")
    key = F.concat_ws("_", "dt", "province")
    for _ in range(2):
        write_key_values(totals, key, F.col("adds").cast("string"), lambda: DirectoryKeyValueStore(kv))
        write_documents(totals.select("dt", "province", F.col("adds").cast("string").alias("adds")), key,
                        ["dt", "province", "adds"], lambda: DirectoryIndex(ix))
    expected = [(f"{r['dt']}_{r['province']}", str(r["adds"])) for r in totals.collect()]
    assert_same(DirectoryKeyValueStore(kv).items(), expected)
    assert len(DirectoryIndex(ix).documents()) == len(expected)
