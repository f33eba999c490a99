"""Tables from literal rows or a local collection, always with a declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A table of the given rows; the schema is declared, never inferred."""
    return spark.createDataFrame(list(rows), schema=schema, verifySchema=True)
