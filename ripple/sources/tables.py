"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

Schemas are always declared, never inferred: a job fails at the scan when a table
changes shape instead of computing on the wrong types. Reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # user-behaviour topic as delivered by the message bus
    "behavior_topic": T.StructType([
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.StringType()),
    ]),
    # daily case reports, one text line each
    "case_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    # body-temperature readings
    "temp_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("uid", T.IntegerType()),
        T.StructField("uname", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("ms", T.LongType()),
        T.StructField("location", T.StringType()),
    ]),
    # price ticks
    "stock_ticks": T.StructType([
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ms", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]),
    # typed events for sequence matching
    "pattern_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("ms", T.LongType()),
    ]),
    # person records
    "members": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("address", T.StringType()),
    ]),
    # code to label dictionary
    "code_labels": T.StructType([
        T.StructField("line_no", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]),
    # updates to the code dictionary
    "code_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]),
    # rows of a relational table of city counts
    "city_stats": T.StructType([
        T.StructField("ct", T.IntegerType()),
        T.StructField("provincename", T.StringType()),
        T.StructField("cityname", T.StringType()),
    ]),
    # free-text lines
    "text_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
