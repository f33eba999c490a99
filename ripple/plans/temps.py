"""Temperature-reading jobs: cleaning, routing by the normal band, unions and watermarks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.text import jvm_trim
from ripple.operators.watermark import punctuated_watermark
from ripple.session import ship_package, use_utc
from ripple.sources.tables import read_table

NORMAL_LOW, NORMAL_HIGH = 36.0, 37.8  # normal body temperature band, both ends included
NORMAL, ABNORMAL = "normal", "abnormal"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature readings."""
    use_utc(spark)
    return read_table(spark, data_dir, "temp_readings")


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean record per reading: trimmed name and place, and the reading time as a timestamp."""
    r = readings(spark, data_dir)
    return r.select(
        "seq", "uid", jvm_trim("uname").alias("uname"), "temp",
        F.timestamp_millis("ms").alias("ts"), jvm_trim("location").alias("location"),
    )


TEMP_PROJECT_SQL = r"""
SELECT seq, uid, regexp_replace(uname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS uname, temp,
  make_timestamp(ms * 1000) AS ts, regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS location
FROM temp_readings
"""


def with_route(df: DataFrame) -> DataFrame:
    """Label each reading normal inside the band, abnormal otherwise (a null temperature included)."""
    normal = F.coalesce(F.col("temp").between(NORMAL_LOW, NORMAL_HIGH), F.lit(False))
    return df.withColumn("route", F.when(normal, F.lit(NORMAL)).otherwise(F.lit(ABNORMAL)))


def split_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its route, ``normal`` or ``abnormal``."""
    return with_route(readings(spark, data_dir)).select("seq", "uid", "temp", "route")


def route_outputs(routed: DataFrame) -> dict[str, DataFrame]:
    """One output per route; together they partition the input."""
    return {name: routed.where(F.col("route") == name) for name in (NORMAL, ABNORMAL)}


TEMP_SPLIT_ROUTE_SQL = """
SELECT seq, uid, temp, CASE WHEN coalesce(temp BETWEEN 36.0 AND 37.8, false) THEN 'normal' ELSE 'abnormal' END AS route
FROM temp_readings
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal route, abnormal route and the normal route again, duplicates kept."""
    outs = route_outputs(split_route(spark, data_dir))
    return outs[NORMAL].unionByName(outs[ABNORMAL]).unionByName(outs[NORMAL])


TEMP_UNION_ALL_SQL = f"""
SELECT * FROM ({TEMP_SPLIT_ROUTE_SQL}) WHERE route = 'normal'
UNION ALL SELECT * FROM ({TEMP_SPLIT_ROUTE_SQL}) WHERE route = 'abnormal'
UNION ALL SELECT * FROM ({TEMP_SPLIT_ROUTE_SQL}) WHERE route = 'normal'
"""

# Message prefixes of the two routes: "normal traveller id:", "name:", "abnormal traveller id:", "temperature:".
NORMAL_PREFIX, NAME_LABEL, ABNORMAL_PREFIX, TEMP_LABEL = "正常旅客id:", " 姓名:", "异常旅客id:", " 温度:"


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map both routes to one message type, each with its own format, and merge them."""
    routed = with_route(readings(spark, data_dir)).withColumn(
        "name", F.coalesce(jvm_trim("uname"), F.lit("null"))
    )
    outs = route_outputs(routed)
    normal = outs[NORMAL].select(
        "seq", F.concat(F.lit(NORMAL_PREFIX), F.col("uid").cast("string"), F.lit(NAME_LABEL), F.col("name")).alias("message")
    )
    abnormal = outs[ABNORMAL].select(
        "seq",
        F.concat(
            F.lit(ABNORMAL_PREFIX), F.col("uid").cast("string"), F.lit(NAME_LABEL), F.col("name"),
            F.lit(TEMP_LABEL), F.coalesce(F.col("temp").cast("string"), F.lit("null")),
        ).alias("message"),
    )
    return normal.unionByName(abnormal)


def watermark_punctuated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark that only markers (traveller id ending in 0) advance, to their time minus 1 ms."""
    r = readings(spark, data_dir).select("seq", "uid", "ms")
    marker = F.col("uid").cast("string").endswith("0")
    return punctuated_watermark(r, "seq", marker, F.col("ms") - 1).select("seq", "uid", "ms", "wm")


TEMP_WATERMARK_PUNCTUATED_SQL = """
SELECT seq, uid, ms, max(CASE WHEN CAST(uid AS VARCHAR) LIKE '%0' THEN ms - 1 END)
  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
FROM temp_readings
"""


def fahrenheit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A whole-partition function: converts each Arrow batch of readings to Fahrenheit."""
    for pdf in batches:
        yield pd.DataFrame({"seq": pdf["seq"], "uid": pdf["uid"], "temp_f": pdf["temp"] * 9.0 / 5.0 + 32.0})


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user function to an iterator over each partition (Arrow batches in, batches out)."""
    ship_package(spark)
    r = readings(spark, data_dir).select("seq", "uid", "temp")
    return r.mapInPandas(fahrenheit_batches, "seq bigint, uid int, temp_f double")


MAP_PARTITIONS_SQL = "SELECT seq, uid, temp * 9.0 / 5.0 + 32.0 AS temp_f FROM temp_readings"


TEMP_CONNECT_MAP_SQL = r"""
SELECT seq, CASE WHEN coalesce(temp BETWEEN 36.0 AND 37.8, false)
  THEN '正常旅客id:' || CAST(uid AS VARCHAR) || ' 姓名:' || coalesce(regexp_replace(uname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'null')
  ELSE '异常旅客id:' || CAST(uid AS VARCHAR) || ' 姓名:' || coalesce(regexp_replace(uname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'null')
       || ' 温度:' || coalesce(CAST(temp AS VARCHAR), 'null') END AS message
FROM temp_readings
"""


def abnormal_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpoint (trimmed, case kept) and UTC day of the reading: readings and abnormal ones."""
    r = with_route(readings(spark, data_dir)).select(
        jvm_trim("location").alias("location"), F.date_format(F.timestamp_millis("ms"), "yyyy-MM-dd").alias("day"), "route"
    )
    return r.groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("route") == ABNORMAL, 1)).alias("abnormal")
    )


TEMP_ABNORMAL_BY_LOCATION_SQL = r"""
SELECT regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS location,
  strftime(make_timestamp(ms * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(*) AS readings,
  count(*) FILTER (WHERE NOT coalesce(temp BETWEEN 36.0 AND 37.8, false)) AS abnormal
FROM temp_readings GROUP BY ALL
"""
