"""Message topics: opening one, reading its values as text, decoding JSON payloads with a declared schema.

A topic read (Kafka or any bus) yields rows shaped ``(topic_partition, topic_offset,
broker_ts, msg_key, payload)``. Each payload is parsed once, by ``from_json`` against a
declared schema, on the executors. Messages that are not a JSON object with the
required fields go to a quarantine output with their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.StringType()),
])


def kafka_frame(df: DataFrame) -> DataFrame:
    """Rename a Spark Kafka source frame to the topic-frame columns used here."""
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def open_topic(spark: SparkSession, servers: str, group: str, topic: str, starting: str = "latest") -> DataFrame:
    """Stream the messages of a Kafka topic as the broker delivers them.

    ``servers`` is a comma-separated list of ``host:port``. A first run starts at ``starting`` (``latest`` or ``earliest``); after that the
    offsets in the query's checkpoint decide. Needs Spark's Kafka connector on the class path.
    """
    options = {"kafka.bootstrap.servers": servers, "kafka.group.id": group, "subscribe": topic, "startingOffsets": starting}
    return spark.readStream.format("kafka").options(**options).load()


def message_texts(messages: DataFrame) -> DataFrame:
    """Position and value of every message, the value as text exactly as sent; a null value stays null."""
    return messages.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"), F.col("value").cast("string").alias("value"))


INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"


def decode_behavior(frame: DataFrame) -> DataFrame:
    """Decode every message: typed fields plus ``decoded`` (true when the message is usable).

    A usable message is a JSON object with a non-null ``user_id`` and a ``ts`` that
    reads as an ISO-8601 instant. JSON numbers in string fields keep their decimal
    text; ``behavior`` is kept exactly as sent. Null payloads (tombstones) are dropped.
    """
    # The decoded struct comes out of a generator (one row in, one row out), so later
    # filters on its fields stay above it and each payload is parsed exactly once;
    # as a plain projection the optimizer would copy the parse into every filter.
    # The payload is read as the first element of a list whose last holds the payload's checksum. Unless it is exactly one
    # object, the list breaks, ends early or has more elements, and the checksum is not found in second place.
    mark = F.md5(F.col("payload").cast("binary"))
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit(',{"user_id":"'), mark, F.lit('"}]')), T.ArrayType(BEHAVIOR_SCHEMA))
    fields = F.inline(F.transform(F.array(listed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))["user_id"] == mark), F.get(found, F.lit(0)))))
    staged = frame.where(F.col("payload").isNotNull()).select(
        "topic_partition", "topic_offset", "broker_ts", "payload", fields
    )
    staged = staged.withColumn("ts", F.when(F.col("ts").rlike(INSTANT), F.date_trunc("millisecond", F.col("ts").try_cast("timestamp"))))
    decoded = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    return staged.select(
        "topic_partition", "topic_offset", "broker_ts", "payload",
        F.coalesce(decoded, F.lit(False)).alias("decoded"),
        "user_id", "item_id", "category_id", "behavior", "ts",
    )


def behavior_events(frame: DataFrame) -> DataFrame:
    """The typed behaviour events of a topic frame (usable messages only)."""
    return decode_behavior(frame).where("decoded").select(
        "topic_partition", "topic_offset", "broker_ts", "user_id", "item_id", "category_id", "behavior", "ts"
    )


def behavior_quarantine(frame: DataFrame) -> DataFrame:
    """Messages with a payload that could not be decoded, with their position."""
    return decode_behavior(frame).where(~F.col("decoded")).select("topic_partition", "topic_offset", "broker_ts", "payload")
