"""Topic readers for Kafka and folders of archived messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.text import decode_utf8
from emberline.sources.tables import TOPIC_MESSAGES

KAFKA_SCHEME = "kafka://"
START_POSITIONS = ("latest", "earliest")
MESSAGES_PER_BATCH = 50_000_000


def is_kafka(source: str) -> bool:
    return source.startswith(KAFKA_SCHEME)


def kafka_options(source: str, topic: str, start: str) -> dict[str, str]:
    """Build Kafka reader options for a source such as ``kafka://broker-1:9092,broker-2:9092``."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": topic,
        "startingOffsets": start,
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the archived message schema."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("appended_at"),
    )


def decode_topic_lines(messages_df: DataFrame, topic: str) -> DataFrame:
    """Filter to ``topic`` and decode each payload into ``line``, preserving nulls and redelivered messages."""
    return messages_df.where(col("topic") == topic).select(
        "partition_id",
        "msg_offset",
        "appended_at",
        decode_utf8(col("payload")).alias("line"),
    )


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    start: str = "earliest",
    *,
    any_order: bool = False,
) -> DataFrame:
    """Stream a topic, decoded by :func:`decode_topic_lines`. Kafka sources require Spark's Kafka connector.

    ``start`` sets the Kafka starting offsets for a new job. Folders are always read in full; see ``skip_archived``.
    If the job does not depend on ordering across partitions, set ``any_order`` to read a backlog in bounded batches.
    """
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}")
    if is_kafka(source):
        rate_limit = {"maxOffsetsPerTrigger": MESSAGES_PER_BATCH} if any_order else {}
        records_df = (
            spark.readStream.format("kafka")
            .options(**kafka_options(source, topic, start), **rate_limit)
            .load()
        )
        return decode_topic_lines(from_kafka_records(records_df), topic)
    return decode_topic_lines(
        TOPIC_MESSAGES.stream(spark, source, any_order=any_order), topic
    )
