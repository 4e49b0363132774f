"""Sequence number assignment for sources that don't provide one: plain text files and topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, monotonically_increasing_id

from emberline.operators.measures import count
from emberline.operators.timeline import Timeline
from emberline.sources.text import stream_text
from emberline.storage import materialize
from emberline.streaming.deduplication import TOPIC_ORDER, deduplicate_ordered_messages
from emberline.streaming.micro_batch import MicroBatch


def stream_text_with_file_metadata(
    spark: SparkSession, location: str, line_sep: str | None = None
) -> DataFrame:
    """Stream lines from text files with an ingestion timestamp and the file metadata :func:`number_text` requires."""
    return stream_text(spark, location, line_sep).select(
        "line",
        current_timestamp().alias("received_at"),
        col("_metadata.file_modification_time").alias("_written_at"),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
    )


def number_text(batch: MicroBatch) -> DataFrame:
    """Add a 1-based ``seq`` to the batch's lines, ordering files by modification time and then by path."""
    lines = materialize(batch.rows.withColumn("_row", monotonically_increasing_id()))
    return _assign_sequence_numbers(
        batch, lines, ["_written_at", "_file", "_split", "_row"]
    )


def number_messages(batch: MicroBatch) -> DataFrame:
    """Deduplicate the batch's messages and add a 1-based ``seq``, ordered by append time, partition and offset."""
    return _assign_sequence_numbers(
        batch, deduplicate_ordered_messages(batch, batch.rows), TOPIC_ORDER
    )


def _assign_sequence_numbers(
    batch: MicroBatch, lines: DataFrame, order: Sequence[str]
) -> DataFrame:
    seq_offset = batch.marks.get("n_lines", 0)
    batch.marks["n_lines"] = seq_offset + lines.count()
    numbered_df = Timeline.of(lines, [], order).running(seq=count()).rows
    return numbered_df.withColumn("seq", col("seq") + seq_offset).drop(*order)
