"""Streaming deduplication of redelivered messages and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, unix_micros

from emberline.sinks.tables import AppendTable
from emberline.streaming.micro_batch import BOOTSTRAP_BATCH_ID, MicroBatch
from emberline.streaming.watermarks import advance_clock

# Offsets are stored in tables as bitmaps, with 64 offsets per word.
_BITMAP_KEYS = ("partition_id", "_word")
_BITMAP_INDEX_EXPR = "shiftright(msg_offset, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(msg_offset & 63))"
# Sort columns that order a topic's messages across partitions.
TOPIC_ORDER = ("appended_at", "partition_id", "msg_offset")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by partition and offset, regardless of delivery order or delay."""
    return messages.dropDuplicates(["partition_id", "msg_offset"])


def deduplicate_ordered_messages(batch: MicroBatch, messages: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_messages`, but enforce ``TOPIC_ORDER``. Redeliveries may still arrive at any time."""
    offset_bits = _to_offset_bits(messages)
    seen_bitmaps = batch.recall("offsets", _BITMAP_KEYS, like=offset_bits)
    batch.remember(
        "offsets",
        _BITMAP_KEYS,
        _merge_offset_bitmaps(offset_bits.unionByName(seen_bitmaps)),
    )
    unseen_df = batch.cache(_filter_unseen_messages(messages, seen_bitmaps).distinct())
    return batch.in_order(
        "message", unseen_df, unix_micros("appended_at"), *TOPIC_ORDER[1:]
    )


def skip_archived(
    messages: DataFrame, archived_df: DataFrame, offsets_path: str
) -> DataFrame:
    """Filter out messages in ``archived_df``, whose offsets are snapshotted to ``offsets_path`` on the first call."""
    offsets_table = AppendTable(messages.sparkSession, offsets_path, shared=True)
    if not offsets_table.holds(BOOTSTRAP_BATCH_ID):
        offsets_table.write(
            _merge_offset_bitmaps(_to_offset_bits(archived_df)), BOOTSTRAP_BATCH_ID
        )
    return _filter_unseen_messages(messages, offsets_table.read())


def _to_offset_bits(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "partition_id", f"{_BITMAP_INDEX_EXPR} AS _word", f"{_BIT_MASK_EXPR} AS _seen"
    )


def _merge_offset_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_BITMAP_KEYS).agg(bit_or("_seen").alias("_seen"))


def _filter_unseen_messages(messages: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    joined_df = messages.withColumn("_word", expr(_BITMAP_INDEX_EXPR)).join(
        seen_bitmaps, [*_BITMAP_KEYS], "left"
    )
    is_unseen = coalesce(col("_seen").bitwiseAND(expr(_BIT_MASK_EXPR)), lit(0)) == 0
    return joined_df.where(is_unseen).select(*messages.columns)


def deduplicate_events(
    batch: MicroBatch, events: DataFrame, sequence_column: str = "event_id"
) -> DataFrame:
    """Deduplicate events using a high-water mark, since a redelivered event keeps its original sequence number."""
    high_water_mark = batch.marks.get(sequence_column)
    if high_water_mark is not None:
        events = events.where(col(sequence_column) > high_water_mark)
    events = batch.cache(events.distinct())
    advance_clock(batch, sequence_column, events, sequence_column)
    return events
