"""Job input helpers for ingesting readings from raw lines, topic messages and typed rows."""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum, auto
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from emberline.functions.times import ingestion_time
from emberline.operators.readings import OK, parse_lines, valid_readings
from emberline.sinks.tables import AppendTable, Sink
from emberline.sources.tables import SENSOR_LINES, SENSOR_READINGS
from emberline.sources.topics import stream_topic
from emberline.streaming.deduplication import deduplicate_ordered_messages
from emberline.streaming.job import StreamJob
from emberline.streaming.micro_batch import MicroBatch, Step, build_step_job
from emberline.streaming.numbering import (
    number_messages,
    number_text,
    stream_text_with_file_metadata,
)

ReadingStep = Callable[[MicroBatch, DataFrame], None]
SENSOR_KEYS = ("sensor_id",)
REJECTED = "rejected"
TEXT_SCHEME = "text:"
TOPIC_SCHEME = "topic:"


class DeliveryOrder(Enum):
    """The input ordering a job requires. ``SEQ`` is validated automatically; steps validate other orderings."""

    SEQ = auto()
    SEQ_WITH_WATERMARK = auto()
    CLOCK = auto()
    ANY = auto()


def create_append_tables(
    spark: SparkSession, output: str, *names: str
) -> dict[str, AppendTable]:
    """Create an append-only table at ``<output>/<name>`` for each name."""
    return {name: AppendTable(spark, f"{output}/{name}") for name in names}


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for successfully parsed rows, whose raw text is no longer needed."""
    return parsed.withColumn("line", when(col("status") != OK, col("line")))


def quarantine_malformed(
    batch: MicroBatch, parsed: DataFrame, *lineage_columns: str
) -> DataFrame:
    """Write malformed lines to ``rejected`` with their status and ``lineage_columns``, and return valid readings."""
    parsed = batch.cache(parsed)
    batch.emit(
        REJECTED,
        parsed.where(col("status") != OK).select(*lineage_columns, "status", "line"),
    )
    return parsed.where(col("status") == OK).drop("status", "line")


def line_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    step: ReadingStep,
    sinks: dict[str, Sink],
    *,
    trim: bool = False,
    order: DeliveryOrder = DeliveryOrder.SEQ,
    clock_column: str | None = "received_at",
) -> StreamJob:
    """Build a streaming job that parses raw lines, drops empty ones and passes each batch's readings to ``step``.

    ``source`` is a path to numbered lines, ``text:<folder>`` for plain text files, or ``topic:<name>@<source>`` for a
    topic. Text and topic lines are assigned sequence numbers here. With ``DeliveryOrder.CLOCK``, readings also include
    ``received_at``, taken from ``clock_column`` if set and otherwise from the wall clock, which keeps advancing while
    the source is idle.
    """
    if source.startswith(TEXT_SCHEME):
        lines, get_numbered_lines = (
            stream_text_with_file_metadata(spark, source.removeprefix(TEXT_SCHEME)),
            number_text,
        )
    elif source.startswith(TOPIC_SCHEME):
        topic, _, location = source.removeprefix(TOPIC_SCHEME).partition("@")
        lines, get_numbered_lines = (
            stream_topic(spark, location, topic),
            number_messages,
        )
        lines = lines.withColumn("received_at", col("appended_at"))
    else:
        lines, get_numbered_lines = SENSOR_LINES.stream(
            spark, source, any_order=order is DeliveryOrder.ANY
        ), attrgetter("rows")

    def parse_and_process(batch: MicroBatch) -> None:
        readings = quarantine_malformed(
            batch,
            clear_valid_line_text(parse_lines(get_numbered_lines(batch), trim=trim)),
            "seq",
        )
        step(
            batch,
            (
                batch.in_order("seq", readings, "seq")
                if order is DeliveryOrder.SEQ
                else readings
            ),
        )

    sinks = {**sinks, **create_append_tables(spark, output, REJECTED)}
    return _build_ordered_job(
        lines, parse_and_process, sinks, checkpoint, order, clock_column
    )


def topic_job(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    checkpoint: str,
    step: ReadingStep,
    *output_names: str,
) -> StreamJob:
    """Build a streaming job that consumes a topic in queue order.

    ``step`` receives each batch's deduplicated readings, with their message partitions and offsets.
    """

    def parse_and_process(batch: MicroBatch) -> None:
        parsed = clear_valid_line_text(
            parse_lines(deduplicate_ordered_messages(batch, batch.rows))
        )
        step(batch, quarantine_malformed(batch, parsed, "partition_id", "msg_offset"))

    sinks = create_append_tables(spark, output, *output_names, REJECTED)
    return build_step_job(
        stream_topic(spark, source, topic), parse_and_process, sinks, checkpoint
    )


def _build_ordered_job(
    df: DataFrame,
    step: Step,
    sinks: dict[str, Sink],
    checkpoint: str,
    order: DeliveryOrder,
    clock_column: str | None,
) -> StreamJob:
    if order is not DeliveryOrder.CLOCK:
        return build_step_job(
            df.drop("received_at"),
            step,
            sinks,
            checkpoint,
            holds_back=order is not DeliveryOrder.ANY,
        )
    timestamped = df.withColumn("received_at", ingestion_time(clock_column))
    return build_step_job(
        timestamped, step, sinks, checkpoint, heartbeat=not clock_column
    )


def stream_readings(
    spark: SparkSession, source: str, *, any_order: bool = False
) -> DataFrame:
    """Return a stream of valid readings from a typed source."""
    return valid_readings(SENSOR_READINGS.stream(spark, source, any_order=any_order))


def reading_job(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    step: ReadingStep,
    sinks: dict[str, Sink],
    *,
    order: DeliveryOrder = DeliveryOrder.SEQ,
    clock_column: str | None = "received_at",
) -> StreamJob:
    """Build a streaming job over typed rows that passes each batch's valid readings to ``step``.

    See also :func:`line_job`.
    """

    def validate_and_process(batch: MicroBatch) -> None:
        readings = batch.cache(batch.rows)
        step(
            batch,
            (
                batch.in_order("seq", readings, "seq")
                if order is DeliveryOrder.SEQ
                else readings
            ),
        )

    source_df = stream_readings(spark, source, any_order=order is DeliveryOrder.ANY)
    return _build_ordered_job(
        source_df, validate_and_process, sinks, checkpoint, order, clock_column
    )
