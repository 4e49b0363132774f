"""Jobs that match event sequence patterns in the device event log. Durations are in seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnan, lit, make_dt_interval

from emberline.patterns import EventColumns, Pattern, match_pattern
from emberline.sinks.tables import AppendTable
from emberline.sources.tables import DEVICE_EVENTS
from emberline.streaming.job import StreamJob
from emberline.streaming.micro_batch import MicroBatch, build_step_job
from emberline.streaming.patterns import StreamMatcher

START_CODE = 42
WARM_THRESHOLD = 10.0


def has_event_name(name: str) -> Column:
    return col("event_name") == name


def is_warm(warm_from: float = WARM_THRESHOLD) -> Column:
    """Match thermal events at or above ``warm_from``. Excludes NaN, which Spark sorts above all numbers."""
    return (
        (col("kind") == "thermal")
        & (col("temperature") >= warm_from)
        & ~isnan("temperature")
    )


def warm_start_pattern(
    code: int = START_CODE, warm_from: float = WARM_THRESHOLD
) -> Pattern:
    """Build a pattern matching an event with the start code, immediately followed by a warm event."""
    return Pattern.begin("start", col("code") == code).next(
        "middle", is_warm(warm_from)
    )


def match_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    pattern: Pattern,
    columns: EventColumns = EventColumns(),
    delay: int = 20,
) -> StreamJob:
    """Match a time-bounded pattern against the event stream and append to ``results``, partitioned by status."""
    matcher = StreamMatcher(pattern, columns, delay)

    def step(batch: MicroBatch) -> None:
        batch.emit("results", matcher.decide(batch))

    sinks = {"results": AppendTable(spark, f"{output}/results", label="status")}
    return build_step_job(
        matcher.prepare(DEVICE_EVENTS.stream(spark, source)), step, sinks, checkpoint
    )


def warm_run_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    code: int = START_CODE,
    warm_from: float = WARM_THRESHOLD,
    limit: int = 10,
    delay: int = 20,
) -> StreamJob:
    """Append each warm start to ``results``: matched if an end event follows within ``limit``, otherwise timed out."""
    pattern = (
        warm_start_pattern(code, warm_from)
        .begins_attempt()
        .followed_by("end", has_event_name("end"))
        .within(limit)
    )
    return match_stream(spark, source, output, checkpoint, pattern=pattern, delay=delay)


def audit_acknowledgements(
    spark: SparkSession, source: str, output: str, *, limit: int = 10
) -> DataFrame:
    """Write stored faults to ``status=matched`` if acknowledged within ``limit``, otherwise to ``status=timed_out``."""
    pattern = (
        Pattern.begin("fault", has_event_name("fault"))
        .begins_attempt()
        .followed_by("ack", has_event_name("ack"))
        .within(limit)
    )
    expires_at = col("fault.event_time") + make_dt_interval(secs=lit(limit))
    audit_results = match_pattern(DEVICE_EVENTS.read(spark, source), pattern).select(
        col("fault.event_id").alias("fault_id"),
        "sensor_id",
        "status",
        col("ack.event_id").alias("ack_id"),
        coalesce("ack.event_time", expires_at).alias("decided_at"),
    )
    audit_results.write.partitionBy("status").parquet(output)
    return (
        spark.read.schema(audit_results.schema)
        .parquet(output)
        .select(*audit_results.columns)
    )
