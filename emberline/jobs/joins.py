"""Jobs that join readings with rules, setpoints or device events. Durations are in seconds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, unix_seconds

from emberline.functions.times import MICROS_PER_SECOND
from emberline.jobs.inputs import SENSOR_KEYS, create_append_tables, stream_readings
from emberline.operators.readings import READING_FIELDS, valid_events, valid_setpoints
from emberline.operators.routing import union_feeds
from emberline.operators.rules import rule_violations
from emberline.sources.tables import ALERT_RULES, DEVICE_EVENTS, SETPOINT_CHANGES
from emberline.streaming.deduplication import deduplicate_events
from emberline.streaming.job import StreamJob
from emberline.streaming.joins import incremental_interval_join, with_latest_control
from emberline.streaming.micro_batch import MicroBatch, build_step_job
from emberline.streaming.watermarks import assign_watermarks


def check_rules(
    spark: SparkSession, source: str, output: str, checkpoint: str, *, rules: str
) -> StreamJob:
    """Append readings that violate a threshold rule to ``violations``, reloading ``rules`` for every batch."""

    def step(batch: MicroBatch) -> None:
        violations = rule_violations(batch.rows, ALERT_RULES.read(batch.spark, rules))
        batch.emit(
            "violations",
            violations.select(
                "seq", "rule_name", "version_id", "sensor_id", "temperature", "side"
            ),
        )

    readings = stream_readings(spark, source, any_order=True).select(
        "seq", *READING_FIELDS
    )
    return build_step_job(
        readings,
        step,
        create_append_tables(spark, output, "violations"),
        checkpoint,
        holds_back=False,
    )


def setpoint_alerts(
    spark: SparkSession,
    readings: str,
    setpoints: str,
    output: str,
    checkpoint: str,
    *,
    tolerance: float = 10.0,
    max_wait: int | None = 30,
) -> StreamJob:
    """Append ``alerts`` for readings more than ``tolerance`` from their sensor's latest setpoint as of receipt time.

    Readings are buffered until the setpoint stream catches up, for at most ``max_wait``, even if both streams are idle.
    With ``max_wait=None`` the result is independent of how the streams interleave, which replays require.
    """
    max_wait_micros = None if max_wait is None else max_wait * MICROS_PER_SECOND
    reading_columns = ["sensor_id", "clock", "seq", "temperature"]
    setpoint_columns = ["sensor_id", "clock", "change_id", "setpoint"]
    order_checks = reading_check, setpoint_check = "reading receipt", "setpoint receipt"

    def step(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        readings_df = batch_df.where(col("feed") == "readings").select(*reading_columns)
        setpoints_df = batch_df.where(col("feed") == "setpoints").select(
            *setpoint_columns
        )
        readings_df = batch.in_order(reading_check, readings_df, "clock")
        # Block until this order check has populated the cache; a concurrent scan would recompute the batch.
        batch.reached(reading_check)
        setpoints_df = batch.in_order(setpoint_check, setpoints_df, "clock")
        joined = with_latest_control(
            batch,
            readings_df,
            setpoints_df,
            SENSOR_KEYS,
            "clock",
            "seq",
            "change_id",
            max_wait_micros,
            order_checks,
        )
        alerts = joined.where(F.abs(col("temperature") - col("setpoint")) > tolerance)
        batch.emit(
            "alerts",
            alerts.select("seq", "sensor_id", "temperature", "change_id", "setpoint"),
        )

    received_micros = unix_micros("received_at")
    setpoint_changes = valid_setpoints(SETPOINT_CHANGES.stream(spark, setpoints))
    feeds = {
        "readings": stream_readings(spark, readings)
        .withColumn("clock", received_micros)
        .select(*reading_columns),
        "setpoints": setpoint_changes.withColumn("clock", received_micros).select(
            *setpoint_columns
        ),
    }
    sinks = create_append_tables(spark, output, "alerts")
    return build_step_job(
        union_feeds(feeds, "feed"),
        step,
        sinks,
        checkpoint,
        heartbeat=max_wait_micros is not None,
    )


def readings_before_faults(
    spark: SparkSession,
    events: str,
    readings: str,
    output: str,
    checkpoint: str,
    *,
    look_back: int = 10,
    delay: int = 20,
) -> StreamJob:
    """Interval-join each fault with its sensor's readings up to ``look_back`` earlier, and append to ``pairs``.

    Rows more than ``delay`` behind the maximum event time of their own stream are dropped as late.
    """

    def step(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        readings_df = batch_df.where(col("feed") == "readings").select(
            "seq", *READING_FIELDS
        )
        unique_events = deduplicate_events(
            batch, batch_df.where(col("feed") == "events").select(*event_log.columns)
        )
        unique_events = assign_watermarks(
            batch,
            unique_events,
            delay,
            time="event_ts",
            order="event_id",
            name="event_clock",
        )
        faults = replace(
            unique_events, rows=unique_events.rows.where("is_fault").drop("is_fault")
        )
        pairs = incremental_interval_join(
            batch,
            faults,
            assign_watermarks(batch, readings_df, delay),
            SENSOR_KEYS,
            "event_ts",
            "ts",
            -look_back,
            0,
        )
        seconds_before = (col("event_ts") - col("ts")).alias("seconds_before")
        batch.emit(
            "pairs",
            pairs.select("event_id", "seq", "sensor_id", seconds_before, "temperature"),
        )

    event_log = valid_events(DEVICE_EVENTS.stream(spark, events)).select(
        "event_id",
        "sensor_id",
        unix_seconds("event_time").alias("event_ts"),
        (col("event_name") == "fault").alias("is_fault"),
    )
    feeds = {
        "events": event_log,
        "readings": stream_readings(spark, readings).select("seq", *READING_FIELDS),
    }
    return build_step_job(
        union_feeds(feeds, "feed"),
        step,
        create_append_tables(spark, output, "pairs"),
        checkpoint,
    )
