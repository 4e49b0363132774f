"""Alert jobs with per-sensor state. Durations are in seconds."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
)

from emberline.functions.numbers import floor_to
from emberline.functions.times import MICROS_PER_SECOND
from emberline.jobs.inputs import (
    DeliveryOrder,
    ReadingStep,
    create_append_tables,
    line_job,
    reading_job,
    stream_readings,
    topic_job,
)
from emberline.operators.alerts import JUMP_THRESHOLD, JUMP_COLUMNS, is_jump
from emberline.operators.readings import READING_FIELDS, valid_readings
from emberline.operators.routing import HIGH_ABOVE, label_by_conditions
from emberline.operators.windows import Windows
from emberline.sinks.tables import AppendTable
from emberline.sources.tables import SENSOR_READINGS
from emberline.streaming.alerts import (
    fire_rise_timers,
    with_previous_temperature,
    with_previous_temperature_ttl,
)
from emberline.streaming.deduplication import TOPIC_ORDER
from emberline.streaming.job import StreamJob
from emberline.streaming.keyed_process import (
    KeyContext,
    KeyedLogic,
    build_keyed_process_job,
)
from emberline.streaming.micro_batch import MicroBatch, bootstrap_state
from emberline.streaming.watermarks import assign_watermarks
from emberline.streaming.windows import get_late_rows


def jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    threshold: float = JUMP_THRESHOLD,
    initial: float | None = 0.0,
) -> StreamJob:
    """Append ``alerts`` for temperature jumps between a sensor's consecutive readings, starting from ``initial``."""

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "alerts",
            with_previous_temperature(batch, readings, initial)
            .where(is_jump(threshold))
            .select(*JUMP_COLUMNS),
        )

    return line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        create_append_tables(spark, output, "alerts"),
    )


def topic_jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str = "sensor",
    threshold: float = JUMP_THRESHOLD,
) -> StreamJob:
    """Append jump ``alerts`` directly from a topic, including each message's partition and offset.

    Each reading is compared with the sensor's previous reading in broker timestamp order, across all partitions.
    """

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        jumps = with_previous_temperature(batch, readings, order=TOPIC_ORDER).where(
            is_jump(threshold)
        )
        batch.emit(
            "alerts",
            jumps.select(
                "partition_id", "msg_offset", "sensor_id", "ts", *JUMP_COLUMNS[2:]
            ),
        )

    return topic_job(spark, source, topic, output, checkpoint, step, "alerts")


def expiring_jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    threshold: float = JUMP_THRESHOLD,
    expiry: int = 60,
) -> StreamJob:
    """Append jump ``alerts`` for typed readings, expiring a sensor's state after ``expiry`` seconds of inactivity."""

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "alerts",
            with_previous_temperature_ttl(batch, readings, expiry)
            .where(is_jump(threshold))
            .select(*JUMP_COLUMNS),
        )

    return reading_job(
        spark,
        source,
        checkpoint,
        step,
        create_append_tables(spark, output, "alerts"),
        order=DeliveryOrder.CLOCK,
    )


def backfilled_jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    history: str | DataFrame,
    threshold: float = JUMP_THRESHOLD,
) -> StreamJob:
    """Eagerly backfill jump ``alerts`` from ``history``, then continue streaming from the resulting state.

    The history is read only when the job is first defined.
    """
    sinks = create_append_tables(spark, output, "alerts")

    def make_step(phase: str) -> ReadingStep:
        def step(batch: MicroBatch, readings: DataFrame) -> None:
            jumps = with_previous_temperature(batch, readings).where(is_jump(threshold))
            batch.emit(
                "alerts",
                jumps.select("seq", lit(phase).alias("phase"), *JUMP_COLUMNS[1:]),
            )

        return step

    def backfill(batch: MicroBatch) -> None:
        make_step("history")(batch, batch.in_order("seq", batch.rows, "seq"))

    history_df = (
        SENSOR_READINGS.read(spark, history) if isinstance(history, str) else history
    )
    bootstrap_state(
        valid_readings(history_df).select("seq", "sensor_id", "temperature"),
        backfill,
        sinks,
        checkpoint,
    )
    return reading_job(spark, source, checkpoint, make_step("live"), sinks)


def rise_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    hold: int = 10,
    clock_column: str | None = "received_at",
) -> StreamJob:
    """Append ``alerts`` for sensors whose temperature rises and then doesn't drop for ``hold`` seconds.

    Time comes from ``clock_column``. If it is empty, timers use the wall clock and fire even when the source is idle.
    """

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit("alerts", fire_rise_timers(batch, readings, hold))

    sinks = create_append_tables(spark, output, "alerts")
    return line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        sinks,
        order=DeliveryOrder.CLOCK,
        clock_column=clock_column,
    )


def throttled_rise_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    hold: int = 10,
    clock_column: str | None = "received_at",
) -> StreamJob:
    """Append ``alerts`` for any temperature rise in typed readings, at most one per sensor every ``hold`` seconds.

    Time comes from ``clock_column``. If it is empty, timers use the wall clock and fire even when the source is idle.
    """

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "alerts", fire_rise_timers(batch, readings, hold, cancel_on_drop=False)
        )

    sinks = create_append_tables(spark, output, "alerts")
    return reading_job(
        spark,
        source,
        checkpoint,
        step,
        sinks,
        order=DeliveryOrder.CLOCK,
        clock_column=clock_column,
    )


def combined_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    limit: float = HIGH_ABOVE,
    threshold: float = JUMP_THRESHOLD,
    size: int = 5,
    delay: int = 20,
    grace: int = 1,
) -> StreamJob:
    """Append ``alerts`` by type: ``high`` for crossing the limit, ``change`` for a jump and ``late`` for late data."""
    conditions = {
        "high": (col("temperature") > limit) & (col("previous_temperature") <= limit),
        "change": is_jump(threshold),
    }
    columns = ["seq", "alert", *READING_FIELDS]

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        temperature_alerts = label_by_conditions(
            with_previous_temperature(batch, readings), conditions, "alert"
        )
        late_df = get_late_rows(
            assign_watermarks(batch, readings, delay).rows,
            Windows.tumbling(size),
            grace,
        )
        late_df = late_df.withColumn("alert", lit("late"))
        batch.emit(
            "alerts",
            temperature_alerts.select(*columns).unionByName(late_df.select(*columns)),
        )

    return line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        {"alerts": AppendTable(spark, f"{output}/alerts", label="alert")},
    )


class InactivityMonitor(KeyedLogic):
    """Emits ``offline`` after ``silence`` microseconds of inactivity, and ``online`` when readings start or resume."""

    schema = "seq bigint, notice string, sensor_id string, clock bigint"
    state_schema = "last_seq bigint"

    def __init__(self, silence: int):
        self.silence = silence

    def on_row(self, row: Any, context: KeyContext) -> None:
        if not context.timers:
            context.emit(row.seq, "online", context.key, row.clock)
        context.timers = {row.clock + self.silence}
        context.state["last_seq"] = row.seq

    def on_timer(self, fire_time: int, context: KeyContext) -> None:
        context.emit(context.state.pop("last_seq"), "offline", context.key, fire_time)

    def thin(self, df: DataFrame) -> DataFrame:
        """Keep each sensor's first and last reading per timeout-sized bucket; those in between have no effect."""
        sort_key = struct("clock", "seq")
        endpoints = array_distinct(array(F.min(sort_key), F.max(sort_key))).alias(
            "ends"
        )
        buckets = df.groupBy("sensor_id", floor_to(col("clock"), self.silence)).agg(
            endpoints
        )
        return buckets.select("sensor_id", inline("ends"))

    def finish(self, results: DataFrame) -> DataFrame:
        return results.withColumn("noticed_at", timestamp_micros("clock")).drop("clock")


def silence_notices(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    silence: int = 60,
    clock_column: str | None = "received_at",
) -> StreamJob:
    """Append ``notices`` to the ``offline`` and ``online`` subdirectories as sensors become inactive or active.

    Time comes from ``clock_column``. If it is empty, timers use the wall clock and fire even when all sensors are idle.
    """
    heartbeats = stream_readings(spark, source).select(
        "sensor_id", "received_at", "seq"
    )
    monitor = InactivityMonitor(silence * MICROS_PER_SECOND)
    sink = AppendTable(spark, f"{output}/notices", label="notice")
    return build_keyed_process_job(
        heartbeats,
        "sensor_id",
        monitor,
        "notices",
        sink,
        checkpoint,
        clock_column=clock_column,
    )
