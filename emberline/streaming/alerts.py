"""Temperature jump and sustained rise alerts across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, timestamp_micros, when

from emberline.functions.times import MICROS_PER_SECOND
from emberline.operators.alerts import (
    LAST_TEMPERATURE,
    find_sustained_rises,
    fill_previous_temperature,
)
from emberline.operators.measures import highest
from emberline.operators.windows import top_n_per_group
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.rolling import with_rolling_aggregates
from emberline.streaming.watermarks import with_ingestion_clock


def with_previous_temperature(
    batch: MicroBatch,
    readings: DataFrame,
    initial: float | None = 0.0,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add ``previous_temperature``, ordered by ``order``. Each sensor's last temperature is stored with no TTL."""
    lagged_df = with_rolling_aggregates(
        batch,
        "last_temperatures",
        readings,
        ["sensor_id"],
        order,
        LAST_TEMPERATURE,
        including_own_row=False,
    )
    return fill_previous_temperature(lagged_df, initial)


def with_previous_temperature_ttl(
    batch: MicroBatch, readings: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Add ``previous_temperature`` in ingestion order, or null if it has expired. Idle sensors' state is evicted."""
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    timestamped_df, now = with_ingestion_clock(batch, readings.drop("ts"))
    lagged_df = with_rolling_aggregates(
        batch,
        "last_temperatures",
        timestamped_df,
        ["sensor_id"],
        ["clock", "seq"],
        {**LAST_TEMPERATURE, "_heard_at": highest("clock")},
        including_own_row=False,
        only_while=col("_heard_at") + ttl_micros > now,
    )
    is_fresh = col("clock") - col("_heard_at") < ttl_micros
    return lagged_df.withColumn(
        "previous_temperature", when(is_fresh, col("previous_temperature"))
    ).drop("_heard_at")


def fire_rise_timers(
    batch: MicroBatch,
    readings: DataFrame,
    hold_seconds: int,
    cancel_on_drop: bool = True,
) -> DataFrame:
    """Return the rise timers that have expired by this batch's ingestion time, including those of idle sensors.

    State holds each sensor's last reading and, while its timer is pending, the reading that started the timer.
    """
    hold_micros = hold_seconds * MICROS_PER_SECOND
    timestamped_df, now = with_ingestion_clock(batch, readings.drop("ts"))
    new_df = timestamped_df.withColumn("trend", lit(None).cast("double"))
    recent_df = new_df.unionByName(
        batch.recall("last_readings", ["sensor_id"], like=new_df)
    )
    latest_df = top_n_per_group(
        timestamped_df, ["sensor_id"], [desc("clock"), desc("seq")], 1
    )
    batch.remember(
        "last_readings",
        ["sensor_id"],
        latest_df.drop("place").withColumn("trend", lit(0.0)),
    )

    pending_df = batch.carried(
        "pending_timers", like=timestamped_df.drop("temperature")
    ).withColumn("trend", lit(1.0))
    combined_df = recent_df.unionByName(pending_df, allowMissingColumns=True)
    timers_df = batch.cache(
        find_sustained_rises(
            combined_df, "clock", hold_micros, cancel_on_drop=cancel_on_drop
        )
    )
    due_at = col("clock") + hold_micros
    batch.carry("pending_timers", timers_df.where(due_at > now))
    return timers_df.where(due_at <= now).select(
        "seq",
        "sensor_id",
        timestamp_micros("clock").alias("armed_at"),
        timestamp_micros(due_at).alias("fired_at"),
    )
