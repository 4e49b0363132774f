"""Window aggregations without a watermark, so late readings are always included. Durations are in seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    unix_seconds,
    xxhash64,
)

from emberline.functions.numbers import floor_to
from emberline.functions.times import ingestion_time
from emberline.jobs.inputs import SENSOR_KEYS, stream_readings
from emberline.operators.window_functions import Aggregate
from emberline.operators.windows import Windows, assign_rollup_windows
from emberline.sinks.tables import UpsertTable
from emberline.streaming.accumulators import running_aggregates
from emberline.streaming.job import StreamJob, build_sink_job

ROLLUP_WINDOW_SECONDS = (60, 3600, 86400)
# HyperLogLog sketches use 2^13 registers, for a standard error of about 1.2%.
SKETCH_PRECISION = 13


def _build_upsert_job(
    summaries: DataFrame, keys: Sequence[str], output: str, checkpoint: str
) -> StreamJob:
    table = UpsertTable(summaries.sparkSession, f"{output}/summaries", keys)
    return build_sink_job(summaries, "summaries", table, checkpoint, mode="update")


def window_means(
    spark: SparkSession, source: str, output: str, checkpoint: str, *, size: int = 15
) -> StreamJob:
    """Upsert the reading count and mean temperature per sensor and window into ``summaries``."""
    keys = ["sensor_id", "window_start"]
    windowed = Windows.tumbling(size).assign(
        stream_readings(spark, source, any_order=True)
    )
    means = windowed.groupBy(*keys).agg(
        count("*").alias("n_readings"), avg("temperature").alias("mean_temperature")
    )
    return _build_upsert_job(means, keys, output, checkpoint)


def aggregated_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    aggregate: Aggregate,
    size: int = 3600,
) -> StreamJob:
    """Upsert the result of a user-defined aggregate per sensor and window into ``summaries``.

    Only accumulators are shuffled and stored as state, and each batch updates only those for the windows it contains.
    """
    keys = [*SENSOR_KEYS, "window_start"]
    readings = stream_readings(spark, source, any_order=True).drop("received_at")
    summaries = running_aggregates(
        Windows.tumbling(size).assign(readings), keys, aggregate
    )
    return _build_upsert_job(summaries, keys, output, checkpoint)


def rollups(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    sizes: Sequence[int] = ROLLUP_WINDOW_SECONDS,
) -> StreamJob:
    """Upsert per-sensor aggregates at several window sizes into ``summaries``, in a single pass over the stream."""
    keys = ["size_seconds", "sensor_id", "window_start"]
    windowed = assign_rollup_windows(
        stream_readings(spark, source, any_order=True), sizes, col("ts")
    )
    summaries = windowed.groupBy(*keys).agg(
        count("*").alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("mean_temperature"),
    )
    return _build_upsert_job(summaries, keys, output, checkpoint)


def ingestion_lag(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    clock_column: str | None = None,
    size: int = 5,
) -> StreamJob:
    """Upsert per-minute statistics on the lag between event time and ingestion time into ``summaries``.

    Ingestion time comes from ``clock_column`` if set, otherwise from the wall clock. ``n_shifted`` counts the readings
    whose event time and ingestion time fall in different windows of length ``size``.
    """
    ingestion_ts = unix_seconds(ingestion_time(clock_column))
    event_ts = col("ts")
    summaries = (
        stream_readings(spark, source, any_order=True)
        .groupBy(floor_to(ingestion_ts, 60).alias("minute_start"))
        .agg(
            count("*").alias("n_readings"),
            F.min(ingestion_ts - event_ts).alias("min_lag"),
            F.max(ingestion_ts - event_ts).alias("max_lag"),
            count_if(floor_to(ingestion_ts, size) != floor_to(event_ts, size)).alias(
                "n_shifted"
            ),
        )
    )
    return _build_upsert_job(summaries, ["minute_start"], output, checkpoint)


def active_sensors(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    sizes: Sequence[int] = ROLLUP_WINDOW_SECONDS,
) -> StreamJob:
    """Upsert approximate distinct sensor counts per receipt-time window into ``summaries``.

    Counts are estimated from fixed-size HyperLogLog sketches.
    """
    keys = ["size_seconds", "window_start"]
    # Hash the IDs first because the sketch ignores empty strings.
    hashed = stream_readings(spark, source, any_order=True).select(
        xxhash64("sensor_id").alias("sensor"), "received_at"
    )
    summaries = (
        assign_rollup_windows(hashed, sizes, unix_seconds("received_at"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_estimate(hll_sketch_agg("sensor", SKETCH_PRECISION)).alias(
                "approx_sensors"
            ),
        )
    )
    return _build_upsert_job(summaries, keys, output, checkpoint)
