"""Synthetic readings for load tests: each sensor follows a random walk from around 36 degrees, one step per second.

Random values are derived by hashing the seed, sensor ID and tick, so retried tasks produce the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    cos,
    explode,
    expr,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from emberline.operators.measures import total
from emberline.operators.timeline import Timeline

# Mean and standard deviation of starting temperatures, and the standard deviation of a step.
START_MEAN = 36.0
START_STDDEV = 20.0
STEP_STDDEV = 1.0

RANDOM_WALK_MEASURES = {"temperature": total("step")}


def gaussian(*seed_cols: Column) -> Column:
    """Derive a deterministic standard normal value from ``seed_cols`` using the Box-Muller transform."""

    def sample_uniform(salt: int) -> Column:
        return (shiftrightunsigned(xxhash64(lit(salt), *seed_cols), 11) + 1) / float(
            1 << 53
        )

    return sqrt(-2 * log(sample_uniform(0))) * cos(2 * math.pi * sample_uniform(1))


def with_random_steps(ticks_df: DataFrame, seed: int) -> DataFrame:
    """Add a random ``step`` for each ``sensor_id`` and ``tick``. Tick 0 includes the starting temperature."""
    sensor_id = col("sensor_id")
    tick = col("tick").cast("bigint")
    start_temperature = START_MEAN + START_STDDEV * gaussian(lit(seed), sensor_id)
    step = STEP_STDDEV * gaussian(lit(seed), sensor_id, tick)
    return ticks_df.withColumn(
        "step", when(tick == 0, start_temperature).otherwise(0.0) + step
    )


def generate_random_walks(
    sensors_df: DataFrame, n_ticks: int, seed: int = 0
) -> DataFrame:
    """Generate ``n_ticks`` readings for each ``sensor_id``, one per second starting at its ``start_ts``."""
    if n_ticks < 1:
        raise ValueError("n_ticks must be positive")
    ticks_df = sensors_df.withColumn(
        "tick", explode(sequence(lit(0), lit(n_ticks - 1)))
    )
    walks_df = (
        Timeline.of(with_random_steps(ticks_df, seed), ["sensor_id"], ["tick"])
        .running(**RANDOM_WALK_MEASURES)
        .rows
    )
    return walks_df.select(
        "sensor_id", (col("start_ts") + col("tick")).alias("ts"), "temperature"
    )


def stream_ticks(
    spark: SparkSession, n_sensors: int, ticks_per_batch: int
) -> DataFrame:
    """Return an unbounded stream of ``seq``, ``sensor_id`` and ``tick`` for ``sensor1`` through ``sensor<n>``."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", n_sensors * ticks_per_batch)
        .load()
    )
    return rate_df.select(
        col("value").alias("seq"),
        concat(lit("sensor"), col("value") % n_sensors + 1).alias("sensor_id"),
        expr(f"value div {n_sensors}").alias("tick"),
    )
