"""Per-sensor baseline temperature ranges, computed by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
)

from emberline.operators.blocks import BLOCK, join_block_metadata
from emberline.operators.timeline import Timeline
from emberline.storage import materialize

BASELINE_SCHEMA = (
    "sensor_id string, n_readings bigint, n_kept bigint, n_rounds int, "
    "mean_temperature double, min_temperature double, max_temperature double"
)
BASELINE_COLUMNS = [field.split()[0] for field in BASELINE_SCHEMA.split(", ")]


def compute_clipped_baselines(
    readings: DataFrame, n_sigma: float = 3.0, tolerance: float = 1e-6
) -> DataFrame:
    """Compute per-sensor temperature statistics after sigma clipping until no outliers remain.

    ``n_rounds`` counts the iterations that removed outliers. Readings are pre-aggregated to a count per distinct
    temperature. Sensors whose counts fit in one task are clipped there; the rest use distributed aggregation on each
    iteration.
    """
    counts = readings.groupBy("sensor_id", "temperature").agg(
        count("*").alias("weight")
    )
    timeline = Timeline.of(counts, ["sensor_id"], ["temperature"])
    if not timeline.is_cut:
        return _clip_in_tasks(counts, n_sigma, tolerance)
    counts = materialize(timeline.frame)
    local_baselines = _clip_in_tasks(
        counts.where(col(BLOCK).isNull()), n_sigma, tolerance
    )
    return local_baselines.unionByName(
        _clip_across_tasks(counts.where(col(BLOCK).isNotNull()), n_sigma, tolerance)
    )


def _clip_in_tasks(counts: DataFrame, n_sigma: float, tolerance: float) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("counts").value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            values, weights = (
                column.to_numpy()
                for column in batch.column("counts").flatten().flatten()
            )
            n_readings = np.add.reduceat(weights, starts)
            n_rounds = np.zeros(len(starts), np.int32)
            while True:
                n_kept = np.add.reduceat(weights, starts)
                mean = np.add.reduceat(weights * values, starts) / n_kept
                distance = np.where(
                    weights > 0, np.abs(values - np.repeat(mean, lengths)), 0.0
                )
                stddev = np.sqrt(
                    np.add.reduceat(weights * distance**2, starts) / n_kept
                )
                is_outlier = distance > np.repeat(n_sigma * stddev + tolerance, lengths)
                if not is_outlier.any():
                    break
                n_rounds += np.logical_or.reduceat(is_outlier, starts)
                weights = np.where(is_outlier, 0, weights)
            minima = np.minimum.reduceat(np.where(weights > 0, values, np.inf), starts)
            maxima = np.maximum.reduceat(np.where(weights > 0, values, -np.inf), starts)
            yield pa.record_batch(
                [
                    batch.column("sensor_id"),
                    n_readings,
                    n_kept,
                    n_rounds,
                    mean,
                    minima,
                    maxima,
                ],
                BASELINE_COLUMNS,
            )

    histograms = counts.groupBy("sensor_id").agg(
        sort_array(collect_list(struct("temperature", "weight"))).alias("counts")
    )
    return histograms.mapInArrow(clip_batches, BASELINE_SCHEMA)


def _clip_across_tasks(
    counts: DataFrame, n_sigma: float, tolerance: float
) -> DataFrame:
    """Sigma-clip sensors whose counts span multiple tasks.

    Inliers always form a contiguous temperature range, so the state between iterations is one row per sensor.
    """
    keys = ["sensor_id"]
    temperature = col("temperature")
    weight = col("weight")
    distance = F.abs(temperature - col("mean_temperature"))
    inlier_aggs = [
        F.sum(weight).alias("n_kept"),
        (F.sum(weight * temperature) / F.sum(weight)).alias("mean_temperature"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
    ]
    initial_columns = {
        "n_readings": col("n_kept"),
        "n_rounds": lit(0),
        "_clipping": lit(True),
    }
    state = materialize(
        counts.groupBy(*keys).agg(*inlier_aggs).withColumns(initial_columns)
    )
    while not (unconverged := state.where("_clipping")).isEmpty():
        inliers = join_block_metadata(counts, unconverged, keys, "inner").where(
            temperature.between(col("min_temperature"), col("max_temperature"))
        )
        stddev = sqrt(F.sum(weight * distance * distance) / F.sum(weight))
        thresholds = inliers.groupBy(*keys).agg(
            (n_sigma * stddev + tolerance).alias("_reach")
        )
        had_outliers = col("n_kept") < col("_n_before")
        clipped = (
            join_block_metadata(inliers, thresholds, keys)
            .where(distance <= col("_reach"))
            .groupBy(*keys, "n_readings", "n_rounds", col("n_kept").alias("_n_before"))
            .agg(*inlier_aggs)
            .withColumns(
                {
                    "n_rounds": col("n_rounds") + had_outliers.cast("int"),
                    "_clipping": had_outliers,
                }
            )
        )
        state = materialize(
            state.where(~col("_clipping")).unionByName(clipped.drop("_n_before"))
        )
    return state.select(*BASELINE_COLUMNS)
