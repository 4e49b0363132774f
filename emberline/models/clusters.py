"""Clustering of sensors by mean temperature and volatility, so that similar sensors can share alert rules."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    stddev_pop,
    struct,
)

from emberline.operators.statistics import ranked_median, with_ranks, with_abs_diffs
from emberline.operators.timeline import Timeline
from emberline.storage import materialize


class PoorFitError(RuntimeError):
    """Raised when no clustering meets the unexplained variance and assignment stability thresholds."""


def compute_sensor_features(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute ``mean_temperature`` and ``median_step`` for each sensor.

    ``median_step`` is the exact median absolute difference between consecutive readings.
    """
    diffs = with_abs_diffs(
        Timeline.of(readings, ["sensor_id"], ["ts", "seq"]), "temperature"
    ).select("temperature", "step")
    features = (
        with_ranks(diffs, "step")
        .rows.groupBy("sensor_id")
        .agg(
            count("*").alias("n_readings"),
            avg("temperature").alias("mean_temperature"),
            ranked_median("step").alias("median_step"),
        )
    )
    return features.where(col("n_readings") >= min_readings).drop("n_readings")


def with_clusters(
    df: DataFrame,
    feature_columns: Sequence[str],
    n_clusters: int = 5,
    seed: int = 0,
    *,
    max_unexplained: float = 0.4,
    min_stability: float = 0.98,
    attempts: int = 8,
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised features, numbering clusters in sorted centre order.

    A fit is accepted if no cluster is empty, within-cluster variance is at most ``max_unexplained`` of the total, and
    at least ``min_stability`` of the rows are nearest to their assigned cluster's mean. Raises :class:`PoorFitError`
    if no fit is accepted after ``attempts`` initialisations.
    """
    df = materialize(df)
    moments = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in feature_columns)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_columns, moments)
    ]
    points = df.select(array(*scaled_features).alias("point"))
    centres = [row.point for row in points.distinct().limit(n_clusters + 1).collect()]
    if len(centres) > n_clusters:
        max_mse = max_unexplained * sum(bool(stddev) for _, stddev in moments)
        fits = (
            _fit_kmeans(points, n_clusters, seed, attempt)
            for attempt in range(attempts)
        )
        accepted = (
            candidate
            for candidate, mse, stability in fits
            if mse <= max_mse and stability >= min_stability
        )
        if not (centres := next(accepted, None)):
            raise PoorFitError(
                f"none of {attempts} fits of {n_clusters} clusters is tight and settled enough"
            )
    return df.withColumn(
        "cluster_no", _nearest_centre(scaled_features, sorted(centres))
    )


def _fit_kmeans(
    points: DataFrame, n_clusters: int, seed: int, attempt: int
) -> tuple[list[list[float]], float, float]:
    """Fit k-means and return the centres, the mean squared distance to the assigned cluster's mean, and the stability.

    Stability is the fraction of points that are nearest to their assigned cluster's mean. Each successive attempt uses
    more initialisation steps, a higher iteration limit and a tighter tolerance.
    """
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    params = {
        "initSteps": 2 + attempt,
        "maxIter": 100 << attempt,
        "tol": 1e-3 / 10**attempt,
    }
    model = KMeans(k=n_clusters, seed=seed + attempt, **params).fit(vectors)
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    point = [col("point")[axis] for axis in range(len(centres[0]))]
    cluster = _nearest_centre(point, centres)
    means = [
        mean
        for _, *mean in sorted(points.groupBy(cluster).agg(*map(avg, point)).collect())
    ]
    if len(means) < n_clusters:
        return centres, math.inf, 0.0
    distances = _squared_distances(point, means)
    sq_error = get(distances, cluster)
    return (
        centres,
        *points.agg(
            avg(sq_error), avg((sq_error <= array_min(distances)).cast("int"))
        ).first(),
    )


def _squared_distances(
    point: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    return array(
        *(sum((x - c) * (x - c) for x, c in zip(point, centre)) for centre in centres)
    )


def _nearest_centre(
    point: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    if not centres:
        return lit(0)
    distances = _squared_distances(point, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
