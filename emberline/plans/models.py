"""Queries that fit models to the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.models.baselines import compute_clipped_baselines
from emberline.models.clusters import compute_sensor_features, with_clusters
from emberline.models.forecasts import forecast_next_temperature, score_high_risk
from emberline.models.thresholds import learn_jump_thresholds
from emberline.plans.common import READINGS_SQL, load_readings


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline temperature range, iteratively removing outliers until none remain."""
    return compute_clipped_baselines(load_readings(spark, data_dir))


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into five clusters by mean temperature and median change between readings."""
    return with_clusters(
        compute_sensor_features(load_readings(spark, data_dir)),
        ["mean_temperature", "median_step"],
    )


LEARNED_THRESHOLDS_SQL = f"""WITH {READINGS_SQL},
steps AS (SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) AS step
          FROM readings),
listed AS (SELECT sensor_id, list(step ORDER BY seq)[2:] AS steps, count(step) // 2 AS n_train FROM steps
           GROUP BY sensor_id),
learned AS (SELECT *, list_sort(steps[:n_train])[(95 * n_train + 99) // 100] AS usual,
                   if(n_train >= 20, greatest(1.0, 3 * usual), 10.0) AS threshold
            FROM listed)
SELECT sensor_id, n_train, len(steps) - n_train AS n_test, threshold,
       len(list_filter(steps[n_train + 1:], lambda step: step > threshold)) AS n_alerts
FROM learned"""


def learned_change_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a jump threshold on each sensor's earlier readings and count the alerts it triggers on the later ones."""
    return learn_jump_thresholds(load_readings(spark, data_dir))


def next_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead temperature forecasts for the last 20% of each sensor's readings."""
    return forecast_next_temperature(load_readings(spark, data_dir))


def high_temperature_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out low readings with the probability that the sensor exceeds 30 degrees within five readings."""
    return score_high_risk(load_readings(spark, data_dir))
