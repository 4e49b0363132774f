"""Tests that models handle degenerate input and avoid data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression

from emberline.models import forecasts
from emberline.models.baselines import compute_clipped_baselines
from emberline.models.clusters import with_clusters
from emberline.models.forecasts import forecast_next_temperature, score_high_risk
from emberline.operators.blocks import MIN_BLOCK_ROWS_SETTING
from emberline.session import default_settings
from tests.comparison import assert_same_rows, max_partition_size, collect_rows


def create_readings_df(spark, temperatures):
    rows = [
        (seq, "a", seq, float(temperature))
        for seq, temperature in enumerate(temperatures)
    ]
    return spark.createDataFrame(
        rows, "seq bigint, sensor_id string, ts bigint, temperature double"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("model", "score"),
    [(forecast_next_temperature, "predicted"), (score_high_risk, "risk")],
)
def test_holdout_readings_do_not_leak_into_earlier_scores(spark, model, score):
    rng = random.Random(0)
    history = [27 + 2 * math.sin(n / 9) + rng.gauss(0, 1) for n in range(400)] + [28]
    scores = [
        collect_rows(
            model(create_readings_df(spark, history + [future_value] * 99))
            .where("seq = 400")
            .select(score)
        )
        for future_value in (0, 90)
    ]
    assert scores[0]
    assert_same_rows(*scores)


@pytest.mark.parametrize(
    "temperatures",
    [[], [5] * 60, [1e300, -1e300] * 30],
    ids=["none", "constant", "huge"],
)
def test_scores_stay_finite(spark, temperatures):
    readings_df = create_readings_df(spark, temperatures)
    predictions = forecast_next_temperature(readings_df).collect()
    assert len(predictions) == len(temperatures) // 5 and all(
        math.isfinite(row.predicted) for row in predictions
    )
    assert all(0 <= row.risk <= 1 for row in score_high_risk(readings_df).collect())


@pytest.fixture
def cached_examples(monkeypatch):
    """Record the row count of the largest training partition for each fit, or 0 if the data is not cached."""
    original_fit = GeneralizedLinearRegression.fit
    max_partition_sizes = []

    def fit_spy(self, training_df):
        max_partition_sizes.append(
            max_partition_size(training_df) if training_df.is_cached else 0
        )
        return original_fit(self, training_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", fit_spy)
    return max_partition_sizes


def create_waveform_df(spark, n_readings, sensor_id_expr):
    columns = [
        "id AS seq",
        f"string({sensor_id_expr}) AS sensor_id",
        "id AS ts",
        "27 + 4 * sin(id / 100) AS temperature",
    ]
    return spark.range(n_readings).selectExpr(*columns)


def test_single_pass_fit_does_not_cache_training_data(spark, cached_examples):
    assert (
        forecast_next_temperature(create_waveform_df(spark, 1000, "id % 10")).count()
        == 200
    )
    assert cached_examples == [0]


def test_iterative_fit_caches_training_data_in_bounded_partitions(
    spark, cached_examples, monkeypatch
):
    monkeypatch.setattr(forecasts, "EXAMPLES_PER_TASK", 100)
    score_high_risk(create_waveform_df(spark, 4000, "id % 10"))
    assert 0 < max(cached_examples) <= 150


def test_block_size_stays_bounded_for_skewed_sensor(spark, monkeypatch):
    monkeypatch.setattr(forecasts, "BLOCK_ROWS", 100)
    n_readings = 2000 * spark.sparkContext.defaultParallelism
    with default_settings(spark, {MIN_BLOCK_ROWS_SETTING: "64"}):
        timeline = forecasts._build_lagged_timeline(
            create_waveform_df(spark, n_readings, "0")
        )
    rows = collect_rows(timeline.frame.select(*timeline.groups, "seq", "number", "n"))
    assert max(Counter(row[:2] for row in rows).values()) <= 150
    assert sorted(row[2:] for row in rows) == [
        (seq, seq + 1, n_readings) for seq in range(n_readings)
    ]


def test_clipping_iterates_until_convergence(spark, any_blocks):
    temperatures = [0.0] * 30 + [10.0**power for power in range(20)]
    assert collect_rows(
        compute_clipped_baselines(create_readings_df(spark, temperatures))
    ) == [("a", 50, 30, 20, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("n_points", [0, 1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, n_points):
    points = [(1.0, 10.0**-n) for n in range(n_points)]
    points_df = spark.createDataFrame(
        points + points[:1] * 500, "constant double, x double"
    )
    assert {
        row.cluster_no for row in with_clusters(points_df, points_df.columns).collect()
    } == set(range(min(n_points, 5)))
