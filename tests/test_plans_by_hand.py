"""Test queries that SQL can't express against row-by-row references, error bounds or holdout accuracy."""

from __future__ import annotations

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberline.plans import (
    alerts,
    models,
    stream_windows,
    table_windows,
    watermarks,
    words,
)
from emberline.plans.common import SENSOR_MESSAGES_SQL, load_readings, build_parse_sql
from emberline.sources.generator import generate_random_walks
from tests import by_hand
from tests.comparison import assert_same_rows, collect_rows, run_sql

TEN_SECONDS_MICROS = 10_000_000


@pytest.fixture(scope="module")
def readings(fleet):
    return by_hand.load_readings(fleet)


@pytest.fixture(scope="module")
def lines(fleet):
    return pq.read_table(f"{fleet}/text_lines.parquet")["line"].to_pylist()


def assert_near_quantile(estimate, values, quantile, tolerance):
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) <= (quantile + tolerance) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - tolerance) * len(values) - 1


def test_rise_alerts_from_text_lines(spark, fleet, many_deliveries):
    expected = by_hand.compute_rise_alerts(
        by_hand.load_readings(fleet, from_lines=True), "received_at", TEN_SECONDS_MICROS
    )
    assert_same_rows(collect_rows(alerts.rising_alert_job(spark, fleet)), expected)


def test_rise_alerts_without_cancellation(spark, fleet, readings):
    expected = by_hand.compute_rise_alerts(
        readings, "received_at", TEN_SECONDS_MICROS, cancel_on_drop=False
    )
    assert_same_rows(
        collect_rows(alerts.rising_alert_uncancelled(spark, fleet)), expected
    )


def test_rise_alerts_by_event_time(spark, fleet, readings, any_blocks):
    assert_same_rows(
        collect_rows(alerts.rising_alert_event_time(spark, fleet)),
        by_hand.compute_rise_alerts(readings, "ts", 10),
    )


def test_sessionizes_out_of_order_stream(spark, fleet, readings, many_deliveries):
    expected = by_hand.sessionize_out_of_order(readings, gap=10, delay=20)
    assert_same_rows(
        collect_rows(stream_windows.watermarked_session_stream(spark, fleet)), expected
    )


def test_periodic_watermark_windows_include_all_on_time_readings_and_emit_once(
    spark, fleet, readings, many_deliveries
):
    on_time_by_window = defaultdict(list)
    all_by_window = defaultdict(list)
    for reading, watermark in by_hand.with_watermarks(readings, 3):
        window = (reading.sensor_id, reading.ts // 5 * 5)
        all_by_window[window].append(reading)
        if watermark < window[1] + 5:
            on_time_by_window[window].append(reading)
    rows = collect_rows(stream_windows.periodic_watermark_windows(spark, fleet))
    results = {row[:2]: row[2:] for row in rows}
    assert len(results) == len(rows) and set(on_time_by_window) <= set(results) <= set(
        all_by_window
    )
    for window, (max_ts, min_temperature, n_readings) in results.items():
        assert (
            len(on_time_by_window[window]) <= n_readings <= len(all_by_window[window])
        )
        included_readings = all_by_window[window][:n_readings]
        assert max_ts == max(reading.ts for reading in included_readings)
        assert min_temperature == min(
            reading.temperature for reading in included_readings
        )


def test_watermark_ignores_idle_partitions(spark, fleet, any_blocks):
    sql = f"""WITH {SENSOR_MESSAGES_SQL} SELECT appended_at, partition_id, sensor_id, ts, temperature
              FROM ({build_parse_sql("messages")}) ORDER BY appended_at, partition_id, msg_offset"""
    max_ts = defaultdict(int)
    last_seen_at = {}
    watermark = float("-inf")
    windows = defaultdict(list)
    for now, partition, sensor_id, ts, temperature in collect_rows(run_sql(sql, fleet)):
        if watermark < ts // 5 * 5 + 5:
            windows[sensor_id, ts // 5 * 5].append((ts, temperature))
        max_ts[partition], last_seen_at[partition] = max(max_ts[partition], ts), now
        watermark = max(
            watermark,
            min(max_ts[p] for p in max_ts if now < last_seen_at[p] + TEN_SECONDS_MICROS)
            - 20,
        )
    expected = [
        (*window, max(rows)[0], min(value for _, value in rows), len(rows))
        for window, rows in windows.items()
    ]
    assert_same_rows(
        collect_rows(stream_windows.idle_partition_watermark(spark, fleet)), expected
    )


def test_distinct_uppercase_characters(spark, fleet, lines):
    chars = set("".join(lines).upper()) - {" "}
    assert_same_rows(
        collect_rows(words.distinct_upper_chars(spark, fleet)),
        [(char, char == "H") for char in chars],
    )


def test_frequent_word_estimates_are_within_error_bounds(
    spark, test_data, many_deliveries
):
    data_dir = f"{test_data}/sf0.01"
    lines = pq.read_table(f"{data_dir}/text_lines.parquet")["line"].to_pylist()
    counts = Counter(word for line in lines for word in line.split(" ") if word)
    n_words = counts.total()
    estimates = dict(collect_rows(words.approx_frequent_words(spark, data_dir)))
    assert {word for word, count in counts.items() if count >= n_words / 1000} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert abs(estimate - counts[word]) <= n_words / 2000 <= counts[word]


def test_active_sensor_estimates(spark, fleet, readings):
    sensor_ids_by_window = defaultdict(list)
    for reading in readings:
        for size in (60, 3600, 86400):
            sensor_ids_by_window[
                size, reading.received_at // 1_000_000 // size * size
            ].append(reading.sensor_id)
    rows = collect_rows(stream_windows.approx_active_sensors(spark, fleet))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*window, len(ids)) for window, ids in sensor_ids_by_window.items()],
    )
    for size, start, _, estimate in rows:
        exact = len(set(sensor_ids_by_window[size, start]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, exact / 10)


def test_temperature_quantile_estimates(spark, fleet, readings):
    temperatures_by_hour = defaultdict(list)
    for reading in readings:
        temperatures_by_hour[reading.ts // 3600 * 3600].append(reading.temperature)
    rows = collect_rows(table_windows.approx_temperature_quantiles(spark, fleet))
    assert_same_rows(
        [row[:2] for row in rows],
        [(start, len(values)) for start, values in temperatures_by_hour.items()],
    )
    for start, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_near_quantile(estimate, temperatures_by_hour[start], quantile, 0.005)


def test_recommended_watermark_delays_match_lag_quantiles(spark, fleet, readings):
    lags = [
        max(0, max_ts - reading.ts)
        for reading, max_ts in by_hand.with_watermarks(readings, 0)
    ]
    rows = sorted(collect_rows(watermarks.approx_watermark_delay_advice(spark, fleet)))
    assert [row[:3] for row in rows] == [
        (percentile, len(readings), max(lags)) for percentile in (50, 90, 95, 99)
    ]
    for percentile, _, _, delay in rows:
        assert_near_quantile(delay, lags, percentile / 100, 0.002)


def test_generated_readings_are_random_walks_starting_after_last_timestamp(
    spark, fleet, readings
):
    walks = defaultdict(list)
    start_times_df = (
        load_readings(spark, fleet)
        .groupBy("sensor_id")
        .agg((F.max("ts") + 1).alias("start_ts"))
    )
    for sensor_id, ts, temperature in sorted(
        collect_rows(generate_random_walks(start_times_df, 60))
    ):
        walks[sensor_id].append((ts, temperature))
    last_times = {
        sensor_id: series[-1].ts
        for sensor_id, series in by_hand.group_by_sensor(readings, "ts").items()
    }
    assert {sensor_id: [ts for ts, _ in walk] for sensor_id, walk in walks.items()} == {
        sensor_id: list(range(ts + 1, ts + 61)) for sensor_id, ts in last_times.items()
    }
    steps = [
        current[1] - previous[1]
        for walk in walks.values()
        for previous, current in pairwise(walk)
    ]
    assert (
        abs(statistics.fmean(steps)) < 0.1 and abs(statistics.pstdev(steps) - 1) < 0.1
    )
    assert 12 < statistics.pstdev(walk[0][1] for walk in walks.values()) < 28


def test_clipped_baselines(spark, fleet, readings, any_blocks):
    assert_same_rows(
        collect_rows(models.clipped_sensor_baselines(spark, fleet)),
        by_hand.compute_clipped_baselines(readings),
    )


def test_clusters_are_compact_and_converged(spark, fleet, readings):
    expected_features = []
    for sensor_id, series in by_hand.group_by_sensor(readings, "ts").items():
        values = [reading.temperature for reading in series]
        if len(values) >= 10:
            expected_features.append(
                (
                    sensor_id,
                    statistics.fmean(values),
                    statistics.median(abs(b - a) for a, b in pairwise(values)),
                )
            )
    rows = collect_rows(models.sensor_profile_clusters(spark, fleet))
    assert_same_rows([row[:3] for row in rows], expected_features)

    points, clusters = np.array([row[1:3] for row in rows]), np.array(
        [row[3] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(rows)), clusters].sum()
        <= 0.4 * (points**2).sum()
    )


def test_forecast_outperforms_naive_baseline(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    holdout = [
        (
            series[index].seq,
            sensor_id,
            series[index].temperature,
            series[index - 1].temperature,
        )
        for sensor_id, series in by_hand.group_by_sensor(
            by_hand.load_readings(data_dir), "ts"
        ).items()
        for index in range(len(series) - len(series) // 5, len(series))
    ]
    rows = collect_rows(models.next_temperature_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], holdout)
    actual, previous, predicted = np.array([row[2:] for row in rows]).T
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        previous - actual
    )


def test_risk_model_meets_auc_and_brier_score_thresholds_on_holdout(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    holdout = [
        (
            series[index].seq,
            sensor_id,
            any(reading.temperature > 30 for reading in series[index + 1 : index + 6]),
        )
        for sensor_id, series in by_hand.group_by_sensor(
            by_hand.load_readings(data_dir), "ts"
        ).items()
        for index in range(len(series) - len(series) // 5, len(series) - 5)
        if series[index].temperature <= 30
    ]
    rows = collect_rows(models.high_temperature_risk_model(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], holdout)
    labels = np.array([row[2] for row in rows])
    risk = np.array([row[3] for row in rows])
    assert ((0 <= risk) & (risk <= 1)).all()
    assert (risk[labels][:, None] > risk[~labels][None]).mean() >= 0.7
    assert ((risk - labels) ** 2).mean() < labels.var()
