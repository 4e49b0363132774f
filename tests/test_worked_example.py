"""Test operators on a small out-of-order dataset against manually computed results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from emberline.operators.alerts import (
    is_jump,
    find_sustained_rises,
    with_previous_temperature,
)
from emberline.operators.measures import COUNTED_EXTREMES, summarize
from emberline.operators.watermarks import classify_lateness, with_watermark
from emberline.operators.windows import Windows, aggregate_windows
from emberline.operators.words import count_words
from emberline.streaming.windows import accepted
from tests.comparison import assert_same_rows, collect_rows

# (sensor_id, ts, temperature) tuples in arrival order.
FEED = [
    *[
        ("a", 101, 1),
        ("a", 102, 2),
        ("a", 103, 3),
        ("a", 119, 4),
        ("a", 103, 5),
        ("a", 108, 6),
        ("a", 103, 7),
    ],
    *[
        ("a", 103, 9),
        ("a", 103, 10),
        ("a", 103, 14),
        ("a", 130, 6),
        ("a", 131, 6),
        ("b", 263, 9),
        ("b", 922, 3),
    ],
]
FIVE_SECOND_WINDOWS = Windows.tumbling(5)


@pytest.fixture
def readings(spark):
    rows = [
        (seq, sensor_id, ts, float(temperature))
        for seq, (sensor_id, ts, temperature) in enumerate(FEED, 1)
    ]
    return spark.createDataFrame(
        rows, "seq bigint, sensor_id string, ts bigint, temperature double"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("delay", "grace", "expected"),
    [
        (20, 1, {}),
        (10, 5, dict.fromkeys([5, 7, 8, 9, 10], "refire")),
        (10, 1, dict.fromkeys([5, 7, 8, 9, 10], "late")),
        (1, 0, dict.fromkeys([5, 6, 7, 8, 9, 10], "late")),
    ],
)
def test_classifies_lateness(readings, delay, grace, expected):
    windowed_df = FIVE_SECOND_WINDOWS.assign(with_watermark(readings, delay))
    statuses_df = windowed_df.select(
        "seq", classify_lateness(FIVE_SECOND_WINDOWS.end, grace).alias("status")
    )
    assert dict(collect_rows(statuses_df.where("status <> 'on_time'"))) == expected


def test_windows_with_and_without_punctuated_watermark(readings):
    later_windows = [
        ("a", 115, 119, 4.0, 1),
        ("a", 130, 131, 6.0, 2),
        ("b", 260, 263, 9.0, 1),
        ("b", 920, 922, 3.0, 1),
    ]
    complete_df = aggregate_windows(
        readings, ["sensor_id"], FIVE_SECOND_WINDOWS, COUNTED_EXTREMES
    )
    assert_same_rows(
        collect_rows(complete_df),
        [("a", 100, 103, 1.0, 8), ("a", 105, 108, 6.0, 1), *later_windows],
    )
    watermarked_df = with_watermark(
        readings, 1, time=when(col("sensor_id") == "a", col("ts"))
    )
    punctuated_df = summarize(
        accepted(watermarked_df, FIVE_SECOND_WINDOWS),
        ["sensor_id", "window_start"],
        COUNTED_EXTREMES,
    )
    assert_same_rows(
        collect_rows(punctuated_df), [("a", 100, 103, 1.0, 3), *later_windows]
    )


@pytest.mark.parametrize(("initial", "first"), [(0.0, [("b", 0.0, 9.0)]), (None, [])])
def test_detects_temperature_jumps(readings, initial, first):
    jumps_df = with_previous_temperature(readings, initial=initial).where(is_jump(3))
    expected = [("a", 10.0, 14.0), ("a", 14.0, 6.0), ("b", 9.0, 3.0), *first]
    assert_same_rows(
        collect_rows(
            jumps_df.select("sensor_id", "previous_temperature", "temperature")
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("cancel_on_drop", "uncancelled"), [(True, []), (False, [("a", 101)])]
)
def test_detects_sustained_rises(readings, cancel_on_drop, uncancelled):
    rises_df = find_sustained_rises(
        readings, "ts", 10, cancel_on_drop=cancel_on_drop
    ).select("sensor_id", "ts")
    assert_same_rows(collect_rows(rises_df), [("a", 130), ("b", 263), *uncancelled])


def test_word_count(spark):
    lines_df = spark.createDataFrame(
        zip(["it is warm", "It is  cold ", "", "  "]), "line string"
    )
    assert dict(collect_rows(count_words(lines_df))) == {
        "it": 1,
        "It": 1,
        "is": 2,
        "warm": 1,
        "cold": 1,
        "": 2,
    }
