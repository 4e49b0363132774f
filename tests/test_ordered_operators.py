"""Tests that order-dependent operators match sequential results regardless of how keys are split into blocks."""

from __future__ import annotations

import random
import statistics
from functools import reduce
from itertools import accumulate, groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    session_window,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from emberline.operators import blocks, folds
from emberline.operators.blocks import BLOCK, MIN_BLOCK_ROWS_SETTING
from emberline.operators.disordered_sessions import reduce_out_of_order_sessions
from emberline.operators.folds import Reducer, reduce_by_key, rolling_reduce
from emberline.operators.joins import as_of_join
from emberline.operators.measures import count, first, highest, last, lowest, total
from emberline.operators.sessions import GAPS_PER_SEGMENT, aggregate_sessions
from emberline.operators.statistics import ranked_median, with_ranks, with_abs_diffs
from emberline.operators.throttle import throttle
from emberline.operators.timeline import Timeline
from emberline.operators.watermarks import Arrivals, with_watermark
from emberline.operators.windows import Windows, aggregate_count_windows
from emberline.session import default_settings
from tests import by_hand
from tests.comparison import assert_same_rows, max_partition_size, collect_rows


def generate_rows(n_rows=150, seed=1):
    rng = random.Random(seed)
    keys = ["busy"] * 5 + [None] * 3 + ["other"]
    rows = [
        (
            rng.choice(keys),
            rng.randrange(-40, 40),
            seq,
            rng.choice([None, *range(-9, 9)]),
        )
        for seq in range(n_rows)
    ]
    return [*rows, ("single", 0, n_rows, 1)]


ROWS = generate_rows()


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(
        ROWS, "key string, time bigint, seq bigint, value bigint"
    ).coalesce(2)


def in_order():
    return [
        list(rows)
        for _, rows in groupby(
            sorted(ROWS, key=lambda row: (str(row[0]), *row[1:3])), lambda row: row[0]
        )
    ]


def compute_aggregates(rows):
    values = [row[3] for row in rows if row[3] is not None]
    return (
        (sum(values), min(values), max(values), values[0], values[-1])
        if values
        else (None,) * 5
    )


@pytest.mark.parametrize(
    ("scan", "part"),
    [
        (Timeline.running, lambda rows, index: rows[: index + 1]),
        (Timeline.before, lambda rows, index: rows[:index]),
        (Timeline.after, lambda rows, index: rows[index + 1 :]),
        (Timeline.overall, lambda rows, index: rows),
    ],
    ids=["running", "before", "after", "overall"],
)
def test_scans(frame, any_blocks, scan, part):
    measures = {
        f"{agg_func.__name__}_value": agg_func("value")
        for agg_func in (total, lowest, highest, first, last)
    }
    result_df = scan(Timeline.of(frame, ["key"], ["time", "seq"]), **measures).rows
    expected = [
        (*row, *compute_aggregates(part(rows, index)))
        for rows in in_order()
        for index, row in enumerate(rows)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_lags_span_multiple_blocks(frame, any_blocks):
    lagged_df = (
        Timeline.of(frame, ["key"], ["time", "seq"])
        .lagged("value", [f"lag_{n}" for n in range(1, 13)])
        .rows
    )
    expected = [
        (*row, *(rows[index - n][3] if index >= n else None for n in range(1, 13)))
        for rows in in_order()
        for index, row in enumerate(rows)
    ]
    assert_same_rows(collect_rows(lagged_df), expected)


def test_skewed_key_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )
    with default_settings(spark, {MIN_BLOCK_ROWS_SETTING: "8192"}):
        timeline = Timeline.of(df, ["key"], ["time", "id"])
    block_sizes_df = timeline.frame.groupBy(*timeline.groups).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < max(
        600_000 / spark.sparkContext.defaultParallelism, 16_384
    )
    assert collect_rows(
        block_sizes_df.where(col(BLOCK).isNotNull()).select("key").distinct()
    ) == [(-1,)]


@pytest.mark.parametrize(
    "key",
    ["id % 3000", "if(id % 2 = 0, -1, id % 3000)"],
    ids=["small keys", "a busy key"],
)
def test_sort_parallelism_scales_with_row_count_without_changing_results(
    spark, monkeypatch, key
):
    def build_ranked_df():
        df = spark.range(30_000).selectExpr(
            f"{key} AS key", "id", "id * 7 % 11 AS value"
        )
        with default_settings(spark, {MIN_BLOCK_ROWS_SETTING: "512"}):
            timeline = Timeline.of(df, ["key"], ["id"]).lagged("value", ["previous"])
            return with_ranks(with_abs_diffs(timeline, "value"), "value").rows

    expected = collect_rows(build_ranked_df())
    monkeypatch.setattr(blocks, "TASK_ROWS", 500)
    monkeypatch.setattr(blocks, "BLOCKS_PER_CORE", 64)
    repartitioned_df = build_ranked_df()
    assert max_partition_size(repartitioned_df) < 3000
    assert_same_rows(collect_rows(repartitioned_df), expected)


@pytest.mark.parametrize("max_steps", [0, 5, 1000])
def test_watermark_lookup_and_sort_strategies_agree(spark, tiny_blocks, max_steps):
    rng = random.Random(2)
    arrival_seqs = [-(2**63), *sorted(rng.sample(range(-500, 500), 120)), 2**63 - 1]
    rows = [
        (seq, rng.choice([None, index // 3 - rng.randrange(6)]))
        for index, seq in enumerate(arrival_seqs)
    ]
    rows[0], rows[-1] = (arrival_seqs[0], -3), (arrival_seqs[-1], 99)
    expected = [
        (*row, max((ts - 7 for _, ts in rows[:index] if ts is not None), default=None))
        for index, row in enumerate(rows)
    ]
    watermarked_df = with_watermark(
        spark.createDataFrame(rows, "seq bigint, ts bigint"), 7, max_steps=max_steps
    )
    assert_same_rows(collect_rows(watermarked_df), expected)


def test_watermark_falls_back_to_sort_for_skewed_arrivals(spark):
    df = spark.range(40_000).selectExpr(
        "if(id = 0, -1000000000000000, id) AS seq", "id AS ts"
    )
    assert not Arrivals.of(df, "ts", "seq").are_spread_out()
    assert Arrivals.of(df.where("ts > 0"), "ts", "seq").are_spread_out()
    assert with_watermark(df, 0).where("watermark = ts - 1").count() == 39_999


@pytest.mark.parametrize("gap", [3, 25])
def test_throttle(frame, any_blocks, gap):
    expected = []
    for rows in in_order():
        expected += reduce(
            lambda acc, row: [*acc, row] if row[1] >= acc[-1][1] + gap else acc,
            rows,
            rows[:1],
        )
    assert_same_rows(
        collect_rows(throttle(Timeline.of(frame, ["key"], ["time", "seq"]), gap)),
        expected,
    )


def test_throttle_with_blocks_much_longer_than_gap(spark):
    with default_settings(spark, {MIN_BLOCK_ROWS_SETTING: "2000"}):
        timeline = Timeline.of(
            spark.range(0, 60_000, 3).selectExpr("'busy' AS key", "id"), ["key"], ["id"]
        )
        assert timeline.is_cut
        assert_same_rows(
            collect_rows(throttle(timeline, 10)),
            [("busy", time) for time in range(0, 60_000, 12)],
        )


def test_reduce_is_exact_when_result_depends_on_full_history(frame, any_blocks):
    def update_hash(acc, value):
        return (acc * 31 + value) % 1_000_003

    expected = [
        (
            rows[0][0],
            len(rows),
            reduce(update_hash, (row[3] for row in rows if row[3] is not None)),
        )
        for rows in in_order()
    ]
    assert_same_rows(
        collect_rows(
            reduce_by_key(
                frame, ["key"], ["time", "seq"], "value", Reducer(update_hash)
            )
        ),
        expected,
    )


def test_smoothing_near_constant_values_converges_in_few_passes(spark, monkeypatch):
    def smooth(acc, value):
        return 0.9 * acc + 0.1 * value

    materialize_spy = Mock(wraps=folds.materialize)
    monkeypatch.setattr(folds, "materialize", materialize_spy)
    df = spark.range(60_000).selectExpr(
        "'stuck' AS key", "id", "if(id % 30000 = 0, 99D, 20.3D) AS value"
    )
    with default_settings(spark, {MIN_BLOCK_ROWS_SETTING: "2000"}):
        [(_, _, smoothed)] = collect_rows(
            reduce_by_key(df, ["key"], ["id"], "value", Reducer(smooth))
        )
    assert (
        smoothed
        == reduce(smooth, [99.0, *[20.3] * 29_999] * 2)
        != reduce(smooth, [20.3] * 2000)
    )
    assert materialize_spy.call_count <= 6


def test_associative_reduce_preserves_order(frame, tiny_blocks):
    strings_df = frame.withColumn("value", col("seq").cast("string"))
    concatenated_df = rolling_reduce(
        strings_df,
        ["key"],
        ["time", "seq"],
        "value",
        Reducer(lambda a, b: f"{a} {b}", associative=True),
    )
    expected = [
        (row[2], text)
        for rows in in_order()
        for row, text in zip(
            rows, accumulate((str(row[2]) for row in rows), lambda a, b: f"{a} {b}")
        )
    ]
    assert_same_rows(collect_rows(concatenated_df.select("seq", "reduced")), expected)


def test_reduce_over_struct_column(frame):
    structs_df = frame.withColumn("value", struct("time", "seq"))
    max_time_reducer = Reducer(
        lambda acc, record: {**acc, "time": max(acc["time"], record["time"])}
    )
    reduced_df = reduce_by_key(structs_df, ["key"], ["seq"], "value", max_time_reducer)
    expected = [
        (rows[0][0], rows[-1][1], min(row[2] for row in rows)) for rows in in_order()
    ]
    assert_same_rows(collect_rows(reduced_df.select("key", "reduced.*")), expected)


def test_exact_median(frame, any_blocks):
    medians_df = (
        with_ranks(Timeline.of(frame, ["key"], ["seq"]), "value")
        .rows.groupBy("key")
        .agg(ranked_median("value"))
    )
    expected = [
        (
            rows[0][0],
            float(statistics.median(row[3] for row in rows if row[3] is not None)),
        )
        for rows in in_order()
    ]
    assert_same_rows(collect_rows(medians_df), expected)


def test_as_of_join(frame, any_blocks):
    right_df = frame.where("seq % 9 = 0").select(
        "key", "time", col("seq").alias("change"), "value"
    )
    joined_df = as_of_join(
        frame.drop("value"), right_df, ["key"], "time", "seq", "change"
    )
    expected = [
        (
            *row[:3],
            *[
                (None, None),
                *(
                    right[2:]
                    for right in rows
                    if right[2] % 9 == 0 and right[1] <= row[1]
                ),
            ][-1],
        )
        for rows in in_order()
        for row in rows
    ]
    assert_same_rows(collect_rows(joined_df), expected)


def test_batch_count_windows(frame, any_blocks):
    windows_df = aggregate_count_windows(
        frame, ["key"], ["time", "seq"], Windows(7, 3), {"seqs": total("seq")}
    )
    expected = [
        (rows[0][0], end // 3, sum(row[2] for row in rows[max(0, end - 7) : end]))
        for rows in in_order()
        for end in range(3, len(rows) + 1, 3)
    ]
    assert_same_rows(collect_rows(windows_df), expected)


def test_sessions_merge_across_segment_boundaries(spark):
    gap, rng = 3, random.Random(3)
    boundary = gap * GAPS_PER_SEGMENT
    boundary_rows = [
        (key, n * boundary + rng.randrange(-8, 8))
        for key in range(60)
        for n in (-1, 0, 1)
        for _ in range(5)
    ]
    long_session_df = spark.range(-5, 3 * boundary, gap).selectExpr(
        "-1 AS key", "id AS ts"
    )
    df = spark.createDataFrame(boundary_rows, "key int, ts bigint").union(
        long_session_df
    )
    builtin_df = df.groupBy(
        "key", session_window(timestamp_seconds("ts"), f"{gap} seconds").alias("span")
    ).count()
    expected_df = builtin_df.select(
        "key", unix_seconds("span.start"), unix_seconds("span.end"), "count"
    )
    assert_same_rows(
        collect_rows(aggregate_sessions(df, ["key"], gap, {"n": count()})),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize(("gap", "delay"), [(3, 0), (4, 6), (10, 3)])
def test_out_of_order_sessions(spark, gap, delay):
    rng = random.Random(gap)
    timestamps = [
        seq // 6 - int(rng.expovariate(1 / (gap + delay))) for seq in range(5000)
    ]
    readings = [
        by_hand.Reading(seq, str(int(rng.expovariate(0.2))), ts, 0.0, 0)
        for seq, ts in enumerate(timestamps)
    ]
    watermarked_df = with_watermark(spark.createDataFrame(readings).coalesce(2), delay)
    sessions_df = reduce_out_of_order_sessions(
        watermarked_df, ["sensor_id"], gap, {"n": count(), "low": lowest("temperature")}
    )
    columns = ["first_seq", "sensor_id", "session_start", "session_end", "n", "low"]
    assert_same_rows(
        collect_rows(sessions_df.select(*columns)),
        by_hand.sessionize_out_of_order(readings, gap, delay),
    )


def test_consecutive_late_rows_extend_open_session(spark, any_blocks):
    rng = random.Random(4)
    backlog = [100, 105, 110, *(95 - 2 * step - rng.randrange(7) for step in range(60))]
    timestamps = backlog + [
        120 + index // 2 - rng.choice([0, 0, 3, 6, 9, 12]) for index in range(0, 400, 5)
    ]
    readings = [
        by_hand.Reading(seq, "s", ts, float(seq % 7), 0)
        for seq, ts in enumerate(timestamps)
    ]
    watermarked_df = with_watermark(spark.createDataFrame(readings).coalesce(2), 4)
    sessions_df = reduce_out_of_order_sessions(
        watermarked_df, ["sensor_id"], 5, {"n": count(), "low": lowest("temperature")}
    )
    columns = ["first_seq", "sensor_id", "session_start", "session_end", "n", "low"]
    assert_same_rows(
        collect_rows(sessions_df.select(*columns)),
        by_hand.sessionize_out_of_order(readings, gap=5, delay=4),
    )
