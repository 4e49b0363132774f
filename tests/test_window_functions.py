"""Test user-defined window functions and aggregates against manually computed results."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql.types import StructType

from emberline.jobs import summaries, windows
from emberline.operators.window_functions import (
    Aggregate,
    WindowFunction,
    partial_aggregate,
    apply_to_windows,
)
from emberline.operators.windows import Windows
from emberline.plans.stream_windows import MOST_COMMON_DEGREE, OUTLIERS
from emberline.sources.tables import SENSOR_READINGS
from emberline.streaming.accumulators import _AccumulatorMerger
from tests.comparison import assert_same_rows, collect_rows
from tests.site import collect_sorted_rows


def test_window_is_processed_once_on_close(site):
    site.land(
        SENSOR_READINGS, (1, "a", 30, 50.0), (2, "a", 10, 20.0), (3, "a", 79, 0.0)
    )
    assert (
        site.run(windows.processed_windows, SENSOR_READINGS, function=OUTLIERS)
        .read("results")
        .isEmpty()
    )
    site.land(
        SENSOR_READINGS,
        (4, "a", 10, 31.0),
        (5, "a", 5, 10.0),
        (6, "a", 80, 0.0),
        (7, "a", 6, 99.0),
    )
    job = site.run(windows.processed_windows, SENSOR_READINGS, function=OUTLIERS)
    assert sorted(collect_rows(job.read("results"))) == [
        (1, "a", 0, 4, 50.0, 20.0, 4),
        (4, "a", 0, 3, 31.0, 20.0, 4),
    ]


def test_unkeyed_window_streams_rows_in_order_and_rejects_undeclared_passes(spark):
    def check_row_order(window):
        yield len(window.key), window.start, window.end, all(
            row.id == index for index, row in enumerate(window.rows())
        )

    df = spark.range(50_000).selectExpr("id", "60L AS window_start").repartition(3)
    window_fn = WindowFunction(
        check_row_order, "n_keys int, start bigint, end bigint, sorted boolean"
    )
    assert collect_rows(
        apply_to_windows(df, [], Windows.tumbling(60), ["id"], window_fn)
    ) == [(0, 60, 120, True)]

    two_pass_fn = WindowFunction(
        lambda window: [*check_row_order(window), *check_row_order(window)],
        window_fn.schema,
    )
    with pytest.raises(PySparkException, match="more often than it has declared"):
        apply_to_windows(df, [], Windows.tumbling(60), ["id"], two_pass_fn).collect()


def test_accumulators_merge_across_batches_regardless_of_lateness(site):
    site.land(
        SENSOR_READINGS, (1, "a", 5, -0.5), (2, "a", 6, -0.0), (3, "a", 10**6, 7.0)
    )
    site.run(
        summaries.aggregated_windows, SENSOR_READINGS, aggregate=MOST_COMMON_DEGREE
    )
    site.land(
        SENSOR_READINGS, (0, "a", 7, 0.9), (5, "a", 3599, -1.0), (6, "a", 8, 1e300)
    )
    job = site.run(
        summaries.aggregated_windows, SENSOR_READINGS, aggregate=MOST_COMMON_DEGREE
    )
    assert sorted(collect_rows(job.read("summaries"))) == [
        ("a", 0, 5, 3, -1.0, 2),
        ("a", 997_200, 1, 1, 7.0, 1),
    ]


def test_nested_accumulators_are_restored_from_state_store_as_dicts(site):
    temperatures_by_seq_agg = Aggregate(
        create=lambda: {"seen": {}},
        add=lambda acc, row: {"seen": acc["seen"] | {row.seq: row.temperature}},
        merge=lambda acc, other: {"seen": acc["seen"] | other["seen"]},
        result=lambda acc: (acc["seen"], (min(acc["seen"]), max(acc["seen"]))),
        accumulator_type="struct<seen: map<bigint, double>>",
        schema="seen map<bigint, double>, span struct<low: bigint, high: bigint>",
    )
    for reading in ((2, "a", 5, 1.5), (1, "a", 6, 2.5)):
        site.land(SENSOR_READINGS, reading)
        job = site.run(
            summaries.aggregated_windows,
            SENSOR_READINGS,
            aggregate=temperatures_by_seq_agg,
        )
    assert job.read("summaries").collect() == [("a", 0, {1: 2.5, 2: 1.5}, (1, 2))]
    assert site.state_keys(stateVarName="accumulator") == [("a", 0)]


def test_partial_aggregate_emits_one_accumulator_per_task_for_hot_key(spark):
    count_agg = Aggregate(
        int,
        lambda n, row: n + 1,
        int.__add__,
        lambda n: (str(n),),
        "bigint",
        "n string",
    )
    partial_df = partial_aggregate(
        spark.range(0, 30_000, 1, 3).selectExpr("'busy' AS key", "id"),
        ["key"],
        count_agg,
    )
    assert (
        collect_sorted_rows(partial_df, "key", "accumulator") == [("busy", 10_000)] * 3
    )


@pytest.mark.parametrize("keys", [[], ["key"], ["odd", "key"]])
def test_partial_aggregate_groups_by_any_number_of_keys_including_nulls(spark, keys):
    count_agg = Aggregate(
        int, lambda n, row: n + 1, int.__add__, lambda n: (n,), "bigint", "n bigint"
    )
    df = spark.range(0, 10, 1, 1).selectExpr(
        "if(id < 3, NULL, 'a') AS key", "id % 2 AS odd"
    )
    assert_same_rows(
        collect_rows(partial_aggregate(df, keys, count_agg)),
        collect_rows(df.groupBy(*keys).count()),
    )


def test_merge_builds_one_arrow_array_regardless_of_accumulator_count(
    spark, monkeypatch
):
    schemas = (
        f"accumulator {MOST_COMMON_DEGREE.accumulator_type}",
        f"key string, {MOST_COMMON_DEGREE.schema}",
    )
    merger = _AccumulatorMerger(MOST_COMMON_DEGREE, *map(StructType.fromDDL, schemas))
    merger.state = Mock(get=lambda: None)
    monkeypatch.setattr(pa, "array", Mock(wraps=pa.array))
    partial_rows = [Row(key="a", accumulator=[(1.0, 1), (2.0, 3)])] * 50
    assert list(merger.handleInputRows(("a",), iter(partial_rows), None)) == [
        ("a", 200, 2, 2.0, 150)
    ]
    assert pa.array.call_count == 1


def test_aggregate_counts_duplicates_and_skips_invalid_readings(site):
    # The invalid readings are synthetic test data.
    site.land(
        SENSOR_READINGS,
        (1, None, 5, 1.0),
        (2, "a", None, 1.0),
        (3, "a", 5, None),
        (4, "a", 5, float("nan")),
    )
    job = site.run(
        summaries.aggregated_windows, SENSOR_READINGS, aggregate=MOST_COMMON_DEGREE
    )
    assert job.read("summaries").isEmpty()
    site.land(SENSOR_READINGS, (5, "", 5, 2.5), (5, "", 5, 2.5), (6, "", 5, 1.5))
    job.run()
    assert collect_rows(job.read("summaries")) == [("", 0, 3, 2, 2.0, 2)]
