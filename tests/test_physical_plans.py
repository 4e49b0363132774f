"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from emberline.operators import blocks
from emberline.operators.joins import interval_anti_join, interval_join
from emberline.plans import joins, patterns, table_windows, watermarks
from emberline.session import default_settings


@pytest.fixture
def plan_of(spark, fleet, capsys):
    def explain(query):
        query(spark, fleet).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_windows_use_column_pruning_predicate_pushdown_and_partial_aggregation(plan_of):
    plan = plan_of(table_windows.sliding_window_backfill)
    assert "ReadSchema: struct<sensor_id:string,ts:bigint,temperature:double>" in plan
    assert "LessThanOrEqual(ts,9999999999)" in plan and "partial_min" in plan
    assert extract_operators(plan).count("Exchange") == 1


def test_second_granularity_watermark_avoids_shuffle(plan_of):
    operators = extract_operators(plan_of(watermarks.bounded_watermark_status))
    lookup_operators = operators[
        operators.index("Coalesce") : operators.index("BroadcastExchange")
    ]
    assert "Exchange" not in operators and "BroadcastHashJoin" in operators
    assert all(
        operators.count(name) == lookup_operators.count(name)
        for name in ("Sort", "Window")
    )


def test_split_key_is_partitioned_by_block_and_joins_only_broadcast_summaries(
    plan_of, tiny_blocks
):
    plan = plan_of(joins.latest_setpoint_enrichment)
    assert re.search(r"hashpartitioning\(.*_block", plan)
    assert not re.search("SinglePartition|SortMergeJoin|Python|InArrow", plan)


def test_oversized_block_summaries_are_not_broadcast(spark, monkeypatch):
    def get_plan(n_values):
        states_df = spark.range(4).selectExpr("id", f"sequence(1, {n_values}) AS state")
        return (
            blocks.join_block_metadata(spark.range(4), states_df, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    monkeypatch.setattr(blocks, "MAX_BROADCAST_BYTES", 10_000)
    assert "BroadcastHashJoin" in get_plan(10) and "Broadcast" not in get_plan(10_000)


def test_repeated_step_events_are_not_collected_unless_selected(plan_of):
    assert "collect_list" not in plan_of(patterns.pattern_repeat_until)


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        table_windows.hottest_sensors_per_window
    )


def test_simple_pattern_sorts_once_and_pushes_down_event_filter(plan_of):
    plan = plan_of(patterns.pattern_within_limit)
    assert (
        extract_operators(plan).count("Sort") == 1
        and "SortMergeJoin" not in plan
        and "detail" not in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(event_name,fault\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        joins.fault_reading_interval_join,
        joins.latest_setpoint_enrichment,
        patterns.pattern_followed_by_any,
    ],
    ids=lambda query: query.__name__,
)
def test_temporal_joins_avoid_nested_loops_and_python_udfs(plan_of, query):
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan_of(query))


@pytest.mark.parametrize("join", [interval_join, interval_anti_join])
def test_aqe_splits_skewed_join_partition(spark, capsys, join):
    left_df = spark.range(30_000).selectExpr(
        "'a' AS key", "if(id % 3 = 0, 0, id) AS t", "xxhash64(id) AS bulk"
    )
    right_df = spark.range(0, 30_000, 50).selectExpr("'a' AS key", "id AS u")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, skew_join_conf):
        joined_df = join(left_df, right_df, ["key"], "t", "u", 0, 4)
        joined_df.collect()
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
