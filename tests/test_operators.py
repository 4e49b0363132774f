"""Tests for joins, offset audits, routing and user-defined transformations."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from emberline.operators.joins import interval_anti_join, interval_join
from emberline.operators.offsets import audit_offsets
from emberline.operators.routing import route_by_tags
from emberline.operators.rules import rule_violations
from emberline.operators.user_code import (
    TaskMapper,
    apply_mapper,
    apply_stages,
    map_stage,
    flat_map_stage,
)
from emberline.operators.windows import Windows
from emberline.plans.common import load_readings
from emberline.plans.joins import RULE_VIOLATIONS_SQL
from emberline.sources.tables import ALERT_RULES
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows


@pytest.mark.parametrize(("lower", "upper"), [(-3, 4), (0, 0), (2, 6), (-9, -5)])
def test_interval_joins(spark, lower, upper):
    rng = random.Random(0)
    left = [(key, time) for key in "ab" for time in range(-60, 60)]
    right = [(rng.choice("ac"), rng.randrange(-60, 60)) for _ in range(25)]
    dfs = spark.createDataFrame(left, "key string, t bigint"), spark.createDataFrame(
        right, "key string, u bigint"
    )
    pairs = [
        (key, t, u)
        for key, t in left
        for right_key, u in right
        if key == right_key and lower <= u - t <= upper
    ]
    assert_same_rows(
        collect_rows(interval_join(*dfs, ["key"], "t", "u", lower, upper)), pairs
    )
    unmatched = set(left) - {pair[:2] for pair in pairs}
    assert_same_rows(
        collect_rows(interval_anti_join(*dfs, ["key"], "t", "u", lower, upper)),
        unmatched,
    )


@pytest.mark.parametrize(("size", "slide"), [(5, 5), (10, 3), (15, 5)])
def test_windows_are_half_open_for_negative_and_positive_timestamps(spark, size, slide):
    expected = [
        (ts, start)
        for ts in range(-20, 20)
        for start in range(-60, 60, slide)
        if start <= ts < start + size
    ]
    assert_same_rows(
        collect_rows(Windows(size, slide).assign(spark.range(-20, 20), "id")), expected
    )


def test_offset_audit_finds_gaps_within_and_across_bitmap_words(spark):
    rng = random.Random(0)
    logs = {
        log: rng.choices(range(-200, 200), k=size)
        for log, size in enumerate([1, 5, 300, 1500, 9000])
    }
    logs[5] = [2**63 - 1, 2**63 - 2, 2**63 - 66]
    expected = []
    for log, offsets in logs.items():
        distinct = sorted(set(offsets))
        gaps = [
            current - previous - 1
            for previous, current in pairwise(distinct)
            if current - previous > 1
        ]
        expected.append(
            (
                log,
                distinct[0],
                distinct[-1],
                len(distinct),
                len(offsets) - len(distinct),
                len(gaps),
                sum(gaps),
            )
        )
    rows = [(log, offset) for log, offsets in logs.items() for offset in offsets]
    assert_same_rows(
        collect_rows(
            audit_offsets(
                spark.createDataFrame(rows, "log int, msg_offset long"), ["log"]
            )
        ),
        expected,
    )


def test_rule_violations_match_sql_without_broadcast(spark, fleet):
    violations_df = rule_violations(
        load_readings(spark, fleet),
        ALERT_RULES.load(spark, fleet),
        max_broadcast_bytes=0,
    )
    columns = ["seq", "rule_name", "version_id", "sensor_id", "temperature", "side"]
    assert_matches_sql(violations_df.select(*columns), RULE_VIOLATIONS_SQL, fleet)


def test_row_with_multiple_tags_is_routed_once_per_output(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b"]), (2, ["c"]), (3, [])], "id int, tags array<string>"
    )
    routed_df = route_by_tags(
        df, col("tags"), {"ab": ["a", "b"], "bc": ["b", "c"]}
    ).drop("tags")
    assert_same_rows(collect_rows(routed_df), [("ab", 1), ("bc", 1), ("bc", 2)])


def test_stages_preserve_nulls_and_large_integers(spark):
    rows = [(2**62 + 1, None, True), (None, "x", None)]
    schema = "n bigint, s string, b boolean"
    duplicated_df = apply_stages(
        spark.createDataFrame(rows, schema).coalesce(1),
        schema,
        flat_map_stage(lambda r: [r, r]),
        map_stage(dict),
    )
    assert_same_rows(collect_rows(duplicated_df), rows * 2)


@pytest.fixture
def logging_mapper(tmp_path):
    class LoggingMapper(TaskMapper):
        def set_up(self, task_index):
            self.log = (tmp_path / str(task_index)).open("x")
            self.log.write("up ")

        def map(self, batch):
            self.log.write("map ")
            if batch.column("id")[0].as_py() < 0:
                raise ValueError("negative id")
            return batch

        def tear_down(self):
            with self.log:
                self.log.write("down")

    return LoggingMapper()


def test_mapper_setup_and_teardown_run_once_per_task(spark, tmp_path, logging_mapper):
    assert (
        apply_mapper(spark.range(0, 30, 1, 3), "id bigint", logging_mapper).count()
        == 30
    )
    assert {log.name: log.read_text() for log in tmp_path.iterdir()} == dict.fromkeys(
        "012", "up map down"
    )


def test_mapper_teardown_runs_after_failure(spark, tmp_path, logging_mapper):
    with pytest.raises(PythonException, match="negative id"):
        apply_mapper(spark.range(-5, 0, 1, 1), "id bigint", logging_mapper).count()
    assert (tmp_path / "0").read_text() == "up map down"
