"""Tests that a salted join matches a regular join and distributes hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from emberline.llm.crowds import HotKeys, salted_join
from emberline.session import default_settings
from tests.comparison import assert_same_rows, collect_rows

# Make Spark plan small tables the same way as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Skewed data: a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(0, 600, 1, 2).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, rows, tiny_blocks, how):
    right_df = spark.range(0, 200, 1, 2).selectExpr(
        "nullif(id div 2, 50) AS key", "id AS value"
    )
    salted_df = salted_join(rows, right_df, "key", "id", how)
    expected_df = rows.join(right_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(collect_rows(salted_df), collect_rows(expected_df))


def test_salting_reduces_skew_in_join_with_own_aggregate(spark, rows, tiny_blocks):
    def get_max_key_count_per_task(joined_df: DataFrame) -> int:
        counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("task", "least")
            .count()
        )
        return counts_df.agg(F.max("count")).first()[0]

    min_id_df = rows.groupBy("key").agg(F.min("id").alias("least"))
    with default_settings(spark, LARGE_DATA_CONF):
        assert get_max_key_count_per_task(rows.join(min_id_df, "key")) == 200
        assert (
            get_max_key_count_per_task(salted_join(rows, min_id_df, "key", "id")) < 120
        )


def test_keys_that_fit_in_one_task_are_not_salted(rows):
    assert HotKeys.of(rows, "key", "id").salts is None
    assert HotKeys.of(rows.limit(0), "key", "id").salts is None
