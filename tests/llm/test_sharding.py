"""Tests for Hilbert curve indexing and sharding."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.llm import queries
from emberline.llm.frames import create_local_dataframe
from emberline.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    generate_text,
    add_edge_case_rows,
)

SCHEMA = "doc_id long, text string, source string, quality double"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells_df = create_local_dataframe(
        spark,
        [(cell,) for cell in product(range(1 << bits), repeat=dimensions)],
        "cell array<int>",
    )
    ordered_cells = sorted(
        cells_df.select(hilbert_index(col("cell"), dimensions, bits), "cell").collect()
    )
    assert [index for index, _ in ordered_cells] == list(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(previous.cell, current.cell)) == 1
        for previous, current in pairwise(ordered_cells)
    )


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_contiguous_hilbert_ranges(spark, balance):
    rng = random.Random(5)
    text_rows = add_edge_case_rows(
        [(doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(200)]
    )
    qualities = [None, float("nan"), float("-inf"), 0.1, 0.5, 0.9]
    rows = [
        (*row, rng.choice(["web", "web", "é", None]), rng.choice(qualities))
        for row in text_rows
    ]
    rows += [rows[7]] * 100
    result = assign_shards(
        documents(spark, rows, SCHEMA), ["source", "quality"], 7, balance=balance
    ).collect()
    result.sort(key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in result:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(
            1 if balance == "rows" else len((row.text or "").encode()) + 1
        )
    assert len(result) == len(rows) and list(shards) == list(range(7))
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(result)
    )
    mean_shard_weight = sum(map(sum, shards.values())) / 7
    max_row_weight = max(map(max, shards.values()))
    assert all(
        abs(sum(weights) - mean_shard_weight) < max_row_weight
        for weights in shards.values()
    )
    assert_columns_pass_through(result)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rows = [
        (32 * x + y, "", f"s{x:02}", float(2**y)) for x in range(32) for y in range(32)
    ]
    sharded_df = assign_shards(
        create_local_dataframe(spark, rows, SCHEMA), ["source", "quality"], 16
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_bounds = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["source", "quality"]
    ).collect()
    assert [bounds.n_rows for bounds in shard_bounds] == [64] * 16
    assert (
        sum(bounds.source.low <= "s20" <= bounds.source.high for bounds in shard_bounds)
        == 4
    )
    assert (
        sum(bounds.quality.low <= 4 <= bounds.quality.high for bounds in shard_bounds)
        == 4
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "x" * 10**6, None, None), (2, None, None, None)]],
    ids=["none", "two"],
)
def test_handles_fewer_rows_than_shards(spark, rows):
    result = assign_shards(documents(spark, rows, SCHEMA), ["source"], 16).collect()
    assert (
        [row.slot for row in result]
        == [0] * len({row.shard for row in result})
        == [0] * len(rows)
    )


def test_curve_shards_produces_sixteen_balanced_shards(spark, sample):
    shards = (
        queries.curve_shards(spark, sample)
        .groupBy("shard")
        .agg(F.count("*"), F.max("slot"))
        .collect()
    )
    assert len(shards) == 16 and {
        (count, max_slot) for _, count, max_slot in shards
    } == {(12, 11), (13, 12)}
