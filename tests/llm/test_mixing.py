"""Tests for apportionment and source mixing."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries
from emberline.llm.mixing import (
    apportion,
    allocate_capped_shares,
    assign_cyclic_weights,
    mix_sources,
    explode_epochs,
)
from tests.llm.corpus import (
    assert_columns_pass_through,
    assert_columns_match_sql,
    documents,
    generate_text,
    add_edge_case_rows,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"web": 1, "books": 2, "rare": 3, None: 1}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    text_rows = add_edge_case_rows(
        [(doc_id, generate_text(rng, rng.randrange(600))) for doc_id in range(400)]
    )
    sources = ["web"] * 14 + ["books"] * 4 + [None, None, "unweighted"]
    rows = [(*row, rng.choice(sources)) for row in text_rows]
    return documents(
        spark,
        [
            *rows,
            (500, generate_text(rng, 70), "rare"),
            (501, generate_text(rng, 30_000), "web"),
        ],
        SCHEMA,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any),
    st.integers(0, 120),
)
def test_apportion_matches_sequential_sainte_lague(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    assert apportion(votes, seats) == allocation


def test_apportion_scales_to_large_totals():
    assert apportion([53, 24, 23], 10**15) == [53 * 10**13, 24 * 10**13, 23 * 10**13]


def test_excess_over_cap_is_redistributed():
    assert allocate_capped_shares([1, 2, 3, 0], [1000, 45, 6, 50], 100) == [
        49,
        45,
        6,
        0,
    ]
    assert allocate_capped_shares([1, 1], [3, 4], 100) == [3, 4]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    rows = [(1, "", source) for source in (None, "b", "B", "é", "b", "")]
    assert assign_cyclic_weights(documents(spark, rows, SCHEMA), (1, 2, 3)) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_each_source_is_within_one_block_of_target(corpus):
    mix_df = mix_sources(corpus, WEIGHTS)
    rows = mix_df.collect()
    sampled_words = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        sampled_words[row.source] += row.taken
        assert (
            row.size == len((row.text or "").encode().split())
            and 0 <= row.taken <= 3 * row.size
        )
    assert len(rows) == corpus.count() and sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert targets["rare"] == 210 and targets["unweighted"] == 0
    assert all(
        abs(sampled_words[source] - target) <= 32 for source, target in targets.items()
    )
    assert sum(row.taken % row.size > 0 for row in rows if row.size) < 30
    assert_columns_pass_through(rows)

    exploded_sizes = dict(
        explode_epochs(mix_df).groupBy("source").sum("size").collect()
    )
    assert "unweighted" not in exploded_sizes and exploded_sizes[
        "books"
    ] == pytest.approx(targets["books"], rel=0.02)


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def collect_sample(df, seed):
        return Counter(
            mix_sources(df, WEIGHTS, budget=50_000, seed=seed)
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        collect_sample(corpus.repartition(5), 1)
        == collect_sample(corpus, 1)
        != collect_sample(corpus, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_samples_no_words_from_empty_input(spark, rows):
    assert [
        row.taken
        for row in mix_sources(documents(spark, rows, SCHEMA), WEIGHTS).collect()
    ] == [0] * len(rows)


def test_source_mix_matches_sql_sizes_and_meets_targets(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    assert_columns_match_sql(queries.SOURCE_SIZES_SQL, mix_df, sample)
    assert all(
        abs(sampled_words - target) <= 32
        for _, target, sampled_words in mix_df.groupBy("source", "target")
        .sum("taken")
        .collect()
    )
