"""Tests for sketches, connected components and near-duplicate clusters, using an all-pairs reference."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest

from emberline.llm import hyperminhash, queries
from emberline.llm.arrays import sizes_to_offsets
from emberline.llm.components import connected_components
from emberline.llm.frames import create_local_dataframe
from emberline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_pass_through,
    assert_columns_match_sql,
    documents,
    apply_random_edits,
    generate_text,
    add_edge_case_rows,
)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def build_sketch_pairs(
    n_shared: int, n_unique: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    offsets = sizes_to_offsets([n_shared + n_unique] * n_pairs)
    return tuple(
        hyperminhash.build_sketches(side.ravel(), offsets)
        for side in (hashes[:, n_unique:], hashes[:, :-n_unique])
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts on both sides of the similarity threshold, an edit chain with dissimilar ends, and tiny shingle sets."""
    rng = random.Random(2)
    original = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(70)]
        + chain
        + [chain[3].upper()] * 3
    )
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "one two",
        "ONE\ttwo",
        "É x",
        "é x",
    ]
    texts += [
        long_text := generate_text(rng, 40_000),
        apply_random_edits(rng, long_text, 100),
        "la " * 500,
        "la la la la",
        "la la la",
    ]
    rng.shuffle(texts)
    return add_edge_case_rows(list(enumerate(texts)))


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    doc_words = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        (
            {words[start : start + 4] for start in range(max(len(words) - 3, 1))}
            if words
            else set()
        )
        for words in doc_words
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (n := len(shingle_sets[i] & shingle_sets[j]))
        and 9 * n >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]))
    ]
    components = find_connected_components(range(len(rows)), edges)
    component_ids = [
        min(
            (rows[i][0] for i in components[node] if rows[i][0] is not None),
            default=None,
        )
        for node in components
    ]
    return [
        (*row, len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 5 << 56 | 0b1_0000000011_1 << 37
    larger_hash = 5 << 56 | 1 << 50
    registers = hyperminhash.build_sketches(
        np.array([larger_hash, min_hash], np.uint64), np.array([0, 2])
    )[0]
    assert registers[5] == 4 << 10 | 3 and np.count_nonzero(registers) == 1


def test_jaccard_estimate_corrects_for_random_collisions():
    left, right = build_sketch_pairs(0, 2000, 3000)
    sizes = np.full(3000, 2000)
    mean_collisions = ((left == right) & (left > 0)).sum(axis=1).mean()
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes)[0], rel=0.25
    )
    assert (
        abs(hyperminhash.estimate_jaccard(left, sizes, right, sizes).mean())
        < mean_collisions / hyperminhash.BUCKETS / 4
    )


@pytest.mark.parametrize("own", [1, 10, 200])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(own):
    config, (left, right), sizes = (
        SimilarityConfig(),
        build_sketch_pairs(8 * own, own, 2000),
        np.full(2000, 9 * own),
    )
    estimates = hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.005)
        and estimates.min() > config.lowest_estimate
    )
    bands = [hyperminhash.band_keys(side, config.band_rows) for side in (left, right)]
    assert (bands[0] == bands[1]).any(axis=1).all()
    assert not (bands[0][1:] == bands[1][:-1]).any()


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, roots)) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize("tile_size", [256, 4])
def test_clusters_match_all_pairs_comparison(spark, rows, expected, tile_size):
    result = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(4), tile_size=tile_size
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.text, row.n_shingles, row.component_id, row.kept)
            for row in result
        ],
        expected,
    )
    assert_columns_pass_through(result)


def test_salting_hot_keys_preserves_clusters(spark, rows, expected, tiny_blocks):
    result = find_near_duplicates(documents(spark, rows), SimilarityConfig(4)).collect()
    assert_same_rows(
        [
            (row.doc_id, row.text, row.n_shingles, row.component_id, row.kept)
            for row in result
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows, expected):
    deduplicated = drop_near_duplicates(
        documents(spark, rows * 2), SimilarityConfig(4)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in deduplicated],
        {row[:2] for row in expected if row[-1]},
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_classes_matches_sql(spark, sample):
    assert_columns_match_sql(
        queries.NEAR_DUPLICATE_CLASSES_SQL,
        queries.near_duplicate_classes(spark, sample),
        sample,
    )
