"""Tests that sharded search with WAND pruning matches exhaustive BM25 scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.search import InvertedIndex, build_index, search
from emberline.llm.wand import Query, ShardIndex
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    generate_text,
    add_edge_case_rows,
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode()))


def brute_force_top_k(rows: list[tuple], query: str, k: int) -> list[tuple[int, float]]:
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    avg_doc_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)
    doc_freqs = Counter(t for _, tf in doc_terms for t in tf)
    query_terms = count_terms(query).keys()
    scores = []
    for doc_id, tf in doc_terms:
        norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        matched_terms = query_terms & tf.keys()
        term_scores = (
            math.log((len(doc_terms) + 1) / (doc_freqs[t] + 0.5))
            * 2.2
            * tf[t]
            / (tf[t] + norm)
            for t in matched_terms
        )
        scores += [(doc_id, math.fsum(term_scores))] if matched_terms else []
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize(
    ("n_terms", "k"), [(1, 3), (3, 10), (40, 1), (200, 10), (2, 5000)]
)
def test_pruning_preserves_results_and_skips_most_documents(n_terms, k):
    rng = np.random.default_rng(n_terms)
    term_doc_mask = rng.random((600, 4000)) < 1 / np.arange(1, 601)[:, None] ** 0.9
    term_doc_mask[:, 0] = True
    impacts = rng.integers(1, 4, term_doc_mask.shape) * term_doc_mask / 2
    doc_ids = rng.permutation(4000)
    shard = ShardIndex(
        np.arange(600),
        term_doc_mask.sum(axis=1),
        np.nonzero(term_doc_mask)[1],
        impacts[term_doc_mask],
        doc_ids,
    )
    for _ in range(30):
        terms = rng.choice(300, n_terms, replace=False)
        weights = np.log1p(4000 / term_doc_mask[terms].sum(axis=1)) * 2**32
        scores = np.ceil(weights[:, None] * impacts[terms]).sum(axis=0)
        top_positions = [
            position
            for position in np.lexsort((doc_ids, -scores))[:k]
            if scores[position]
        ]
        (actual,) = shard.top(
            [Query(np.append(terms, [-1, 999]), np.append(weights, [1, 1]))], k
        )
        assert np.array_equal(actual, (doc_ids[top_positions], scores[top_positions]))
    assert k > 10 or shard.fully_scored < 30 * 4000 / 20


def test_sharded_search_matches_brute_force_ranking(spark, tmp_path):
    rng = random.Random(7)
    texts = [
        f"{generate_text(rng, rng.randrange(60), 8)} {generate_text(rng, rng.randrange(30), 400)}"
        for _ in range(300)
    ]
    rows = add_edge_case_rows(
        list(
            enumerate(
                [*texts, *[texts[5]] * 150, generate_text(rng, 40_000), "Été, ÉTÉ!"]
            )
        )
    )
    query_texts = {
        1: texts[5],
        2: texts[9],
        3: "w3",
        4: "été unknown",
        5: "unknown",
        6: "",
        7: "w100 w200",
        8: rows[450][1],
    }
    query_rows = [
        *{**query_texts, 7: "w100"}.items(),
        (7, "w200"),
        (9, None),
        (None, "w3"),
    ]

    build_index(documents(spark, rows), shard_bytes=30_000).parts.write.parquet(
        str(tmp_path / "index")
    )
    index = InvertedIndex.of(spark.read.parquet(str(tmp_path / "index")))
    query_df = documents(spark, query_rows, "query_id long, text string")
    hits = sorted(search(index, query_df, 7, block_terms=3000).collect())
    assert index.n_shards > 8 and {hit.query_id for hit in hits} == {1, 2, 3, 4, 7, 8}
    for query_id, query in query_texts.items():
        query_hits, expected = [
            hit for hit in hits if hit.query_id == query_id
        ], brute_force_top_k(rows, query, 7)
        assert [(hit.rank, hit.doc_id) for hit in query_hits] == list(
            enumerate((doc_id for doc_id, _ in expected), 1)
        )
        assert [hit.score for hit in query_hits] == pytest.approx(
            [score for _, score in expected]
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no terms"])
def test_empty_index_returns_no_hits(spark, rows):
    assert search(
        build_index(documents(spark, rows)),
        documents(spark, [(1, "a")]),
        id_column="doc_id",
    ).isEmpty()


def test_best_matches_query_matches_sql(spark, sample):
    assert_columns_match_sql(
        queries.BEST_MATCHES_SQL, queries.best_matches(spark, sample), sample
    )
