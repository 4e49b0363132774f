"""Tests that winnowing matches a brute-force search for every benchmark n-gram."""

from __future__ import annotations

import random
import re

import pytest

from emberline.llm import queries
from emberline.llm.decontamination import find_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_pass_through,
    assert_columns_match_sql,
    documents,
    generate_text,
    positions_to_ranges,
    add_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        positions_to_ranges(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [1_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_finds_all_benchmark_ngram_occurrences(spark, max_broadcast_rows):
    rng = random.Random(6)
    items = list(
        enumerate(
            generate_text(rng, n_words)
            for n_words in (1, 2, 3, 5, 7, 9, 12, 13, 14, 40, 40)
        )
    )
    items += [
        (20, generate_text(rng, 60, 2)),
        (21, "la " * 20),
        (22, "Élan, vital!"),
        (23, None),
        (24, "?!"),
        items[9],
    ]
    items += [(25, items[10][1]), (None, generate_text(rng, 15))]
    texts = [
        generate_text(rng, 400, 2),
        "la " * 12,
        "LA-la " * 9,
        "Élan_VITAL",
        "élan vital",
        items[-1][1],
    ]
    texts += [
        f"{items[7][1]} {generate_text(rng, n_words, 1)}" for n_words in (247, 248)
    ]
    texts.append(f"{generate_text(rng, 30_000)} {items[9][1]}")
    for _ in range(120):
        item_words = rng.choice(items[:11])[1].upper().split()
        start = rng.choice([0, 0, rng.randrange(len(item_words))])
        excerpt = rng.choice([" ", ",\n"]).join(
            item_words[start : start + rng.choice([12, 13, 14, 99])]
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 1, 30]))} {excerpt} {generate_text(rng, rng.choice([0, 1, 300]))}"
        )
    rows = add_edge_case_rows(list(enumerate(texts)))

    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, max_broadcast_rows=max_broadcast_rows
    )
    result = result_df.collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                r.n_hit,
                list(map(tuple, r.hit_spans)),
                r.item_ids,
                r.contaminated,
            )
            for r in result
        ],
        [compute_expected_contamination(*row, items) for row in rows],
    )
    assert_columns_pass_through(result)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), documents(spark, [(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()
    (clean_row,) = find_contamination(
        documents(spark, [(1, "a b")]), documents(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (
        clean_row.n_words,
        clean_row.n_hit,
        clean_row.item_ids,
        clean_row.contaminated,
    ) == (2, 0, [], False)


def test_benchmark_overlap_matches_sql(spark, sample):
    assert_columns_match_sql(
        queries.BENCHMARK_OVERLAP_SQL, queries.benchmark_overlap(spark, sample), sample
    )
