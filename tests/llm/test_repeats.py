"""Tests for byte- and word-level substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Sequence
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries
from emberline.llm.burrows_wheeler import merge, build_bwt
from emberline.llm.substring_dedup import remove_repeated_words
from emberline.llm.suffix_automaton import SuffixAutomaton
from emberline.llm.suffix_dedup import find_earliest_doc_ids, remove_repeated_bytes
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_columns_pass_through,
    assert_columns_match_sql,
    documents,
    apply_random_edits,
    generate_text,
    positions_to_ranges,
    add_edge_case_rows,
)

byte_string_lists = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=6,
    unique=True,
)
hypothesis_settings = settings(deadline=None, database=None, max_examples=150)


def find_repeated_positions(
    rows: Sequence[tuple], tokenize: Callable[[bytes], Sequence], window: int
) -> list[set[int]]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = tuple(tokenize((text or "").encode()))
        return [
            tokens[start : start + window] for start in range(len(tokens) - window + 1)
        ]

    earliest_doc_ids: dict[tuple, int] = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            earliest_doc_ids[ngram] = min(doc_id, earliest_doc_ids.get(ngram, doc_id))
    return [
        {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and earliest_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        for doc_id, text in rows
    ]


def remove_tokens_at(tokens: Sequence, positions: set[int]) -> list:
    return [token for position, token in enumerate(tokens) if position not in positions]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near-duplicates, a shared passage, a phrase just below the minimum match length, and multi-chunk texts."""
    rng = random.Random(1)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 20)
    phrase = generate_text(rng, 8)
    long_text = generate_text(rng, 30_000)
    texts = [apply_random_edits(rng, original, 2) for _ in range(14)]
    texts += [
        f"{generate_text(rng, 9, 2)}\n{rng.choice([passage, phrase])}\t{generate_text(rng, 9, 2)}"
        for _ in range(24)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 1500),
        "a " * 40_000,
        "a " * 50,
        "é" * 40,
        "è" + "é" * 40 + "è",
    ]
    texts += [
        "z" * 70_000 + " " + passage,
        f"{(repeated_text := generate_text(rng, 30))} {repeated_text}",
    ]
    rng.shuffle(texts)
    return add_edge_case_rows(list(enumerate(texts)))


@hypothesis_settings
@given(st.lists(byte_string_lists, min_size=1, max_size=4))
def test_bwt_merge_returns_sorted_suffixes_and_lcp_array(shards):
    transforms = [build_bwt(shard) for shard in shards]
    suffixes = []
    for shard, bwt in zip(shards, transforms):
        suffixes_by_position = [
            string[start:] for string in shard for start in range(len(string) + 1)
        ]
        suffixes += [suffixes_by_position[position] for position in bwt.suffixes]
    merged = merge([bwt.symbols for bwt in transforms], depth=31, stride=1)
    merged_suffixes = [suffixes[row] for row in merged.rows]
    assert merged_suffixes == sorted(suffixes)
    for previous, suffix, lcp in zip(
        merged_suffixes, merged_suffixes[1:], merged.common[1:]
    ):
        assert min(lcp, len(suffix)) == len(os.path.commonprefix([previous, suffix]))


@hypothesis_settings
@given(byte_string_lists, st.integers(1, 13))
def test_finds_earliest_doc_id_for_each_ngram(texts, length):
    doc_ids = [(7 * index) % 5 for index in range(len(texts))]
    for text, actual in find_earliest_doc_ids(texts, doc_ids, length).items():
        ngrams = (
            text[start : start + length] for start in range(len(text) - length + 1)
        )
        assert np.array_equal(
            actual,
            [
                min(
                    doc_id
                    for doc_id, doc_text in zip(doc_ids, texts)
                    if ngram in doc_text
                )
                for ngram in ngrams
            ],
        )


@hypothesis_settings
@given(byte_string_lists, st.integers(0, 6))
def test_matching_statistics_equal_longest_matches_in_earlier_texts(
    texts, doc_id_limit
):
    query, *reference = texts
    automaton = SuffixAutomaton()
    for doc_id, text in enumerate(reference):
        automaton.add(text, doc_id)
    assert automaton.matching_statistics(query, doc_id_limit) == [
        max(
            (
                end - start
                for start in range(end)
                for text in reference[:doc_id_limit]
                if query[start:end] in text
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]


@pytest.mark.parametrize("crowd", [256, 4])
def test_repeated_bytes_are_removed(spark, rows, crowd):
    result = remove_repeated_bytes(documents(spark, rows), crowd=crowd).collect()
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
            for row in result
        ],
        [
            (
                doc_id,
                positions_to_ranges(positions),
                bytes(remove_tokens_at((text or "").encode(), positions)),
            )
            for (doc_id, text), positions in zip(
                rows, find_repeated_positions(rows, bytes, 50)
            )
        ],
    )
    assert_columns_pass_through(result)


@pytest.mark.parametrize(
    "options",
    [{}, {"crowd": 4, "broadcast_bytes": 300}, {"broadcast_bytes": 0}],
    ids=str,
)
def test_repeated_words_are_removed(spark, rows, options):
    result = remove_repeated_words(documents(spark, rows), **options).collect()
    assert_same_rows(
        [(row.doc_id, row.kept_text.encode().split()) for row in result],
        [
            (doc_id, remove_tokens_at((text or "").encode().split(), positions))
            for (doc_id, text), positions in zip(
                rows, find_repeated_positions(rows, bytes.split, 13)
            )
        ],
    )
    assert_columns_pass_through(result)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize(
    "few", [[], [(1, "short"), (2, None)]], ids=["no rows", "no windows"]
)
def test_removes_nothing_from_corpus_without_ngrams(spark, operator, few):
    assert [row.removed_spans for row in operator(documents(spark, few)).collect()] == [
        []
    ] * len(few)


def test_repeated_words_matches_sql(spark, sample):
    assert_columns_match_sql(
        queries.REPEATED_WORDS_SQL, queries.repeated_words(spark, sample), sample
    )


def test_repeated_bytes_matches_brute_force(spark, sample):
    text_rows = collect_rows(
        queries.read_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = []
    for (doc_id, text), removed_positions in zip(
        text_rows, find_repeated_positions(text_rows, bytes, 50)
    ):
        deduplicated = bytes(remove_tokens_at(text.encode(), removed_positions))
        expected.append(
            (
                doc_id,
                len(text.encode()),
                len(removed_positions),
                len(positions_to_ranges(removed_positions)),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, sample)), expected)
