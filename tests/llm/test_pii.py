"""Tests for PII detection: patterns against reference regexes, inference against enumeration, and held-out accuracy.

All names, addresses, numbers and secrets in this module are fictitious.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from emberline.llm import queries
from emberline.llm.pii import (
    LEARNT_KINDS,
    detect_pii,
    fit_tagger,
    redact_spans,
    tag_texts,
)
from emberline.llm.pii_examples import generate_synthetic_examples
from emberline.llm.pii_patterns import find_pattern_spans
from emberline.llm.skip_chain import Graph, Weights, compute_marginals
from tests.llm.corpus import assert_columns_pass_through, documents

TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "0.1.",
    "4111 1111",
    "1111",
    "é",
    "0" * 6,
]


def find_pii_with_regex(text: str) -> list[tuple]:
    def get_reversed_digits(match: str) -> list[int]:
        return [int(char) for char in reversed(match) if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::2])
            + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(get_reversed_digits(match)) <= 19
            and is_luhn_valid(get_reversed_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_reversed_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark, sample):
    return queries.read_table(spark, sample, "documents")


@pytest.fixture(scope="module")
def tagger(corpus) -> Weights:
    return fit_tagger(generate_synthetic_examples(corpus.where("doc_id % 4 > 0")))


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_pii_with_regex(text)


def test_long_runs_are_scanned_in_linear_time():
    assert (
        find_pattern_spans(
            " x ".join(
                fragment * 300_000 for fragment in ("a", "7", "@", "+1", "a.", "1 ")
            )
        )
        == []
    )


def test_marginals_are_exact_without_cycles_and_approximate_with_cycles():
    rng = np.random.default_rng(8)
    weights = Weights(
        *(
            rng.normal(0, 0.6, shape).astype(np.float32)
            for shape in ((3, 6), (3, 3), (3, 3))
        )
    )
    for chain_mask, tolerance in (([1, 1, 0, 1, 1], 1e-5), ([1] * 5, 0.02)):
        exact = np.zeros((3, 6))
        for labels in product(range(3), repeat=6):
            score = (
                weights.unary[labels, range(6)].sum()
                + weights.skip[labels[1], labels[4]]
            )
            exact[labels, range(6)] += np.exp(
                score + weights.chain[labels[:-1], labels[1:]] @ chain_mask
            )
        graph = Graph(
            np.arange(6)[None], np.array(chain_mask, bool), np.array([[1], [4]])
        )
        assert compute_marginals(weights, graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_belief_propagation_runs_until_convergence():
    same_label_weights = 10 * np.eye(2, dtype=np.float32)
    weights = Weights(
        np.array([[0, 0], [0, 5]], np.float32), same_label_weights, same_label_weights
    )
    graph = Graph(np.array([[1] + [0] * 39]), np.ones(39, bool), np.zeros((2, 0), int))
    exact = (1 + np.tanh(5 / 2) * np.tanh(10 / 2) ** np.arange(40)) / 2
    assert compute_marginals(weights, graph)[1] == pytest.approx(exact, abs=1e-4)


def test_skip_edges_improve_recall_on_held_out_examples(corpus, tagger):
    examples = generate_synthetic_examples(
        corpus.where("doc_id % 4 = 0"), excerpts=200, seed=1
    ).collect()
    expected = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.spans
    }

    def compute_precision_recall(weights: Weights) -> tuple[float, float]:
        tagged = tag_texts(weights, [example.text for example in examples], 0.6)
        predicted = {
            (index, *span)
            for index, spans in enumerate(tagged)
            for span in spans
            if span.kind in LEARNT_KINDS
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    precision, recall = compute_precision_recall(tagger)
    assert precision > 0.9 and recall > 0.85
    assert (
        compute_precision_recall(tagger._replace(skip=np.zeros_like(tagger.skip)))[1]
        < recall - 0.15
    )


def test_label_propagates_from_cued_mention_to_distant_mention(spark, tagger):
    filler = "the thing of it is that été " * 8000
    rows = [
        (1, f"so Dr. Vorelan wrote {filler}and Vorelan is at a@b.org"),
        (2, f"so then Vorelan wrote {filler}and Vorelan is in"),
        (
            3,
            'password = "k3x9qq7a" and k3x9qq7a for +1 (555) 010-2030 or 10.0.0.1@b.org!',
        ),
        (4, ""),
        (None, None),
    ]
    pii_df = detect_pii(documents(spark, rows * 2), tagger)
    result = pii_df.withColumn(
        "safe", redact_spans(col("text"), col("pii_spans"))
    ).collect()
    assert [row.safe and row.safe.replace(filler, "") for row in result] == 2 * [
        "so Dr. <NAME> wrote and <NAME> is at <EMAIL>",
        "so then Vorelan wrote and Vorelan is in",
        'password = "<SECRET>" and <SECRET> for <PHONE> or <EMAIL>!',
        "",
        None,
    ]
    assert_columns_pass_through(result)


@pytest.mark.parametrize("repeats", [5, 60, 3000])
@pytest.mark.parametrize(
    "cue, word, kind",
    [("Dr.", "Vorelan", "name"), ("password =", "k3x9qq7a", "secret")],
)
def test_single_cue_labels_all_uncued_mentions(tagger, cue, word, kind, repeats):
    # The name and password are fictitious test values.
    uncued = f"and {word} is {'the thing of it is that été ' * 3}"
    cued = f"so {cue} {word} and "
    texts = [
        uncued * n_before + cued + uncued * (repeats - n_before)
        for n_before in (0, repeats // 2, repeats)
    ]
    expected = [
        [(kind, *match.span()) for match in re.finditer(word, text)] for text in texts
    ]
    assert tag_texts(tagger, [*texts, uncued * repeats], 0.6) == [*expected, []]


def test_some_synthetic_examples_have_over_fifty_spans(corpus):
    assert not generate_synthetic_examples(corpus).where(size("spans") > 50).isEmpty()


def test_untrained_tagger_returns_only_pattern_matches(spark):
    untrained = fit_tagger(generate_synthetic_examples(documents(spark, [])))
    assert tag_texts(untrained, ["Dr. Vorelan, 1.2.3.4", "?"], 0.6) == [
        [("ip", 13, 20)],
        [],
    ]
    assert detect_pii(documents(spark, []), untrained).isEmpty()


def test_personal_data_reports_exactly_pattern_matches_and_secrets(spark, test_data):
    # The smallest sample has no secrets.
    data_dir = f"{test_data}/sf0.01"
    rows = (
        queries.personal_data(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    for row in rows:
        matches = find_pii_with_regex(row.text)
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer(r'token = "(\w+)"', row.text)
        ]
        expected_spans = sorted(matches + secrets, key=lambda span: span[1])
        assert row.spans == ",".join(
            ":".join(map(str, span)) for span in expected_spans
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
    assert any("secret" in row.spans for row in rows)
