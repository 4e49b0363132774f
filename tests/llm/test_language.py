"""Tests for language identification against a reference n-gram naive Bayes model and held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from emberline.llm import queries
from emberline.llm.language import (
    UNKNOWN_LANGUAGE_ODDS,
    fit_language_model,
    identify_languages,
    is_accepted,
)
from tests.llm.corpus import assert_columns_pass_through, documents

SCHEMA = "doc_id long, text string, lang string"
LABELLED_DOCS = [
    (1, "the other thing, then", "en"),
    (1, "the other thing, then", "en"),
    (None, "Der Hund ist schön", "de"),
    (3, "été à côté", "fr"),
    (4, "ab ba " * 30_000, "xx"),
    (5, None, "nl"),
    (6, "123", "it"),
    (7, "no label", None),
]


def count_ngrams(text: str) -> Counter:
    normalized = "".join(
        char if char.isalpha() else " " for char in f" {text.lower()} "
    )
    ngrams = (
        normalized[start : start + length]
        for length in (1, 2)
        for start in range(len(normalized) - length + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_scores_match_naive_bayes_posteriors(spark):
    model = fit_language_model(
        documents(spark, LABELLED_DOCS, SCHEMA),
        longest_gram=2,
        bucket_bits=20,
        smoothing=0.01,
    )
    assert model.languages == ["de", "en", "fr", "xx"]
    texts = ["T", "hun", "é!t", "St-er", "Ω", "b a"]
    result = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    for row in result:
        joint_probs = {}
        for language in model.languages:
            doc_ngrams = [
                count_ngrams(text)
                for _, text, lang in LABELLED_DOCS
                if lang == language
            ]
            counts = sum(doc_ngrams, Counter())
            total = counts.total() + 0.01 * 2**20
            likelihoods = (
                (counts[ngram] + 0.01) / total
                for ngram in count_ngrams(row.text).elements()
            )
            joint_probs[language] = len(doc_ngrams) / 5 * math.prod(likelihoods)
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        unknown_prob = UNKNOWN_LANGUAGE_ODDS / 2 ** (
            20 * count_ngrams(row.text).total()
        )
        assert row.score == pytest.approx(
            max(joint_probs.values()) / (sum(joint_probs.values()) + unknown_prob),
            rel=1e-4,
        )
    assert_columns_pass_through(result)


def test_scores_full_text_and_rejects_text_without_letters(spark):
    model = fit_language_model(documents(spark, LABELLED_DOCS, SCHEMA))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 ?!"),
        (4, "the " * 40_000 + "schön ist der Hund " * 40_000),
        (None, "côté"),
    ]
    result = (
        identify_languages(documents(spark, rows), model)
        .withColumn("accepted", is_accepted())
        .collect()
    )
    assert [(row.lang_pred, row.accepted) for row in result] == [("und", False)] * 3 + [
        ("de", True),
        ("fr", True),
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0]


def test_handles_empty_training_data_and_input(spark):
    model = fit_language_model(documents(spark, [], SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_languages_unseen_in_training(spark, sample):
    corpus_df = queries.read_table(spark, sample, "documents")
    unseen_df = documents(
        spark, [(-1, "Это совсем другой язык"), (-2, "これは別の言語です")]
    )
    mixed_df = corpus_df.where("length(text) > 50").unionByName(
        unseen_df, allowMissingColumns=True
    )
    rejected_df = identify_languages(mixed_df, fit_language_model(corpus_df)).where(
        ~is_accepted()
    )
    assert sorted(row.doc_id for row in rejected_df.collect()) == [-2, -1]


def test_accuracy_on_held_out_documents(spark, sample):
    labels_df = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    held_out = (
        queries.predicted_languages(spark, sample)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 30 and sum(
        row.lang == row.lang_pred for row in held_out
    ) >= 0.95 * len(held_out)
