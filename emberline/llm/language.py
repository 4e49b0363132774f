"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from emberline.functions.arrow import python_values
from emberline.llm.arrays import sizes_to_offsets, run_offsets
from emberline.llm.frames import nest_columns, unnest_columns
from emberline.llm.tokens import CHUNK_SIZE, chunk_by_size

UNDETERMINED = "und"
# Prior odds that a text is in a language unseen in training, which is modelled as uniform over the buckets.
UNKNOWN_LANGUAGE_ODDS = 0.01
# Limits the broadcast model to 128 MB at four bytes per cell.
MAX_MODEL_CELLS = 1 << 25

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B1


class LanguageModel(NamedTuple):
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language and one column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int


def fit_language_model(
    documents: DataFrame,
    *,
    longest_gram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit the model on labelled documents by counting n-grams of 1 to ``longest_gram`` characters.

    Each task builds partial counts and Spark aggregates them, so only the final counts are collected to the driver.
    Rows with a null label or no letters are ignored; duplicate rows count each time.
    """
    if not (1 <= bucket_bits <= 20 and longest_gram >= 1 and smoothing > 0):
        raise ValueError(
            "bucket_bits must be 1 to 20, and longest_gram and smoothing positive"
        )
    n_buckets = 1 << bucket_bits
    labelled_df = documents.select(
        col(label_column).cast("string").alias("label"), col(text_column).alias("text")
    )
    if (
        labelled_df.select("label").dropna().distinct().count() * n_buckets
        > MAX_MODEL_CELLS
    ):
        raise ValueError(
            "the model would be too large to broadcast; use fewer bucket_bits or fewer labels"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last bucket holds the document count.
        counts: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(n_buckets + 1, np.int64)
        )
        for batch in batches:
            texts_by_label = defaultdict(list)
            for label, text in zip(*map(python_values, batch.columns)):
                texts_by_label[label].append(text)
            for label, texts in texts_by_label.items():
                has_letter = np.zeros(len(texts), bool)
                for rows, buckets, frequencies in _sparse_ngram_counts(
                    texts, longest_gram, bucket_bits
                ):
                    np.add.at(counts[label], buckets, frequencies)
                    has_letter[rows] = True
                counts[label][n_buckets] += has_letter.sum()
        for label, label_counts in counts.items():
            nonzero = np.flatnonzero(label_counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "cell": nonzero,
                    "n": label_counts[nonzero],
                }
            )

    partial_counts = labelled_df.dropna().mapInArrow(
        count_ngrams, "label string, cell long, n long"
    )
    total_counts = (
        partial_counts.groupBy("label", "cell").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(total_counts["label"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), n_buckets + 1))
    label_indices = pc.index_in(total_counts["label"], pa.array(languages, pa.string()))
    count_matrix[label_indices.to_numpy(), total_counts["cell"].to_numpy()] = (
        total_counts["n"].to_numpy()
    )
    smoothed_counts = count_matrix[:, :n_buckets] + smoothing
    doc_counts = count_matrix[:, n_buckets]
    log_likelihoods = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods, longest_gram
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    The posterior accounts for languages unseen in training, so a text in one of them scores near 0.

    Only the text column is read, and there is no shuffle. A text that is null or has no letters gets ``und`` and 0, as
    does every text if the model has no languages. Ties go to the first language in code point order.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = _predict(
            LanguageModel(*model_broadcast.value),
            [text or "" for text in python_values(texts)],
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
        )

    predictions = nest_columns(documents, best=predict(col(text_column)))
    return unnest_columns(
        predictions, lang_pred=col("best.language"), score=col("best.score")
    )


def is_accepted(
    languages: Collection[str] | None = None, min_score: float = 0.5
) -> Column:
    """Build a filter for predictions in ``languages`` (any known language if None) scoring at least ``min_score``."""
    is_allowed_language = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(*languages)
    )
    return is_allowed_language & (col("score") >= min_score)


def _predict(
    model: LanguageModel, texts: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    bucket_bits = model.log_likelihoods.shape[1].bit_length() - 1
    log_joint = np.tile(model.log_priors[:, None], len(texts))
    n_grams = np.zeros(len(texts))
    for rows, buckets, frequencies in _sparse_ngram_counts(
        texts, model.longest_gram, bucket_bits
    ):
        row_starts = run_offsets(rows)[:-1]
        frequencies = frequencies.astype(float)
        n_grams[rows[row_starts]] += np.add.reduceat(frequencies, row_starts)
        for language_log_joint, log_likelihoods in zip(
            log_joint, model.log_likelihoods
        ):
            language_log_joint[rows[row_starts]] += np.add.reduceat(
                log_likelihoods.take(buckets) * frequencies, row_starts
            )
    unknown_log_joint = np.log(UNKNOWN_LANGUAGE_ODDS) - n_grams * bucket_bits * np.log(
        2
    )
    posteriors = np.exp(
        log_joint.max(axis=0) - np.logaddexp.reduce([*log_joint, unknown_log_joint])
    )
    predictions = [
        model.languages[index] if count else UNDETERMINED
        for index, count in zip(log_joint.argmax(0), n_grams)
    ]
    return predictions, posteriors * (n_grams > 0)


def _sparse_ngram_counts(
    texts: Sequence[str], longest_gram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse text-by-bucket count matrix as batches of ``(row, bucket, count)`` arrays sorted by row.

    Texts are lowercased, non-letters are replaced with spaces, and n-grams with no letters are skipped. Long texts
    are processed in overlapping segments to keep the working arrays small.
    """
    overlap = longest_gram - 1
    padded = (" " * overlap + text.lower() + " " * overlap for text in texts)
    segments = (
        (row, text[start : start + CHUNK_SIZE + overlap])
        for row, text in enumerate(padded)
        for start in range(0, len(text) - overlap, CHUNK_SIZE)
    )
    for chunk in chunk_by_size(segments, lambda segment: len(segment[1])):
        rows, segment_texts = zip(*chunk)
        sizes = list(map(len, segment_texts))
        code_points = np.frombuffer(
            "".join(segment_texts).encode("utf-32-le"), np.uint32
        )
        is_letter = np.strings.isalpha(code_points.view("U1"))
        code_points = np.where(is_letter, code_points, _SPACE)
        # A chunk has few enough segments to pack the segment index and the bucket into 32 bits.
        segment_prefixes = np.repeat(
            np.arange(len(segment_texts), dtype=np.uint32) << bucket_bits, sizes
        )
        is_valid_start = np.ones(len(code_points), bool)
        is_valid_start[
            (sizes_to_offsets(sizes)[1:, None] - np.arange(1, longest_gram)).ravel()
        ] = False
        n_starts = len(code_points) - overlap
        hashes = np.zeros(n_starts, np.uint32)
        has_letter = np.zeros(n_starts, bool)
        keys = []
        for offset in range(longest_gram):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[offset : offset + n_starts]
            ) * _HASH_MULTIPLIER
            has_letter |= is_letter[offset : offset + n_starts]
            keys.append(
                (segment_prefixes[:n_starts] | hashes >> (32 - bucket_bits))[
                    has_letter & is_valid_start[:n_starts]
                ]
            )
        unique_keys, frequencies = np.unique(np.concatenate(keys), return_counts=True)
        yield np.array(rows).take(unique_keys >> bucket_bits), (
            unique_keys & ((1 << bucket_bits) - 1)
        ).astype(np.intp), frequencies
