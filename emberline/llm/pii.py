"""PII detection and redaction using regex patterns, plus a skip-chain CRF that tags names and secrets."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from emberline.functions.arrow import python_values
from emberline.llm import skip_chain
from emberline.llm.arrays import mix64, offsets_to_segment_ids, run_offsets
from emberline.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from emberline.llm.skip_chain import Graph, Weights
from emberline.llm.tokens import ALPHANUMERIC, Tokens, chunk_by_size, split_words

LEARNT_KINDS = ("name", "secret")
KINDS = PATTERN_KINDS + LEARNT_KINDS
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Cue words that often precede a name (in English, French, German and Spanish) or a secret. List membership is a
# feature, so weights learned from one cue apply to every word in the same list.
NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Dear",
    "name",
    "contact",
    "signed",
    "Regards",
    "Monsieur",
    "Madame",
    "Mme",
    "appelle",
    "Herr",
    "Frau",
    "heiße",
    "Señor",
    "Señora",
    "Sr",
    "llamo",
)
SECRET_CUES = (
    "token",
    "password",
    "passwd",
    "secret",
    "key",
    "apikey",
    "Bearer",
    "Passwort",
    "contraseña",
)
_LINKING_VERBS = ("is", "est", "ist", "es")

_NAME_FORMS, _SECRET_FORMS, _VERB_FORMS = (
    split_words([" ".join(words).lower().encode()]).hashes
    for words in (NAME_CUES, SECRET_CUES, _LINKING_VERBS)
)
_FEATURE_BITS = 18
_BATCH_BYTES = 1 << 13
# Uppercase Latin-1 letters encoded as UTF-8. Lowercasing them preserves their byte length.
_LATIN_CAPITAL = re.compile(rb"\xc3[\x80-\x9e]")
_PUNCTUATION = np.array(
    [0 if ALPHANUMERIC[code] else code for code in range(256)], np.uint64
)
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_CHAR_CLASSES = bytes(
    (
        _DIGIT
        if byte.isdigit()
        else _UPPER if byte.isupper() else _LOWER if byte.islower() else 0
    )
    for byte in (bytes([code]) for code in range(256))
)


def fit_tagger(
    examples: DataFrame, *, max_examples: int = 1000, max_example_chars: int = 20_000
) -> Weights:
    """Train the tagger on rows of ``text`` and ``spans``, ignoring span kinds outside :data:`LEARNT_KINDS`.

    Among examples of at most ``max_example_chars`` characters, the ``max_examples`` with the lowest hashes are used,
    so the sample is bounded and deterministic. A tagger trained on no examples predicts no spans.
    """
    eligible_df = examples.select("text", "spans").where(
        length("text").between(1, max_example_chars)
    )
    sample = (
        eligible_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    batches = []
    for batch in chunk_by_size(sample, lambda example: len(example.text), _BATCH_BYTES):
        texts = [example.text.encode() for example in batch]
        tokens, graph = _build_feature_graph(texts)
        labels = np.zeros(len(tokens.hashes), np.intp)
        for (text, spans), offset in zip(batch, tokens.origins):
            for kind, start, end in spans or ():
                if kind in LEARNT_KINDS:
                    first, stop = tokens.starts.searchsorted(
                        [offset + len(text[:i].encode()) for i in (start, end)]
                    )
                    labels[first:stop] = LEARNT_KINDS.index(kind) + 1
        if len(labels):
            batches.append((graph, labels))
    return skip_chain.fit(batches, len(LEARNT_KINDS) + 1, 1 << _FEATURE_BITS)


def detect_pii(
    documents: DataFrame,
    tagger: Weights,
    *,
    min_probability: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: ``(kind, start, end)`` in code points, sorted by start and then by :data:`KINDS` order.

    The result includes all regex matches, plus token runs that the tagger labels with at least ``min_probability``.
    Within a document, every capitalised or digit-containing mention of a word of three or more bytes is linked to
    its most informative mention, regardless of count or distance. A name or secret identified from context once is
    therefore also detected where it has no cue. Predicted spans never overlap regex matches.

    Each text is processed whole and independently, in memory proportional to its length and without a shuffle. Null
    and empty texts have no spans.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(tuple(tagger))
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    @arrow_udf(SPANS_TYPE)
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        weights = Weights(*broadcast_weights.value)
        filled_texts = (text or "" for text in python_values(texts))
        results = [
            spans
            for chunk in chunk_by_size(filled_texts)
            for spans in tag_texts(weights, chunk, min_probability)
        ]
        return pa.array(results, pa.list_(span_type))

    return documents.withColumn("pii_spans", detect_spans_udf(col(text_column)))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and take the first span's kind."""

    def redact(value: str, row_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in row_spans:
            if span["start"] >= cursor:
                parts += value[cursor : span["start"]], f"<{span['kind'].upper()}>"
            cursor = max(cursor, span["end"])
        return "".join([*parts, value[cursor:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(python_values(texts), span_lists.to_pylist())
        return pa.array(
            [value and redact(value, row_spans or []) for value, row_spans in pairs],
            pa.string(),
        )

    return redact_udf(text, spans)


def tag_texts(
    weights: Weights, texts: Sequence[str], min_probability: float
) -> list[list[Span]]:
    """Return the sorted PII spans of each text: regex matches, plus predicted spans that don't overlap them."""
    spans_by_text = [find_pattern_spans(text) for text in texts]
    pattern_masks: dict[int, np.ndarray] = {}
    for index, span in _predict_spans(
        weights, [text.encode() for text in texts], min_probability
    ):
        if index not in pattern_masks:
            pattern_masks[index] = np.zeros(len(texts[index]), bool)
            for _, start, end in spans_by_text[index]:
                pattern_masks[index][start:end] = True
        if not pattern_masks[index][span.start : span.end].any():
            spans_by_text[index].append(span)
    return [
        sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for spans in spans_by_text
    ]


def _predict_spans(
    weights: Weights, texts: Sequence[bytes], min_probability: float
) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` in input order, merging same-label tokens at most one character apart."""
    tokens, graph = _build_feature_graph(texts)
    if not len(tokens.hashes):
        return
    marginals = skip_chain.compute_marginals(
        weights, skip_chain.recentre_hubs(weights, graph)
    )[1:]
    tagged = np.flatnonzero(marginals.max(axis=0) >= min_probability)
    labels = marginals[:, tagged].argmax(axis=0)
    text_ids = np.searchsorted(tokens.bounds, tagged, "right") - 1
    starts = tokens.starts[tagged]
    ends = tokens.ends[tagged]
    runs = run_offsets(labels, text_ids, np.cumsum(starts - np.roll(ends, 1) > 1))
    text_id, byte_offset, char_offset = -1, 0, 0
    for first, last in zip(runs[:-1], runs[1:] - 1):
        if text_ids[first] != text_id:
            text_id = text_ids[first]
            byte_offset = tokens.origins[text_ids[first]]
            char_offset = 0
        start = char_offset + len(tokens.joined[byte_offset : starts[first]].decode())
        byte_offset = ends[last]
        char_offset = start + len(tokens.joined[starts[first] : ends[last]].decode())
        yield int(text_id), Span(LEARNT_KINDS[labels[first]], start, char_offset)


def _lowercase_match(capital: re.Match[bytes]) -> bytes:
    return capital[0].decode().lower().encode()


def _build_feature_graph(texts: Sequence[bytes]) -> tuple[Tokens, Graph]:
    """Tokenise the texts and build the CRF graph with word form, word shape, punctuation and context features."""
    tokens = split_words(
        [_LATIN_CAPITAL.sub(_lowercase_match, text.lower()) for text in texts],
        ALPHANUMERIC,
    )
    padding = tokens.joined[: tokens.origins[0]]
    cased = padding + b"\n".join(texts) + padding
    data = np.frombuffer(cased, np.uint8)
    classes = np.frombuffer(cased.translate(_CHAR_CLASSES), np.uint8)
    starts = tokens.starts
    ends = tokens.ends
    text_ids = offsets_to_segment_ids(tokens.bounds)
    same_text = text_ids[1:] == text_ids[:-1]
    text_starts = tokens.origins[text_ids]
    text_ends = tokens.origins[text_ids + 1] - 1

    def punctuation_at(positions: np.ndarray) -> np.ndarray:
        return _PUNCTUATION[
            np.where(
                (positions >= text_starts) & (positions < text_ends),
                data[positions],
                ord("\n"),
            )
        ]

    def lag(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values[:1] * 0, values[:-1] * same_text])

    def lead(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values[1:] * same_text, values[:1] * 0])

    lowered = np.frombuffer(tokens.joined, np.uint8)
    is_capitalised = (classes[starts] == _UPPER) | (
        (data[starts] > 127) & (data[starts + 1] != lowered[starts + 1])
    )
    class_flags = (
        np.bitwise_or.reduceat(classes, starts) if len(starts) else classes[:0]
    )
    shape = (class_flags | is_capitalised * _UPPER).astype(
        np.uint64
    ) << 1 | is_capitalised
    length_bucket = np.frexp(np.minimum(ends - starts, 64) ** 2)[1].astype(np.uint64)
    punct_before = punctuation_at(starts - 2) << 8 | punctuation_at(starts - 1)
    punct_after = punctuation_at(ends)
    form = tokens.hashes
    prev_form = lag(tokens.hashes)
    cue = lag(
        (np.isin(form, _NAME_FORMS) + 2 * np.isin(form, _SECRET_FORMS)).astype(
            np.uint64
        )
    )
    # Propagate the cue across a linking verb, as in "my name is" or "the password is".
    cue |= lag(cue) * np.isin(prev_form, _VERB_FORMS)
    templates = (
        form,
        shape << 8 | length_bucket,
        shape << 16 | punct_before,
        shape << 8 | punct_after,
        prev_form + shape,
        lead(form) + shape,
        cue << 4 | shape,
        lag(cue) << 24 | shape << 20 | lag(shape) << 16 | punct_before,
    )
    features = np.array(
        [
            mix64(values * 16 + index) >> (64 - _FEATURE_BITS)
            for index, values in enumerate(templates)
        ]
    )

    candidates = np.flatnonzero(
        (is_capitalised | (class_flags & _DIGIT > 0)) & (ends - starts > 2)
    )
    mentions = candidates[np.argsort(form[candidates], kind="stable")]
    entity_offsets = run_offsets(form[mentions], text_ids[mentions])
    hubs = mentions[entity_offsets[offsets_to_segment_ids(entity_offsets)]]
    return tokens, Graph(
        features.view(np.int64),
        same_text,
        np.array([hubs, mentions])[:, hubs != mentions],
    )
