"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from emberline.llm.frames import nest_columns, row_key, staged, unnest_columns

# A packed fingerprint is an n-gram's 32-bit hash followed by its position, so the minimum is the leftmost lowest hash.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters for a range of window lengths.

    Keeping the minimum of every ``width`` hashes of ``gram`` words detects all windows of at least ``shortest`` words.
    """

    shortest: int
    longest: int

    @property
    def gram(self) -> int:
        return min(self.shortest, max(3, self.shortest // 2))

    @property
    def width(self) -> int:
        return self.shortest - self.gram + 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: float = 5,
    max_broadcast_rows: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item, or of all words of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Both sides keep the minimum
    n-gram hash of each sliding window, so matching windows always share a fingerprint. Each fingerprint hit is
    extended to candidate windows, which are verified word for word, so the result is exact. Up to
    ``max_broadcast_rows`` benchmark fingerprints (16 bytes each) are broadcast; larger sets use a shuffle join.

    Adds ``n_words``, ``n_hit`` (words covered by any match), ``hit_spans`` (maximal runs of those words, zero-based,
    end exclusive), ``item_ids`` (sorted) and ``contaminated`` (at least one word and at least ``min_percent`` of all
    words are matched). Null and empty texts have no words, on either side. An item with a null id still matches but
    isn't listed. Each document row is evaluated on its own text, regardless of id; duplicate items count once.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    windows = staged(
        _build_benchmark_windows(benchmark, item_id_column, item_text_column, window)
    )
    schemes = _choose_winnowing_schemes(windows) or [_WinnowingScheme(window, window)]
    seeds = staged(
        reduce(
            DataFrame.union,
            (_select_seed_fingerprints(windows, scheme) for scheme in schemes),
        ).distinct()
    )

    join_key = row_key(id_column, text_column)
    fingerprints = _winnow(
        documents.select(
            join_key.alias("key"), _split_words(text_column).alias("words")
        ),
        schemes,
    )
    candidates = _extend_hits(
        fingerprints, seeds, window, seeds.count() <= max_broadcast_rows
    )
    phrases = windows.select(
        array_join("words", " ").alias("phrase"), "item_id"
    ).distinct()
    matches = (
        candidates.join(phrases, "phrase")
        .groupBy("key")
        .agg(
            collect_set(struct("start", "length")).alias("places"),
            collect_set("item_id").alias("items"),
        )
    )
    covered_positions = transform(
        "places", lambda span: sequence(span.start, span.start + span.length - 1)
    )
    matches = matches.select(
        "key",
        "items",
        sort_array(array_distinct(flatten(covered_positions))).alias("hit"),
    )

    n_words = regexp_count(
        text_column, lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    )
    joined_df = nest_columns(
        documents, key=join_key, n_words=coalesce(n_words, lit(0)).cast("long")
    ).join(matches, "key", "left")
    hit_positions = coalesce("hit", array())
    n_hit = size(hit_positions).cast("long")
    return unnest_columns(
        joined_df,
        n_words=col("n_words"),
        n_hit=n_hit,
        hit_spans=_consecutive_runs(hit_positions),
        item_ids=sort_array(coalesce("items", array())),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
    )


def _split_words(text_column: str) -> Column:
    text = coalesce(col(text_column), lit(""))
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _ngram_starts(values: Column, length: int | Column) -> Column:
    """Return the zero-based start index of every n-gram of ``length`` values."""
    return when(
        size(values) >= length, sequence(lit(0), size(values) - length)
    ).otherwise(array())


def _build_benchmark_windows(
    benchmark: DataFrame, id_column: str, text_column: str, window: int
) -> DataFrame:
    items = benchmark.select(
        col(id_column).alias("item_id"), _split_words(text_column).alias("words")
    )
    length = greatest(least(size("words"), lit(window)), lit(1))
    window_starts = items.select(
        "*", explode(_ngram_starts(col("words"), length)).alias("start")
    )
    return window_starts.select(
        "item_id", F.slice("words", col("start") + 1, window).alias("words")
    )


def _choose_winnowing_schemes(windows: DataFrame) -> list[_WinnowingScheme]:
    """Choose one scheme per power-of-two length bucket, so a short item doesn't make all fingerprints less selective."""
    length = size("words")
    length_buckets = windows.groupBy(floor(log2(length))).agg(
        F.min(length), F.max(length)
    )
    return sorted(
        _WinnowingScheme(shortest, longest)
        for _, shortest, longest in length_buckets.collect()
    )


def _packed_ngram_fingerprints(words: Column, ngram_size: int) -> Column:
    def pack_fingerprint(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(words, start + offset) for offset in range(ngram_size))
        )
        return shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start)

    return transform(_ngram_starts(words, ngram_size), pack_fingerprint)


def _unpack_fingerprint(packed: Column, position_name: str) -> tuple[Column, Column]:
    position = packed.bitwiseAND(_POSITION_MASK).cast("int")
    return shiftright(packed, _POSITION_BITS).alias("fingerprint"), position.alias(
        position_name
    )


def _select_seed_fingerprints(
    windows: DataFrame, scheme: _WinnowingScheme
) -> DataFrame:
    """Select a fingerprint every match of a window must contain, with its offset (``lead``) and the window ``length``."""
    min_fingerprint = array_min(
        F.slice(_packed_ngram_fingerprints(col("words"), scheme.gram), 1, scheme.width)
    )
    scheme_windows = windows.where(
        size("words").between(scheme.shortest, scheme.longest)
    )
    return scheme_windows.select(
        *_unpack_fingerprint(min_fingerprint, "lead"), size("words").alias("length")
    )


def _winnow(documents: DataFrame, schemes: Sequence[_WinnowingScheme]) -> DataFrame:
    """Return one row per winnowed fingerprint of each document, with its position."""

    def sliding_min(values: Column, width: int) -> Column:
        return transform(
            _ngram_starts(values, width),
            lambda start: array_min(F.slice(values, start + 1, width)),
        )

    hashed_df = documents.withColumns(
        {
            f"grams{scheme.gram}": _packed_ngram_fingerprints(col("words"), scheme.gram)
            for scheme in schemes
        }
    )
    window_minima = array_distinct(
        concat(
            *(
                sliding_min(col(f"grams{scheme.gram}"), scheme.width)
                for scheme in schemes
            )
        )
    )
    fingerprints = hashed_df.select("key", "words", window_minima.alias("marks"))
    # explode_outer stops Catalyst from computing the fingerprints a second time to filter out empty arrays.
    fingerprints = fingerprints.select(
        "key", "words", explode_outer("marks").alias("mark")
    )
    return fingerprints.select(
        "key", "words", *_unpack_fingerprint(col("mark"), "position")
    )


def _extend_hits(
    fingerprints: DataFrame, seeds: DataFrame, window: int, use_broadcast: bool
) -> DataFrame:
    """Extend each fingerprint hit to a candidate document phrase, using the seed's offset and window length."""
    if use_broadcast:
        hits = fingerprints.withColumn("skipped", lit(0)).join(
            broadcast(seeds), "fingerprint"
        )
    else:
        context_start = greatest(col("position") - window, lit(0))
        trimmed_df = fingerprints.withColumns(
            {
                "skipped": context_start,
                "words": F.slice("words", context_start + 1, 2 * window),
            }
        )
        hits = trimmed_df.join(seeds, "fingerprint")
    start = col("position") - col("lead")
    relative_start = start - col("skipped")
    phrase = array_join(
        F.slice("words", greatest(relative_start, lit(0)) + 1, col("length")), " "
    )
    in_bounds = (relative_start >= 0) & (
        relative_start + col("length") <= size("words")
    )
    return hits.where(in_bounds).select(
        "key", start.alias("start"), "length", phrase.alias("phrase")
    )


def _consecutive_runs(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal ``[start, end)`` spans."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
