"""Byte-level substring deduplication using intervals in merged Burrows-Wheeler transforms (BWTs)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.llm.arrays import sizes_to_offsets
from emberline.llm.burrows_wheeler import merge, build_bwt
from emberline.llm.frames import unnest_columns
from emberline.llm.passages import (
    AnchorConfig,
    Passage,
    remove_duplicate_spans,
    find_duplicate_spans,
    judge_homes,
)
from emberline.llm.tokens import chunk_by_size, split_bytes

_SHARDS_PER_MERGE = 4
_MERGE_BYTES = 1 << 16


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    min_length: int = 50,
    crowd: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Candidate duplicate passages are grouped together (see :mod:`emberline.llm.passages`), with up to about ``crowd``
    copies per group. They are then split round-robin into shards, whose BWTs are built separately and merged. BWT rows
    with a common prefix of ``min_length`` symbols form an interval, in which every occurrence outside the earliest
    document is a duplicate. Matches are computed on the original text, never span documents, and may overlap.

    Adds ``removed_spans`` (maximal byte ranges, zero-based, end exclusive) and ``kept_bytes``, which is binary because
    a span boundary may split a multi-byte character. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    anchor_config = AnchorConfig(
        split_bytes, min_length, -(-min_length * 5 // 8), crowd
    )
    find_matches = partial(
        judge_homes, judge=partial(_match_passages, length=min_length)
    )
    duplicate_spans = find_duplicate_spans(
        documents, anchor_config, find_matches, id_column, text_column
    )
    deduplicated = remove_duplicate_spans(
        documents, duplicate_spans, id_column, text_column
    )
    return unnest_columns(
        deduplicated, removed_spans=col("spans"), kept_bytes=col("kept")
    )


def find_earliest_doc_ids(
    strings: Sequence[bytes], doc_ids: Sequence[int], length: int
) -> dict[bytes, np.ndarray]:
    """Map each of the distinct ``strings`` to the smallest document id containing each of its ``length``-byte windows."""
    # Adjacent strings are the most similar, so placing them in different shards reduces suffix sorting passes.
    shards = [
        range(first, len(strings), _SHARDS_PER_MERGE)
        for first in range(min(len(strings), _SHARDS_PER_MERGE))
    ]
    transforms = [build_bwt([strings[index] for index in shard]) for shard in shards]
    merged = merge([bwt.symbols for bwt in transforms], length)

    string_order = list(chain.from_iterable(shards))
    bounds = sizes_to_offsets([len(strings[index]) + 1 for index in string_order])
    offsets = sizes_to_offsets([len(bwt.symbols) for bwt in transforms])
    positions = np.concatenate(
        [bwt.suffixes + offset for bwt, offset in zip(transforms, offsets)]
    ).take(merged.rows)
    earliest_ids = np.repeat(np.array(doc_ids, np.int64)[string_order], np.diff(bounds))
    interval_starts = np.flatnonzero(merged.common < length)
    interval_min_ids = np.minimum.reduceat(
        earliest_ids.take(positions), interval_starts
    )
    earliest_ids[positions] = np.repeat(
        interval_min_ids, np.diff(interval_starts, append=len(positions))
    )
    return {
        strings[index]: earliest_ids[start : max(end - length, start)]
        for index, start, end in zip(string_order, bounds.tolist(), bounds[1:].tolist())
    }


def _match_passages(homes: Iterator[list[Passage]], length: int) -> Iterator[Passage]:
    for batch in chunk_by_size(
        homes,
        lambda group: sum(map(len, {passage.text for passage in group})),
        _MERGE_BYTES,
    ):
        passages = list(chain.from_iterable(batch))
        min_id_by_text: dict[bytes, int] = {}
        for passage in passages:
            min_id_by_text[passage.text] = min(
                passage.doc_id, min_id_by_text.get(passage.text, passage.doc_id)
            )
        earliest_ids = find_earliest_doc_ids(
            list(min_id_by_text), list(min_id_by_text.values()), length
        )
        for passage in passages:
            is_duplicate = (earliest_ids[passage.text] < passage.doc_id).tobytes()
            yield from (
                passage.repeat(start, end + length - 1)
                for start, end in _find_runs(True, is_duplicate)
            )
            if passage.salt:
                yield from (
                    passage.part(start, end + length - 1)
                    for start, end in _find_runs(False, is_duplicate)
                )


def _find_runs(value: bool, flags: bytes) -> Iterator[tuple[int, int]]:
    flags, end = flags + bytes([not value]), 0
    while (start := flags.find(value, end)) >= 0:
        end = flags.find(not value, start)
        yield start, end
