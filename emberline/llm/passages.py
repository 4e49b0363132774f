"""Co-locate potentially duplicate passages of a corpus, and remove duplicate spans from texts.

A corpus-wide index doesn't fit in one task, and comparing all pairs of shards takes quadratic time. Instead, we use
the fact that identical token windows have the same *anchor* (minimizer), the minimum hash of their n-grams:

1. Count anchors across the corpus. A window whose anchor is unique cannot be a duplicate.
2. Assign each remaining anchor a routing key (``home``) derived from one of its occurrences. Adjacent anchors usually
   get the same key, so windows are shuffled as long passages rather than individually.
3. Run the caller's index on the passages of each routing key, which contain all occurrences of their windows.

Routing keys with a very frequent anchor are salted to limit skew. A window with no earlier copy in its salted group
stays unresolved and is routed again in the next round, anchored by its full content. Hashes are only used for routing;
duplicates are always verified on the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from emberline.functions.arrow import map_rows, python_values
from emberline.llm.arrays import (
    run_start_mask,
    from_blobs,
    mix64,
    run_offsets,
    to_blobs,
)
from emberline.llm.frames import (
    nest_columns,
    choose_num_partitions,
    row_key,
    get_shuffle_partitions,
    staged,
    utf8_bytes,
)
from emberline.llm.tokens import Tokens, chunk_by_size, ngram_hashes, sliding_minima

PASSAGE_SCHEMA = (
    "doc_id long, digest long, start long, end long, text binary, home long, salt long"
)

_BLOCK_BYTES = 8 << 20
_PIECE_BYTES = 1 << 16
_ROUTING_SHARD_BYTES = 1 << 13
_SKEW_THRESHOLD_GROWTH = 4


class Passage(NamedTuple):
    """The byte range ``start`` to ``end`` of a document. ``text`` is None once the range is a confirmed duplicate."""

    doc_id: int
    digest: int
    start: int
    end: int
    text: bytes | None
    home: int
    salt: int

    def part(self, start: int, end: int) -> Passage:
        return Passage(
            self.doc_id,
            self.digest,
            self.start + start,
            self.start + end,
            self.text[start:end],
            *self[5:],
        )

    def repeat(self, start: int, end: int) -> Passage:
        return Passage(
            self.doc_id,
            self.digest,
            self.start + start,
            self.start + end,
            None,
            *self[5:],
        )


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for anchoring windows of ``window`` tokens by n-grams of ``gram`` tokens.

    ``crowd`` is the skew threshold: an anchor that occurs in more texts than this is salted.
    """

    split: Callable[[Sequence[bytes]], Tokens]
    window: int
    gram: int
    crowd: int
    seed: int = 0


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: each run's piece index, byte range in that piece, and anchor."""

    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def find_duplicate_spans(
    documents: DataFrame,
    config: AnchorConfig,
    judge: Callable[[DataFrame], DataFrame],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return byte ranges ``(doc_id, digest, start, end)`` covering windows that also occur in a lower-id document.

    ``judge`` takes the routed passages and returns their duplicate spans, plus any unresolved parts of salted passages.
    """
    if not 1 <= config.gram <= config.window or config.crowd < 2:
        raise ValueError(
            "a window needs at least one token, and a home room for at least two texts"
        )
    passages, total_bytes = _documents_to_passages(documents, id_column, text_column)
    duplicates = passages.limit(0)
    while total_bytes:
        results = staged(judge(staged(_route_passages(passages, total_bytes, config))))
        duplicates = duplicates.union(results.where(col("text").isNull()))
        passages = results.where(col("text").isNotNull())
        total_bytes = passages.agg(F.sum(length("text"))).first()[0]
        # Scale up the size estimate: in later rounds every window has its own anchor, which costs several bytes.
        total_bytes = total_bytes and 4 * total_bytes
        config = replace(
            config,
            gram=config.window,
            crowd=config.crowd * _SKEW_THRESHOLD_GROWTH,
            seed=config.seed + 1,
        )
    return duplicates.select("doc_id", "digest", "start", "end")


def judge_homes(
    passages: DataFrame, judge: Callable[[Iterator[list[Passage]]], Iterable[Passage]]
) -> DataFrame:
    """Apply ``judge`` to each partition's passages, grouped by ``(home, salt)`` and sorted by id within each group."""

    def process_partition(rows: Iterator[tuple]) -> Iterable[Passage]:
        groups = groupby(
            map(Passage._make, rows), lambda passage: (passage.home, passage.salt)
        )
        return judge(list(group) for _, group in groups)

    ordered = passages.repartition("home", "salt").sortWithinPartitions(
        "home", "salt", "doc_id"
    )
    return map_rows(ordered, process_partition, PASSAGE_SCHEMA)


def remove_duplicate_spans(
    documents: DataFrame, duplicates: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return each document as a ``row`` struct, with its merged duplicate ``spans`` and remaining bytes (``kept``)."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end = F.max("end").over(preceding_rows)
    keyed = duplicates.select(
        struct("doc_id", "digest").alias("key"), "start", "end"
    ).withColumn("reach", max_end)
    starts_new_span = col("reach").isNull() | (col("reach") < col("start"))
    # Keep the text between the maximum end of the preceding spans and the start of the next merged span.
    gap = struct(coalesce("reach", lit(0)).alias("start"), col("start").alias("end"))
    gaps_by_key = keyed.groupBy("key").agg(
        sort_array(collect_list(when(starts_new_span, gap))).alias("gaps"),
        F.max("end").alias("last"),
    )
    joined = nest_columns(documents, key=row_key(id_column, text_column)).join(
        staged(gaps_by_key), "key", "left"
    )

    text = coalesce(col("row")[text_column], lit("")).cast("binary")
    tail = struct(
        coalesce("last", lit(0)).alias("start"),
        length("text").cast("long").alias("end"),
    )
    with_gaps = joined.withColumn("text", text).withColumn(
        "gaps", array_append(coalesce("gaps", array()), tail)
    )

    def get_span_after(gap: Column, index: Column) -> Column:
        return struct(gap.end.alias("start"), get("gaps", index + 1).start.alias("end"))

    parts = transform(
        "gaps",
        lambda gap: substring("text", gap.start + 1, gap.end - gap.start).cast(
            "string"
        ),
    )
    return with_gaps.select(
        "row",
        transform(F.slice("gaps", 1, F.size("gaps") - 1), get_span_after).alias(
            "spans"
        ),
        concat_ws("", parts).cast("binary").alias("kept"),
    )


def _documents_to_passages(
    documents: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, int | None]:
    """Return one passage per distinct document with a non-null id, along with the total size in bytes."""
    text = utf8_bytes(text_column)
    zero = lit(0).cast("long")
    key = row_key(id_column, text_column)
    columns = key.doc_id, key.digest, zero, length(text).cast("long"), text, zero, zero
    passages = (
        documents.select(*columns)
        .toDF(*Passage._fields)
        .where(col("doc_id").isNotNull())
    )
    stats_by_id = passages.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum("end").alias("size")
    )
    max_rows_per_id, total_bytes = stats_by_id.agg(F.max("rows"), F.sum("size")).first()
    return (
        passages.distinct() if total_bytes and max_rows_per_id > 1 else passages
    ), total_bytes


def _route_passages(
    passages: DataFrame, total_bytes: int, config: AnchorConfig
) -> DataFrame:
    """Return the runs of windows whose anchors occur more than once, each with its routing key and salt.

    Texts are hash-partitioned into blocks, and anchors into the same number of buckets. Each block emits its distinct
    anchors once, so frequent anchors are pre-aggregated before the shuffle. Each bucket then reports the shared anchors
    back to their blocks.
    """
    n_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES),
        get_shuffle_partitions(passages.sparkSession),
    )
    n_partitions = choose_num_partitions(passages.sparkSession, n_blocks)
    block_id = pmod(xxhash64("doc_id", "digest", "start"), lit(n_blocks))
    blocks = passages.withColumn("block", block_id).repartition(n_partitions, "block")
    counts_schema = (
        "block long, bucket long, anchors binary, homes binary, counts binary"
    )

    def count_block_anchors(table: pa.Table) -> pa.Table:
        return _count_anchors(table, config, n_blocks)

    def extract_passages(table: pa.Table, shared: pa.Table) -> pa.Table:
        return _extract_shared_passages(table, shared, config, n_blocks)

    counts = (
        blocks.groupBy("block")
        .applyInArrow(count_block_anchors, counts_schema)
        .repartition(n_partitions, "bucket")
    )
    shared = (
        counts.groupBy("bucket")
        .applyInArrow(_find_shared_anchors, counts_schema)
        .repartition(n_partitions, "block")
    )
    return (
        blocks.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(extract_passages, PASSAGE_SCHEMA)
    )


def _split_passages(block: pa.Table, config: AnchorConfig) -> Iterator[Passage]:
    """Yield the block's passages, splitting long ones into overlapping pieces that cover each window exactly once."""
    for passage in map(
        Passage._make,
        zip(*(python_values(block[name].combine_chunks()) for name in Passage._fields)),
    ):
        start, size = 0, _PIECE_BYTES
        while start + size < len(passage.text):
            tokens = config.split([passage.text[start : start + size]])
            if len(tokens.hashes) <= 2 * config.window:
                size *= 2
                continue
            # The last token may be truncated, so end the piece at the previous token.
            offset = start - int(tokens.origins[0])
            yield passage.part(start, offset + int(tokens.ends[-2]))
            start = offset + int(tokens.starts[-config.window])
            size = _PIECE_BYTES
        yield passage.part(start, len(passage.text)) if start else passage


def _iter_anchor_runs(
    block: pa.Table, config: AnchorConfig, n_buckets: int
) -> Iterator[tuple[list[Passage], _AnchorRuns]]:
    """Yield chunks of pieces with their anchor runs. An anchor packs its bucket id (high bits) and a 32-bit hash."""
    window = config.window
    for chunk in chunk_by_size(
        _split_passages(block, config), lambda piece: len(piece.text)
    ):
        tokens = config.split([piece.text for piece in chunk])
        minima = sliding_minima(
            ngram_hashes(tokens.hashes, config.gram), window - config.gram + 1
        )
        starts = tokens.bounds[:-1]
        stops = tokens.bounds[1:] - window + 1
        boundaries = np.append(run_start_mask(minima), True)
        boundaries[starts[stops > starts]] = boundaries[stops[stops > starts]] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = np.repeat(
            np.arange(len(chunk)),
            np.diff(np.searchsorted(boundaries[:-1], tokens.bounds)),
        )
        valid_runs = np.flatnonzero(boundaries[:-1] < stops[pieces])
        pieces = pieces[valid_runs]
        run_starts = boundaries[valid_runs]
        run_ends = boundaries[valid_runs + 1]
        hashes = mix64(minima[run_starts] + config.seed)
        origins = tokens.origins[pieces]
        anchors = ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        yield chunk, _AnchorRuns(
            pieces,
            tokens.starts[run_starts] - origins,
            tokens.ends[run_ends + window - 2] - origins,
            anchors,
        )


def _hash_document_keys(chunk: Sequence[Passage], seed: int) -> np.ndarray:
    return mix64(
        mix64(np.array([piece.doc_id ^ piece.digest for piece in chunk], np.int64))
        + seed
    )


def _count_anchors(block: pa.Table, config: AnchorConfig, n_buckets: int) -> pa.Table:
    """Return the block's distinct anchors by bucket, each with a candidate routing key and its piece count."""
    parts, piece_offset = [], 0
    for chunk, runs in _iter_anchor_runs(block, config, n_buckets):
        positions = (
            np.array([piece.start for piece in chunk])[runs.pieces] + runs.starts
        )
        routing_keys = (
            _hash_document_keys(chunk, config.seed).view(np.int64)[runs.pieces]
            + positions // _ROUTING_SHARD_BYTES
        )
        parts.append(
            (
                runs.anchors,
                routing_keys.astype(np.uint32),
                (runs.pieces + piece_offset).astype(np.uint32),
            )
        )
        piece_offset += len(chunk)
    anchors, routing_keys, pieces = map(np.concatenate, zip(*parts))
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    group_starts = run_offsets(anchors)[:-1]
    counts = np.add.reduceat(
        run_start_mask(anchors, pieces[order]), group_starts, dtype=np.uint32
    )
    anchors = anchors[group_starts]
    routing_keys = np.minimum.reduceat(routing_keys[order], group_starts)
    offsets = run_offsets(anchors >> 32)
    blocks = pa.repeat(block["block"][0], len(offsets) - 1)
    return _encode_anchor_counts(
        blocks,
        anchors[offsets[:-1]] >> 32,
        offsets,
        anchors.astype(np.uint32),
        routing_keys,
        counts,
    )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple pieces, with their minimum routing key and total count."""
    (anchors, offsets), (routing_keys, _), (counts, _) = _decode_anchor_counts(bucket)
    order = np.sort(
        anchors.astype(np.uint64) << 32 | np.arange(len(anchors), dtype=np.uint64)
    )
    group_offsets = run_offsets(order >> 32)
    order = (order & 0xFFFFFFFF).view(np.int64)
    totals = np.empty_like(counts)
    min_keys = np.empty_like(routing_keys)
    sums = np.add.reduceat(counts[order], group_offsets[:-1], dtype=np.int64)
    totals[order] = np.repeat(np.minimum(sums, 0xFFFFFFFF), np.diff(group_offsets))
    min_keys[order] = np.repeat(
        np.minimum.reduceat(routing_keys[order], group_offsets[:-1]),
        np.diff(group_offsets),
    )
    shared = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared, offsets)
    return _encode_anchor_counts(
        bucket["block"],
        bucket["bucket"],
        offsets,
        anchors[shared],
        min_keys[shared],
        totals[shared],
    )


def _extract_shared_passages(
    block: pa.Table, shared: pa.Table, config: AnchorConfig, n_buckets: int
) -> pa.Table:
    """Extract the block's shared-anchor runs as passages, merging adjacent runs with the same routing key and salt."""
    passages: list[Passage] = []
    if shared.num_rows:
        shared = shared.sort_by("bucket")
        (anchors, offsets), (routing_keys, _), (counts, _) = _decode_anchor_counts(
            shared
        )
        anchors = (
            np.repeat(shared["bucket"].to_numpy() << 32, np.diff(offsets)) | anchors
        )
        # Round up to a power of two so that adjacent anchors usually get the same number of salts.
        n_salts = 1 << np.ceil(np.log2(np.maximum(counts / config.crowd, 1))).astype(
            np.int64
        )
        for chunk, runs in _iter_anchor_runs(block, config, n_buckets):
            indices = np.minimum(
                np.searchsorted(anchors, runs.anchors), len(anchors) - 1
            )
            hits = np.flatnonzero(anchors[indices] == runs.anchors)
            pieces = runs.pieces[hits]
            run_keys = routing_keys[indices[hits]]
            salt_counts = n_salts[indices[hits]]
            doc_hashes = (_hash_document_keys(chunk, config.seed) >> 32).view(np.int64)[
                pieces
            ]
            salts = np.where(salt_counts > 1, salt_counts + doc_hashes % salt_counts, 0)
            merged_offsets = run_offsets(
                hits - np.arange(len(hits)), pieces, run_keys, salts
            )
            first = merged_offsets[:-1]
            last = merged_offsets[1:] - 1
            columns = (
                pieces[first],
                runs.starts[hits[first]],
                runs.ends[hits[last]],
                run_keys[first],
                salts[first],
            )
            for piece, start, end, *salted_key in zip(
                *(column.tolist() for column in columns)
            ):
                passages.append(
                    Passage(*chunk[piece].part(start, end)[:5], *salted_key)
                )
    types = (pa.binary() if name == "text" else pa.int64() for name in Passage._fields)
    columns = zip(*passages) if passages else [()] * len(Passage._fields)
    return pa.table(
        [pa.array(values, dtype) for values, dtype in zip(columns, types)],
        Passage._fields,
    )


def _encode_anchor_counts(
    blocks: pa.Array, buckets: pa.Array, offsets: np.ndarray, *values: np.ndarray
) -> pa.Table:
    columns = [blocks, buckets, *(to_blobs(column, offsets) for column in values)]
    return pa.table(columns, ["block", "bucket", "anchors", "homes", "counts"]).filter(
        pa.array(np.diff(offsets) > 0)
    )


def _decode_anchor_counts(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        from_blobs(table[name], np.uint32) for name in ("anchors", "homes", "counts")
    ]
