"""Exact BM25 top-k search over a sharded inverted index."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from emberline.functions.arrow import map_rows
from emberline.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    from_blobs,
    offsets_to_segment_ids,
    run_offsets,
)
from emberline.llm.frames import choose_num_partitions, staged
from emberline.llm.tokens import ALPHANUMERIC, chunk_by_size, split_words
from emberline.llm.wand import Query, ShardIndex

# Each shard is split into parts by term. The first part also lists the documents, which postings reference by index.
_INDEX_SCHEMA = (
    "shard int, part int, doc_ids array<long>, lengths array<long>,"
    " terms array<long>, list_sizes array<long>, documents binary, counts binary"
)
_PART_POSTINGS = 1 << 18
# Headroom so that a partition slightly over the target shard size isn't split in two.
_SHARD_SLACK = 1.25
_SCORE_SCALE = float(1 << 32)


@dataclass(frozen=True)
class InvertedIndex:
    """An index table, ``parts``, which can be written out as is, and its corpus-level statistics."""

    parts: DataFrame
    n_shards: int
    n_documents: int
    mean_length: float

    @classmethod
    def of(cls, parts: DataFrame) -> InvertedIndex:
        lengths_df = parts.select("shard", explode("lengths").alias("length"))
        max_shard, n_documents, total_length = lengths_df.agg(
            F.max("shard"), F.count("*"), F.sum("length")
        ).first()
        return cls(
            parts,
            (max_shard or 0) + 1,
            n_documents,
            total_length / n_documents if total_length else 1.0,
        )


def build_index(
    documents: DataFrame,
    *,
    shard_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> InvertedIndex:
    """Build a full-text inverted index in shards of about ``shard_bytes``.

    Terms are lowercased runs of ASCII letters, digits and non-ASCII characters, stored as 64-bit hashes. A null text
    is indexed as a document with no terms. Duplicate rows are indexed as separate documents. Rows with a null id are
    dropped because they can't be identified in results.
    """
    texts_df = _select_texts(documents, id_column, text_column)
    n_bytes = texts_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    spark = documents.sparkSession
    n_partitions = choose_num_partitions(
        spark,
        max(math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism),
    )

    def index_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard_ids = count(TaskContext.get().partitionId(), n_partitions)
        for shard_id, chunk in zip(
            shard_ids,
            chunk_by_size(
                rows, lambda row: len(row[1]), int(shard_bytes * _SHARD_SLACK)
            ),
        ):
            yield from _index_shard(shard_id, chunk)

    return InvertedIndex.of(
        staged(
            map_rows(texts_df.repartition(n_partitions), index_partition, _INDEX_SCHEMA)
        )
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1 << 21,
    id_column: str = "query_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Each distinct query term adds ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b *
    length / mean length))``, with ``N``, ``df`` and the mean computed over the whole index. Scores are therefore
    comparable across shards, and merging the per-shard results gives the exact global top-k. Queries are sent to
    every shard in blocks of about ``block_terms`` terms; nothing is broadcast or collected.

    Ties are broken by ascending ``doc_id``. Only documents containing a query term are returned, so a null or empty
    query returns no rows. Query rows with the same id are merged into one query; rows with a null id are dropped.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b between 0 and 1")
    query_terms_df = map_rows(
        _select_texts(queries, id_column, text_column),
        _extract_query_terms,
        "query_id long, terms array<long>",
    )
    query_terms_df = staged(
        query_terms_df.select("query_id", explode("terms").alias("term")).distinct()
    )
    list_sizes_df = index.parts.select(
        inline(arrays_zip("terms", "list_sizes")).alias("term", "size")
    )
    doc_freqs_df = list_sizes_df.groupBy("term").agg(F.sum("size").alias("df"))
    doc_freqs_df = staged(
        doc_freqs_df.join(query_terms_df.select("term").distinct(), "term")
    )
    query_stats_df = query_terms_df.join(doc_freqs_df, "term").groupBy("query_id")
    query_stats_df = query_stats_df.agg(
        sort_array(collect_list(struct("term", "df"))).alias("entries")
    )

    n_blocks = max(math.ceil(query_terms_df.count() / block_terms), 1)
    shard_queries_df = query_stats_df.select(
        explode(sequence(lit(0), lit(index.n_shards - 1))).alias("shard"),
        pmod(F.hash("query_id"), lit(n_blocks)).alias("block"),
        "query_id",
        col("entries.term").alias("terms"),
        col("entries.df").alias("dfs"),
    )
    shards_df = index.parts.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    n_documents = index.n_documents
    mean_length = index.mean_length

    def search_shard(parts: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            _load_shard(parts, mean_length, k1, b), block, n_documents, k
        )

    shard_top_k = shards_df.groupBy("shard", "block").cogroup(
        shard_queries_df.groupBy("shard", "block")
    )
    shard_top_k = shard_top_k.applyInArrow(
        search_shard, "query_id long, doc_ids array<long>, scores array<double>"
    )
    hits_df = shard_top_k.select(
        "query_id", inline(arrays_zip("doc_ids", "scores")).alias("doc_id", "score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )


def _select_texts(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = coalesce(col(text_column), lit(""))
    return rows.select(
        col(id_column).cast("long").alias("id"), text.alias("text")
    ).dropna()


def _count_terms(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, their text indices and term frequencies, and the text lengths in tokens."""
    tokens = split_words([text.lower().encode() for text in texts], ALPHANUMERIC)
    terms = tokens.hashes.view(np.int64)
    text_ids = offsets_to_segment_ids(tokens.bounds).astype(np.int32)
    for start, end in pairwise(tokens.bounds.tolist()):
        terms[start:end].sort()
    runs = run_offsets(terms, text_ids)
    return (
        terms[runs[:-1]],
        text_ids[runs[:-1]],
        np.diff(runs).astype(np.int32),
        np.diff(tokens.bounds),
    )


def _extract_query_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
    for chunk in chunk_by_size(rows, lambda row: len(row[1])):
        ids, texts = zip(*chunk)
        terms, text_ids, _, _ = _count_terms(texts)
        yield from zip(
            ids, np.split(terms, np.searchsorted(text_ids, np.arange(1, len(ids))))
        )


def _index_shard(shard_id: int, rows: Sequence[tuple]) -> Iterator[tuple]:
    doc_ids, chunk_stats = [], []
    for chunk in chunk_by_size(rows, lambda row: len(row[1])):
        ids, texts = zip(*chunk)
        terms, text_ids, term_freqs, lengths = _count_terms(texts)
        chunk_stats.append((terms, text_ids + len(doc_ids), term_freqs, lengths))
        doc_ids.extend(ids)
    terms, text_ids, term_freqs, lengths = map(np.concatenate, zip(*chunk_stats))
    chunk_stats.clear()

    # Documents of similar length have similar impact scores, so sorting by length tightens the block-max bounds.
    length_order = np.argsort(lengths, kind="stable")
    doc_indices = np.argsort(length_order).astype(np.int32)[text_ids]
    order = np.argsort(terms)
    terms = terms[order]
    doc_indices = doc_indices[order]
    term_freqs = term_freqs[order]
    is_list_start = run_start_mask(terms)
    terms, offsets = terms[is_list_start], run_offsets(terms)
    order = np.argsort(np.cumsum(is_list_start) << 32 | doc_indices)
    doc_indices = doc_indices[order]
    term_freqs = term_freqs[order]

    doc_fields = np.array(doc_ids)[length_order], lengths[length_order]
    part_offsets = run_offsets(offsets[:-1] // _PART_POSTINGS) if len(terms) else (0, 0)
    for part, (first, stop) in enumerate(pairwise(part_offsets)):
        postings = slice(offsets[first], offsets[stop])
        term_fields = terms[first:stop], np.diff(offsets[first : stop + 1])
        yield shard_id, part, *doc_fields, *term_fields, doc_indices[
            postings
        ].tobytes(), term_freqs[postings].tobytes()
        doc_fields = [], []


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _load_shard(parts: pa.Table, mean_length: float, k1: float, b: float) -> ShardIndex:
    parts = parts.sort_by("part")
    doc_indices = from_blobs(parts["documents"], np.int32)[0]
    term_freqs = from_blobs(parts["counts"], np.int32)[0]
    impacts = (k1 * (1 - b + b * _flatten_to_numpy(parts["lengths"]) / mean_length))[
        doc_indices
    ]
    impacts += term_freqs
    np.divide(term_freqs, impacts, out=impacts)
    impacts *= k1 + 1
    terms, list_sizes, doc_ids = (
        _flatten_to_numpy(parts[name]) for name in ("terms", "list_sizes", "doc_ids")
    )
    return ShardIndex(terms, list_sizes, doc_indices, impacts, doc_ids)


def _search_shard(
    shard: ShardIndex, block: pa.Table, n_documents: int, k: int
) -> pa.Table:
    terms = _flatten_to_numpy(block["terms"])
    doc_freqs = _flatten_to_numpy(block["dfs"])
    weights = (
        np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)) * _SCORE_SCALE
    )
    offsets = sizes_to_offsets(
        block["terms"].combine_chunks().value_lengths().to_numpy()
    )
    top_hits = list(
        shard.top(
            (
                Query(terms[start:end], weights[start:end])
                for start, end in pairwise(offsets)
            ),
            k,
        )
    )
    return pa.table(
        {
            "query_id": block["query_id"],
            "doc_ids": pa.array(
                [doc_ids for doc_ids, _ in top_hits], pa.list_(pa.int64())
            ),
            "scores": pa.array(
                [scores / _SCORE_SCALE for _, scores in top_hits],
                pa.list_(pa.float64()),
            ),
        }
    )
