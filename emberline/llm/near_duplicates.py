"""Cluster near-duplicate documents using LSH banding of HyperMinHash sketches and exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    first,
    inline,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from emberline.functions.arrow import map_rows
from emberline.llm import hyperminhash
from emberline.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    from_blobs,
    concat_ranges,
)
from emberline.llm.components import connected_components
from emberline.llm.crowds import HotKeys, salted_join
from emberline.llm.frames import (
    nest_columns,
    row_key,
    staged,
    materialize_step,
    unnest_columns,
    utf8_bytes,
)
from emberline.llm.hyperminhash import BUCKETS, band_keys, estimate_jaccard
from emberline.llm.tokens import chunk_by_size, ngram_hashes, split_words

# A pair is only pruned when its Jaccard estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6
# Verifying a pair on its full texts costs at least as much as joining this many numeric rows.
_PAIR_COST = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold, and the allowed LSH false-negative rate for pairs at the threshold.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after lowercasing A-Z and splitting on
    ASCII whitespace. A shorter text yields a single shingle of all its words; a text with no words yields an empty set.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is above 0 and at most 1"
            )

    @property
    def band_rows(self) -> int:
        return hyperminhash.rows_per_band(self.threshold, self.miss_rate)

    @property
    def lowest_estimate(self) -> float:
        variance = max(self.threshold * (1 - self.threshold), 0.05) / BUCKETS
        return self.threshold - _STANDARD_ERRORS * math.sqrt(variance)

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )


class _TileMember(NamedTuple):
    """A text assigned to a tile. Each tile compares its query-side (``asking``) members with its target-side ones."""

    tile: int
    band: int
    asking: bool
    outsider: bool
    node: int
    root: int
    size: int
    registers: bytes
    text: bytes | None = None


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by the Jaccard similarity of their shingle sets.

    Identical texts share one sketch. Texts that share an LSH band are candidates; pairs whose collision-corrected
    estimate is near or above the threshold are verified on their full shingle sets. Each text is first compared with
    one pivot per bucket, which resolves most duplicate groups regardless of size. Bucket members still in different
    clusters are then compared in tiles of about ``tile_size`` by ``tile_size`` texts, which emit only edges that merge
    clusters, so no candidate is skipped. Joins on bucket, pivot, cluster or text are salted to avoid skew.

    Adds ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id). A text
    that is null or has no words forms a singleton cluster. Rows are clustered by text regardless of id, so duplicate
    rows get the same result. A null id is only the minimum if the cluster has no non-null id.
    """
    clusters = materialize_step(
        documents,
        lambda df: _find_duplicate_clusters(
            df, similarity, tile_size, id_column, text_column
        ),
    )
    clustered = nest_columns(documents, key=row_key(id_column, text_column)).join(
        clusters, "key"
    )
    is_canonical = col("key.doc_id").eqNullSafe(col("leader.doc_id"))
    return unnest_columns(
        clustered,
        n_shingles=col("size"),
        component_id=col("leader.doc_id"),
        kept=is_canonical,
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with the minimum id, per :func:`find_near_duplicates` cluster. No columns are added."""
    clusters = materialize_step(
        documents,
        lambda df: _find_duplicate_clusters(
            df, similarity, tile_size, id_column, text_column
        ),
    )
    keyed = nest_columns(documents, key=row_key(id_column, text_column))
    canonical = keyed.join(
        clusters.where(col("key") == col("leader")), "key", "left_semi"
    )
    if clusters.where(col("copies") > 1).isEmpty():
        return unnest_columns(canonical)
    return unnest_columns(canonical.dropDuplicates(["key"]))


def shingle_hashes(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as one flat array, along with the per-text offsets."""
    words = split_words([text.lower() for text in texts])
    counts = np.diff(words.bounds)
    offsets = sizes_to_offsets(
        np.where(counts >= length, counts - length + 1, counts > 0)
    )
    hashes = np.empty(offsets[-1], np.uint64)
    has_full_shingle = counts >= length
    sizes = np.diff(offsets)[has_full_shingle]
    hashes[concat_ranges(offsets[:-1][has_full_shingle], sizes)] = ngram_hashes(
        words.hashes, length
    )[concat_ranges(words.bounds[:-1][has_full_shingle], sizes)]
    for text_index in np.flatnonzero(~has_full_shingle & (counts > 0)):
        word_hashes = words.hashes[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ]
        hashes[offsets[text_index]] = ngram_hashes(word_hashes, len(word_hashes))[0]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], np.searchsorted(
        np.flatnonzero(distinct_mask), offsets
    )


def _find_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the row count (``copies``), shingle count (``size``) and canonical key (``leader``) per row ``key``."""
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        utf8_bytes(text_column).alias("text"),
    )
    sketches = staged(_sketch_texts(texts, similarity))
    # Each distinct text is one graph node, represented by the row with the smallest key (null ids last).
    rank = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = sketches.where(col("size") > 0).groupBy("content")
    distinct = distinct.agg(
        F.min(rank).alias("rank"),
        *(first(name).alias(name) for name in ("size", "registers")),
    )
    nodes = staged(
        distinct.withColumns(
            {
                "node": monotonically_increasing_id(),
                "bands": _band_keys_column(similarity),
            }
        )
    )

    members = staged(_find_candidate_buckets(nodes))
    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "node", "size", "registers", "rank.key"
    )
    candidates = staged(candidate_nodes.join(texts, "key").drop("key").distinct())
    roots = connected_components(_link_to_pivots(members, candidates, similarity))
    tile_edges = staged(
        _link_in_tiles(_assign_tiles(members, roots, tile_size), candidates, similarity)
    )
    if not tile_edges.isEmpty():
        merged = connected_components(tile_edges)
        remapped = salted_join(
            roots, merged.toDF("root", "new"), "root", "node", "left"
        )
        roots = merged.union(remapped.select("node", coalesce("new", "root")))

    clustered = staged(_with_root(nodes.select("node", "content", "rank"), roots))
    canonical_keys = clustered.groupBy("root").agg(F.min("rank").key.alias("leader"))
    canonical_by_content = salted_join(
        clustered, canonical_keys, "root", "node"
    ).select("content", "leader")
    key_counts = sketches.groupBy("key", "content", "size").agg(
        count("*").alias("copies")
    )
    key_counts = HotKeys.of(sketches, "content", "key").join(
        key_counts, canonical_by_content, "left"
    )
    return key_counts.select(
        "key", "copies", "size", coalesce("leader", "key").alias("leader")
    )


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_by_size(rows, lambda row: len(row[2])):
            keys, digests, chunk_texts = zip(*chunk)
            hashes, offsets = shingle_hashes(chunk_texts, similarity.shingle_words)
            yield from zip(
                keys,
                digests,
                np.diff(offsets).tolist(),
                map(bytes, hyperminhash.build_sketches(hashes, offsets)),
            )

    return map_rows(
        texts.select("key", unhex(md5("text")), "text"),
        sketch_partition,
        "key struct<doc_id: long, digest: long>, content binary, size long, registers binary",
    )


def _decode_registers(blobs: pa.Array) -> np.ndarray:
    return from_blobs(blobs, np.uint16)[0].reshape(-1, BUCKETS)


def _band_keys_column(similarity: SimilarityConfig) -> Column:
    band_rows = similarity.band_rows

    @arrow_udf("array<long>")
    def band_keys_udf(registers: pa.Array) -> pa.Array:
        keys = band_keys(_decode_registers(registers), band_rows)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return band_keys_udf("registers")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-member LSH bucket, with its ``count`` and ``pivot`` (the lowest-id member)."""
    banded = nodes.select(
        "node", col("rank.key.doc_id"), posexplode("bands").alias("band", "bucket")
    )
    pivot = coalesce(min_by("node", "doc_id"), F.min("node"))
    buckets = staged(
        banded.groupBy("bucket")
        .agg(pivot.alias("pivot"), count("*").alias("count"))
        .where("count > 1")
    )
    return salted_join(banded.drop("doc_id"), buckets, "bucket", "node")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _link_to_pivots(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidate_pairs = staged(
        members.where("node != pivot").select("node", "pivot").distinct()
    )
    hot_pivots = HotKeys.of(candidate_pairs, "pivot", "node", row_cost=_PAIR_COST)

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        lookup = candidates.select("node", *columns)
        return hot_pivots.join(
            pairs.join(lookup, "node"),
            lookup.toDF("pivot", *(f"pivot_{name}" for name in columns)),
        )

    @arrow_udf("double")
    def estimate_udf(
        registers: pa.Array,
        sizes: pa.Array,
        pivot_registers: pa.Array,
        pivot_sizes: pa.Array,
    ) -> pa.Array:
        sketches = (
            _decode_registers(registers),
            sizes.to_numpy(),
            _decode_registers(pivot_registers),
            pivot_sizes.to_numpy(),
        )
        return pa.array(estimate_jaccard(*sketches))

    def verify_pairs(pairs: Iterator[tuple]) -> Iterator[tuple]:
        ratio = similarity.ratio
        for (pivot, pivot_text), group in groupby(pairs, lambda pair: pair[:2]):
            pivot_shingles = similarity.shingles(pivot_text)
            yield from (
                (node, pivot)
                for *_, node, text in group
                if _meets_jaccard_threshold(
                    pivot_shingles, similarity.shingles(text), ratio
                )
            )

    pairs = join_pair_columns(candidate_pairs, "size", "registers")
    likely_pairs = pairs.where(
        estimate_udf("registers", "size", "pivot_registers", "pivot_size")
        >= similarity.lowest_estimate
    )
    texts = join_pair_columns(likely_pairs.select("node", "pivot"), "text").select(
        "pivot", "pivot_text", "node", "text"
    )
    return map_rows(texts, verify_pairs, "node long, other long")


def _meets_jaccard_threshold(
    left: set[bytes], right: set[bytes], ratio: tuple[int, int]
) -> bool:
    intersection_size = len(left & right)
    return intersection_size * ratio[1] >= ratio[0] * (
        len(left) + len(right) - intersection_size
    )


def _assign_tiles(members: DataFrame, roots: DataFrame, tile_size: int) -> DataFrame:
    """Split buckets that still span multiple clusters into tiles covering every cross-cluster pair.

    At least one member of such a pair is outside the bucket's largest cluster (an ``outsider``), so only those
    members are needed on the query side.
    """
    clustered = staged(
        _with_root(
            members.where("count > 2 AND node != pivot").select(
                "bucket", "band", "node"
            ),
            roots,
        )
    )
    cluster_sizes = clustered.groupBy("bucket", "root").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        max_by("root", struct("count", "root")).alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tile_size).alias("n_rows"),
        ceil(F.sum("count") / tile_size).alias("n_columns"),
    )
    unresolved = salted_join(
        clustered, staged(buckets.where("n_rows > 0")), "bucket", "node"
    )
    unresolved = unresolved.withColumn("outsider", col("root") != col("largest"))

    def build_assignments(
        is_query: bool, axis_size_column: str, other_axis_size_column: str
    ) -> Column:
        index = pmod(xxhash64("node"), col(axis_size_column))

        def build_assignment(other_index: Column) -> Column:
            tile = xxhash64(
                "bucket", *((index, other_index) if is_query else (other_index, index))
            )
            return struct(tile.alias("tile"), lit(is_query).alias("asking"))

        return transform(
            sequence(lit(0).cast("long"), col(other_axis_size_column) - 1),
            build_assignment,
        )

    query_tiles = when(
        col("outsider"), build_assignments(True, "n_rows", "n_columns")
    ).otherwise(array())
    tiled = unresolved.select(
        "*",
        inline(concat(query_tiles, build_assignments(False, "n_columns", "n_rows"))),
    )
    return tiled.select(*_TileMember._fields[:6])


def _link_in_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between cluster roots. Full text is only joined in for members whose sketch has a likely match."""
    band_rows = similarity.band_rows
    min_estimate = similarity.lowest_estimate
    ratio = similarity.ratio

    def iter_candidate_pairs(
        rows: Iterator[tuple],
    ) -> Iterator[list[tuple[_TileMember, _TileMember]]]:
        for _, tile in groupby(
            map(lambda row: _TileMember(*row), rows), lambda member: member.tile
        ):
            yield _find_candidate_pairs(list(tile), band_rows, min_estimate, ratio)

    def prefilter_members(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pairs in iter_candidate_pairs(rows):
            yield from {member[:6] for pair in pairs for member in pair}

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pairs in iter_candidate_pairs(rows):
            texts = {member.node: member.text for pair in pairs for member in pair}
            shingles = {node: similarity.shingles(text) for node, text in texts.items()}
            parents: dict[int, int] = {}
            for left, right in pairs:
                roots = _find_root(parents, left.root), _find_root(parents, right.root)
                if roots[0] != roots[1] and _meets_jaccard_threshold(
                    shingles[left.node], shingles[right.node], ratio
                ):
                    parents[max(roots)] = min(roots)
            yield from ((root, _find_root(parents, root)) for root in parents)

    def partition_by_tile(assignments: DataFrame, *columns: str) -> DataFrame:
        enriched = assignments.join(candidates, "node").select(*tiles.columns, *columns)
        return enriched.repartition("tile").sortWithinPartitions("tile")

    filtered = map_rows(
        partition_by_tile(tiles, "size", "registers"),
        prefilter_members,
        tiles.schema.toNullable().toDDL(),
    )
    return map_rows(
        partition_by_tile(filtered, "size", "registers", "text"),
        verify_pairs,
        "node long, other long",
    )


def _find_candidate_pairs(
    tile: list[_TileMember], band_rows: int, min_estimate: float, ratio: tuple[int, int]
) -> list[tuple[_TileMember, _TileMember]]:
    """Return the cross-cluster candidate pairs that share no earlier band, highest Jaccard estimate first."""
    _, bands, is_query, is_outsider, nodes, roots, sizes = map(
        np.array, list(zip(*tile))[:7]
    )
    left = np.flatnonzero(is_query)[:, None]
    right = np.flatnonzero(~is_query)
    eligible = (roots[left] != roots[right]) & (
        ~is_outsider[right] | (nodes[left] < nodes[right])
    )
    eligible &= (
        np.minimum(sizes[left], sizes[right])
        >= np.maximum(sizes[left], sizes[right]) * (ratio[0] / ratio[1]) - 1
    )
    if not eligible.any():
        return []
    registers = np.frombuffer(
        b"".join(member.registers for member in tile), np.uint16
    ).reshape(-1, BUCKETS)
    estimates = estimate_jaccard(
        registers[left], sizes[left], registers[right], sizes[right]
    )
    rows, columns = np.nonzero(eligible & (estimates >= min_estimate))
    if not len(rows):
        return []
    order = np.argsort(-estimates[rows, columns])
    queries = left[rows[order], 0]
    targets = right[columns[order]]
    earlier_bands = band_keys(registers, band_rows)[:, : bands[0]]
    is_first_match = ~(earlier_bands[queries] == earlier_bands[targets]).any(axis=1)
    return [
        (tile[i], tile[j])
        for i, j in zip(
            queries[is_first_match].tolist(), targets[is_first_match].tolist()
        )
    ]


def _find_root(parents: dict[int, int], node: int) -> int:
    root = node
    while root in parents:
        root = parents[root]
    if root != node:
        parents[node] = root
    return root
