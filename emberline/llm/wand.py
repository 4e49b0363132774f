"""Exact top-k retrieval from one shard of an inverted index, using block-max WAND (Ding and Suel, 2011).

A document is fully scored only if it passes two pruning tests against the threshold, the k-th best score so far. Its
block must be *live*: the summed block maxima of the query's posting lists reach the threshold. It must also be a
*pivot*: the sum still reaches the threshold when restricted to the lists containing the document (the weak AND).

Blocks are document ranges shared by all posting lists, so both tests run as matrix products over a batch of queries
instead of advancing cursors one document at a time. Short lists have few postings, about one per block, so their exact
scores are used in place of block maxima.

Each term's score is rounded up to an integer. This makes sums exact in any order, so a document's score does not
depend on its shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 16

# The pivot test processes this many blocks at a time, only for queries with a live block in that range.
_STRETCH_BLOCKS = 32
# A posting list is long if it contains at least one in this many documents. The cell limits cap the size of the dense
# long-list matrix and of a query batch's score matrix.
_LONG_LIST_SHARE = 64
_LONG_LIST_CELLS = 1 << 23
_BATCH_CELLS = 1 << 20
# Upper bounds are summed in float32; this factor covers the rounding error for any supported number of lists.
_SAFETY_FACTOR = 1.001


class Query(NamedTuple):
    """Distinct terms and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class ShardIndex:
    """Posting lists in the order of ``terms``, each sorted by document, with an impact score per posting."""

    def __init__(
        self,
        terms: np.ndarray,
        list_sizes: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        doc_ids: np.ndarray,
    ):
        self.terms = terms
        self.list_sizes = list_sizes
        self.list_bounds = sizes_to_offsets(list_sizes)
        self.documents = documents
        self.impacts = impacts
        self.doc_ids = doc_ids
        self.n_blocks = len(doc_ids) // BLOCK_SIZE + 1
        self.width = self.n_blocks * BLOCK_SIZE
        self.fully_scored = 0

        long_lists = np.flatnonzero(list_sizes * _LONG_LIST_SHARE >= self.width)
        long_lists = long_lists[np.argsort(-list_sizes[long_lists])][
            : min(_LONG_LIST_CELLS // self.width, 4096)
        ]
        self.long_numbers = np.full(len(terms), -1)
        self.long_numbers[long_lists] = np.arange(len(long_lists))
        # Store long lists densely for constant-time lookup by document.
        self.long_impacts = np.zeros((self.width, len(long_lists)))
        for column, (start, end) in enumerate(
            zip(self.list_bounds[long_lists], self.list_bounds[long_lists + 1])
        ):
            self.long_impacts[documents[start:end], column] = impacts[start:end]
        blocks = self.long_impacts.reshape(self.n_blocks, BLOCK_SIZE, len(long_lists))
        self.block_maxima = (blocks.max(axis=1) * _SAFETY_FACTOR).astype(np.float32)
        self.held_maxima = ((blocks > 0) * self.block_maxima[:, None]).reshape(
            self.width, len(long_lists)
        )

    def top(
        self, queries: Iterable[Query], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` ids and scores among documents matching any term. Smaller ids win ties."""
        for batch in batched(queries, max(_BATCH_CELLS // self.width, 1)):
            yield from self._top_of_batch(batch, k)

    def _top_of_batch(
        self, queries: Sequence[Query], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        weights, short_scores = map(
            np.array, zip(*map(self._read_short_lists, queries))
        )
        short_maxima = reduce(
            np.maximum,
            (short_scores[:, offset::BLOCK_SIZE] for offset in range(BLOCK_SIZE)),
        )
        thresholds = np.array(
            [
                self._first_threshold(*query, k)
                for query in zip(weights, short_scores, short_maxima)
            ]
        )

        weights_f32 = weights.astype(np.float32)
        is_live = (
            weights_f32 @ self.block_maxima.T + short_maxima >= thresholds[:, None]
        )
        upper_bounds = np.zeros(short_scores.shape, np.float32)
        for start_block in range(0, self.n_blocks, _STRETCH_BLOCKS):
            active_queries = np.flatnonzero(
                is_live[:, start_block : start_block + _STRETCH_BLOCKS].any(axis=1)
            )
            doc_range = slice(
                start_block * BLOCK_SIZE, (start_block + _STRETCH_BLOCKS) * BLOCK_SIZE
            )
            upper_bounds[active_queries, doc_range] = (
                weights_f32[active_queries] @ self.held_maxima[doc_range].T
            )
        for query_weights, query_scores, query_bounds, threshold in zip(
            weights, short_scores, upper_bounds, thresholds
        ):
            yield self._score_pivots(
                query_weights, query_scores, query_scores + query_bounds, threshold, k
            )

    def _read_short_lists(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's weight for each long list and each document's partial score from the short lists."""
        list_ids = np.searchsorted(self.terms, query.terms)
        matched = np.flatnonzero(list_ids < len(self.terms))
        matched = matched[self.terms[list_ids[matched]] == query.terms[matched]]
        list_ids = list_ids[matched]
        weights = query.weights[matched]
        long_columns = self.long_numbers[list_ids]
        is_short = long_columns < 0
        long_weights = np.zeros(self.long_impacts.shape[1])
        long_weights[long_columns[~is_short]] = weights[~is_short]
        sizes = self.list_sizes[list_ids[is_short]]
        postings = concat_ranges(self.list_bounds[list_ids[is_short]], sizes)
        posting_scores = np.ceil(
            np.repeat(weights[is_short], sizes) * self.impacts.take(postings)
        )
        return long_weights, np.bincount(
            self.documents.take(postings), posting_scores, self.width
        )

    def _first_threshold(
        self,
        weights: np.ndarray,
        short_scores: np.ndarray,
        short_maxima: np.ndarray,
        k: int,
    ) -> float:
        """Return a lower bound on the k-th best score, falling back to the minimum possible score of a match."""
        if k > self.n_blocks:
            return 1.0
        blocks = np.argsort(short_maxima)[-k:]
        candidates = blocks * BLOCK_SIZE + short_scores.reshape(-1, BLOCK_SIZE)[
            blocks
        ].argmax(axis=1)
        return max(self._score(weights, short_scores, candidates).min(), 1.0)

    def _score_pivots(
        self,
        weights: np.ndarray,
        short_scores: np.ndarray,
        upper_bounds: np.ndarray,
        threshold: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score pivots in batches by descending upper bound, raising the pruning threshold after each batch."""
        pivots = np.flatnonzero(upper_bounds >= threshold)
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        top_docs = pivots[:0]
        scores = upper_bounds[:0]
        batch_size = 3 * k
        while len(pivots):
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            top_docs = np.concatenate([top_docs, batch])
            scores = np.concatenate([scores, self._score(weights, short_scores, batch)])
            top_k = np.lexsort((self.doc_ids[top_docs], -scores))[:k]
            top_docs, scores = top_docs[top_k], scores[top_k]
            pivots = pivots[upper_bounds[pivots] >= scores[-1]]
            batch_size = 4 * batch_size
        return self.doc_ids[top_docs], scores

    def _score(
        self, weights: np.ndarray, short_scores: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        self.fully_scored += len(documents)
        long_columns = np.flatnonzero(weights)
        impacts = self.long_impacts.take(
            documents[:, None] * len(weights) + long_columns
        )
        return short_scores[documents] + np.ceil(impacts * weights[long_columns]).sum(
            axis=1
        )
