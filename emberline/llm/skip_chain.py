"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

In addition to the chain edges between adjacent tokens, the graph has skip edges between distant mentions of the same
entity. These form a star: one mention is the hub and all others connect to it, so any two are at most two edges apart.

Repeated mentions are not independent evidence, so the hub aggregates their messages by geometric mean. With a product,
enough uninformative mentions would outweigh any contextual cue. For two mentions, this is standard belief propagation.

All edges of a type share one potential table, so message updates are vectorised.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import run_start_mask

# A message has converged when a sweep would change none of its entries by more than this relative tolerance.
_CONVERGENCE_TOLERANCE = 1e-4
# Messages can oscillate around a cycle, so updates are damped by reducing the step size at this interval.
_SWEEPS_PER_STEP_SIZE = 50
_MIN_STEP_SIZE = 0.1
_MAX_SWEEPS = 100_000

_MEMORY = 0.9
# Keeps the product of a token's messages within float32 range.
_MAX_EDGE_WEIGHT = 14


class Graph(NamedTuple):
    """The token graph for a batch of concatenated documents.

    ``features`` has a row per feature template and a column per token. ``follows[i]`` is true if token ``i + 1`` is
    in the same document as token ``i``. ``skips`` holds the hub of each skip edge in its first row and the non-hub
    mentions, each exactly once, in its second.
    """

    features: np.ndarray
    follows: np.ndarray
    skips: np.ndarray


class Weights(NamedTuple):
    """Log potentials, indexed by (label, feature) for ``unary`` and (source label, target label) for each edge type.

    ``skip`` rewards agreement equally for all labels. Otherwise repetition alone would count as evidence for a label.
    """

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class _Messages(NamedTuple):
    """Messages in both directions along chain edges (previous and next token) and skip edges (hub and mention)."""

    from_previous: np.ndarray
    from_next: np.ndarray
    from_hub: np.ndarray
    from_mention: np.ndarray


def recentre_hubs(weights: Weights, graph: Graph) -> Graph:
    """Return the graph with each entity's hub set to the mention whose unary scores most favour a non-zero label."""
    old_hubs = np.unique(graph.skips[0])
    entities, mentions = np.hstack([[old_hubs, old_hubs], graph.skips])
    scores = _unary_scores(weights, graph.features[:, mentions])
    order = np.lexsort((scores[0] - scores[1:].max(axis=0), entities))
    mentions = mentions[order]
    is_hub = run_start_mask(entities[order])
    hubs = mentions[is_hub][np.cumsum(is_hub) - 1]
    return graph._replace(skips=np.array([hubs[~is_hub], mentions[~is_hub]]))


def compute_marginals(weights: Weights, graph: Graph) -> np.ndarray:
    """Return the approximate marginal probability of each label (row) for each token (column) at convergence."""
    return _propagate_beliefs(weights, graph)[0]


def fit(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_labels: int,
    n_features: int,
    *,
    epochs: int = 6,
    learning_rate: float = 0.7,
) -> Weights:
    """Fit maximum-likelihood weights with RMSProp, approximating expectations by loopy belief propagation."""
    shapes = (n_labels, n_features), (n_labels, n_labels), (n_labels, n_labels)
    weights = Weights(*(np.zeros(shape, np.float32) for shape in shapes))
    sq_grads = [np.zeros(shape, np.float32) for shape in shapes]
    for epoch in range(epochs):
        for graph, labels in batches:
            feature_ids, local_ids = np.unique(graph.features, return_inverse=True)
            batch_weights = weights._replace(unary=weights.unary[:, feature_ids])
            grads = compute_gradient(
                batch_weights,
                recentre_hubs(batch_weights, graph._replace(features=local_ids)),
                labels,
            )
            for table, sq_grad, grad, cols in zip(
                weights, sq_grads, grads, (feature_ids, slice(None), slice(None))
            ):
                sq_grad[:, cols] = _MEMORY * sq_grad[:, cols] + grad**2
                table[:, cols] += (
                    learning_rate
                    * (1 - epoch / epochs)
                    * grad
                    / np.sqrt(1 + sq_grad[:, cols])
                )
            for table in (weights.chain, weights.skip):
                table.clip(-_MAX_EDGE_WEIGHT, _MAX_EDGE_WEIGHT, out=table)
    return weights


def compute_gradient(weights: Weights, graph: Graph, labels: np.ndarray) -> Weights:
    """Return observed minus expected feature counts, scaling each mention's context by its evidence weight."""
    n_labels, n_features = weights.unary.shape
    beliefs, messages = _propagate_beliefs(weights, graph)
    one_hot = (np.arange(n_labels)[:, None] == labels).astype(np.float32)
    features = graph.features.ravel()
    token_weights = _evidence_weights(graph)
    errors = (one_hot - beliefs) * token_weights
    unary = np.array(
        [
            np.bincount(features, np.tile(row, len(graph.features)), n_features)
            for row in errors
        ]
    )

    def compute_edge_gradient(
        table: np.ndarray,
        edges: np.ndarray,
        to_src: np.ndarray,
        to_dst: np.ndarray,
        scale: np.ndarray | int = 1,
    ) -> np.ndarray:
        src = beliefs[:, edges[0]] / to_src
        dst = beliefs[:, edges[1]] / to_dst
        potentials = np.exp(table)
        totals = (src * (potentials @ dst)).sum(axis=0)
        return (scale * one_hot[:, edges[0]]) @ one_hot[:, edges[1]].T - potentials * (
            (scale * src / totals) @ dst.T
        )

    chain_src = np.flatnonzero(graph.follows)
    chain_edges = np.array([chain_src, chain_src + 1])
    chain_messages = (
        messages.from_next[:, chain_src],
        messages.from_previous[:, chain_src],
    )
    chain = compute_edge_gradient(
        weights.chain,
        chain_edges,
        *chain_messages,
        token_weights[chain_edges].min(axis=0),
    )
    skip = compute_edge_gradient(
        weights.skip, graph.skips, messages.from_mention, messages.from_hub
    )
    return Weights(unary, chain, np.trace(skip) * np.eye(n_labels))


def _propagate_beliefs(weights: Weights, graph: Graph) -> tuple[np.ndarray, _Messages]:
    """Run synchronous sum-product updates, one column per edge, to convergence; raise if the sweep limit is reached.

    Converged messages are not updated, so a document's beliefs don't depend on how long other documents take.
    """
    scores = _unary_scores(weights, graph.features)
    unary = np.exp(scores - scores.max(axis=0))
    chain = np.exp(weights.chain)
    skip = np.exp(weights.skip)
    hubs, mentions = graph.skips
    distinct_hubs, entities, counts = np.unique(
        hubs, return_inverse=True, return_counts=True
    )
    doc_boundaries = np.flatnonzero(~graph.follows)
    edge_counts = len(graph.follows), len(graph.follows), len(hubs), len(hubs)
    messages = _Messages(
        *(np.ones((len(unary), count), np.float32) for count in edge_counts)
    )
    beliefs = unary
    for sweep in range(_MAX_SWEEPS):
        targets = _Messages(
            _normalise_columns(chain.T @ (beliefs[:, :-1] / messages.from_next)),
            _normalise_columns(chain @ (beliefs[:, 1:] / messages.from_previous)),
            _normalise_columns(
                skip.T @ (beliefs.take(hubs, axis=1) / messages.from_mention)
            ),
            _normalise_columns(
                skip @ (beliefs.take(mentions, axis=1) / messages.from_hub)
            ),
        )
        targets.from_previous[:, doc_boundaries] = targets.from_next[
            :, doc_boundaries
        ] = 1
        step = max(1 / (1 + sweep // _SWEEPS_PER_STEP_SIZE), _MIN_STEP_SIZE)
        if not sum(
            _update_messages(current, target, step)
            for current, target in zip(messages, targets)
        ):
            return _normalise_columns(beliefs), messages
        beliefs = unary.copy()
        beliefs[:, 1:] *= messages.from_previous
        beliefs[:, :-1] *= messages.from_next
        beliefs[:, mentions] *= messages.from_hub
        mean_logs = [
            np.bincount(entities, logs) / counts
            for logs in np.log(messages.from_mention)
        ]
        beliefs[:, distinct_hubs] *= np.exp(mean_logs)
    raise ArithmeticError(f"belief propagation did not settle in {_MAX_SWEEPS} sweeps")


def _update_messages(messages: np.ndarray, targets: np.ndarray, step: float) -> int:
    """Move unconverged messages towards their targets in place, damped by ``step``, and return the number updated."""
    unconverged = (np.abs(targets - messages) > _CONVERGENCE_TOLERANCE * messages).any(
        axis=0
    )
    np.copyto(
        messages,
        targets if step == 1 else messages * (targets / messages) ** step,
        where=unconverged,
    )
    return np.count_nonzero(unconverged)


def _unary_scores(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.array(
        [sum(row.take(template) for template in features) for row in weights.unary]
    )


def _evidence_weights(graph: Graph) -> np.ndarray:
    """Return each token's evidence weight: 1/n for each of the n mentions attached to a hub, and 1 otherwise."""
    hubs, mentions = graph.skips
    token_weights = np.ones(graph.features.shape[1], np.float32)
    token_weights[mentions] = 1 / np.bincount(hubs)[hubs]
    return token_weights


def _normalise_columns(columns: np.ndarray) -> np.ndarray:
    columns /= columns.sum(axis=0)
    return columns
