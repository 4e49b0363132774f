"""A generalised suffix automaton (Blumer et al., 1985) that tracks the earliest document containing each substring."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Stores the transitions, suffix link, longest string length and earliest document id of each state."""

    edges: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    owners: list[int] = field(default_factory=lambda: [0])
    last: int = 0

    def add(self, tokens: Sequence[Hashable], doc_id: int) -> None:
        """Append a token sequence. ``doc_id`` must be non-decreasing across calls, and no token may be None."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        doc_ids = self.owners
        last = self.last
        for token in (*tokens, None):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            doc_ids.append(doc_id)
            while (
                state >= 0 and (target := edges[state].setdefault(token, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            doc_ids.append(doc_ids[target])
            links[target] = links[last] = clone
            while state >= 0 and edges[state][token] == target:
                edges[state][token] = clone
                state = links[state]
        self.last = last

    def matching_statistics(
        self, tokens: Sequence[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the longest match length ending at each token, among documents with ids below ``before_doc_id``."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        doc_ids = self.owners
        match_lengths, state, match_length = [], 0, 0
        for token in tokens:
            while True:
                target = edges[state].get(token)
                if target and doc_ids[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths
