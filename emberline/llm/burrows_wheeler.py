"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014). As Egidi and Manzini
showed ("Lightweight BWT and LCP merging via the Gap algorithm", 2017), the same passes also yield the longest common
prefix (LCP) array.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import sizes_to_offsets, run_start_mask

# Symbols are byte values plus one; 0 is the string terminator.
_SYMBOL_BITS = 9


class BurrowsWheelerTransform(NamedTuple):
    """One row per sorted suffix: its preceding symbol and its position in the concatenated, terminated strings."""

    symbols: np.ndarray
    suffixes: np.ndarray


class MergedTransform(NamedTuple):
    """``rows`` indexes into the concatenated transforms. ``common`` is each row's LCP length with the previous row."""

    rows: np.ndarray
    common: np.ndarray


def build_bwt(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Build the BWT of a shard containing at least one string. This is the only place where suffixes are sorted."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[sizes_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = 0
    suffix_array = _sort_suffixes(text)
    return BurrowsWheelerTransform(text[suffix_array - 1], suffix_array)


def merge(
    transforms: Sequence[np.ndarray], depth: int, stride: int = 5
) -> MergedTransform:
    """Merge several BWTs, given as symbol arrays, ordering their rows by the first ``depth`` symbols.

    The initial interleave is the concatenation of the transforms. Each pass stably sorts the current interleave by
    the symbols preceding each row, which extends the sorted prefix by ``stride`` symbols. Adjacent rows still in the
    same block share all symbols compared so far. ``common`` therefore grows by whole passes: it is exact with a stride
    of 1, and reaches ``depth`` if and only if that many symbols are shared. It is only meaningful up to the end of a
    row's string.
    """
    symbols = np.concatenate(transforms).astype(np.int64)
    positions = np.arange(len(symbols))
    index_bits = len(symbols).bit_length()
    # LF mapping: for each row, the row of the same transform whose suffix is one symbol longer.
    lf_mapping = np.empty_like(positions)
    offsets = sizes_to_offsets([len(bwt) for bwt in transforms])
    lf_mapping[
        np.concatenate(
            [
                np.argsort(bwt, kind="stable") + offset
                for bwt, offset in zip(transforms, offsets)
            ]
        )
    ] = positions

    def walk_lf_mapping(steps: int) -> tuple[np.ndarray, np.ndarray]:
        preceding_symbols = symbols << index_bits
        rows = lf_mapping
        for step in range(1, steps):
            preceding_symbols |= symbols.take(rows) << (
                index_bits + step * _SYMBOL_BITS
            )
            rows = lf_mapping.take(rows)
        return preceding_symbols, rows

    stride = min(stride, (63 - index_bits) // _SYMBOL_BITS)
    strides = [
        min(stride, depth - sorted_depth) for sorted_depth in range(0, depth, stride)
    ]
    lookups_by_stride = {steps: walk_lf_mapping(steps) for steps in set(strides)}
    rows, block_ids, lcp = (
        positions,
        np.zeros_like(positions),
        np.zeros(len(positions), np.int32),
    )
    for steps in strides:
        preceding_symbols, extended_rows = lookups_by_stride[steps]
        sort_keys = preceding_symbols.take(rows)
        sort_keys |= positions
        sort_keys.sort()
        source_positions = sort_keys & ((1 << index_bits) - 1)
        rows = extended_rows.take(rows).take(source_positions)
        sort_keys ^= source_positions
        sort_keys |= block_ids.take(source_positions)
        is_block_start = run_start_mask(sort_keys)
        np.add(lcp, steps, out=lcp, where=~is_block_start)
        block_ids = np.cumsum(is_block_start)
    return MergedTransform(rows, lcp)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the suffixes that are still tied in each pass."""
    size = len(text)
    index_bits = len(text).bit_length()
    prefix_len = (63 - index_bits) // _SYMBOL_BITS
    padded = np.append(text, np.zeros(prefix_len, text.dtype)).astype(np.int64)
    keys = np.arange(size)
    for step in range(prefix_len):
        keys |= padded[step : step + size] << (
            index_bits + (prefix_len - 1 - step) * _SYMBOL_BITS
        )
    keys.sort()
    suffix_array = keys & ((1 << index_bits) - 1)
    ranks = np.zeros(size, np.int64)
    tied_rows = np.arange(size)
    tied_suffixes = suffix_array.copy()
    is_group_start = run_start_mask(keys >> index_bits)
    while True:
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_group_start) + 1
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(still_tied):
            return suffix_array
        tied_rows = tied_rows.take(still_tied)
        tied_suffixes = tied_suffixes.take(still_tied)
        # Suffixes with no symbols left to compare sort first, shortest to longest.
        next_ranks = np.where(
            tied_suffixes + prefix_len < size,
            ranks.take(tied_suffixes + prefix_len, mode="clip") + size,
            size - tied_suffixes,
        )
        keys = ranks.take(tied_suffixes) << (index_bits + 1) | next_ranks
        order = np.argsort(keys)
        suffix_array[tied_rows] = tied_suffixes = tied_suffixes.take(order)
        is_group_start = run_start_mask(keys.take(order))
        prefix_len *= 2
