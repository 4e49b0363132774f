"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. Each bucket's 16-bit register encodes its minimum hash as the leading-zero
count plus one, followed by the ten bits after the first set bit. An empty bucket's register is 0.
"""

from __future__ import annotations

import numpy as np

from emberline.llm.arrays import mix64, offsets_to_segment_ids

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Small enough for a double to represent the hash exactly.
_HASH_BITS = 52
# For each bucket, the order in which to probe for a donor register when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
)


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set, where set ``i`` is ``hashes[offsets[i] : offsets[i + 1]]``."""
    empty_sentinel = 1 << _HASH_BITS
    minima = np.full((len(offsets) - 1) * BUCKETS, empty_sentinel)
    register_indices = offsets_to_segment_ids(offsets) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    np.minimum.at(
        minima, register_indices, (hashes & (empty_sentinel - 1)).view(np.int64)
    )
    fractions, exponents = np.frexp(np.maximum(minima, 1))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((_HASH_BITS + 1 - exponents) << MANTISSA_BITS | mantissas)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers, for each sketch of a non-empty set.

    Empty buckets are first filled from a donor bucket (Shrivastava's optimal densification, 2017). Otherwise small
    sets would all collide on their empty bands.
    """
    densified = registers.astype(np.uint64)
    sketch_ids, empty_buckets = np.nonzero(registers == 0)
    for donors in _DENSIFICATION_ORDER:
        if not len(sketch_ids):
            break
        donor_registers = registers[sketch_ids, donors[empty_buckets]]
        densified[sketch_ids, empty_buckets] = (
            donors[empty_buckets] << 17 | 1 << 16 | donor_registers
        )
        sketch_ids = sketch_ids[donor_registers == 0]
        empty_buckets = empty_buckets[donor_registers == 0]
    n_bands = BUCKETS // band_size
    keys = np.tile(mix64(np.arange(n_bands) + 1), (len(registers), 1))
    for row in range(band_size):
        keys = mix64(keys ^ densified[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate of at most ``miss_rate`` at ``threshold``, or 1 if none."""
    valid_sizes = (
        size
        for size in range(1, BUCKETS + 1)
        if (1 - threshold**size) ** (BUCKETS // size) <= miss_rate
    )
    return max(valid_sizes, default=1)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    log_survival = np.log1p(-(0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + 33)))

    def leading_zero_pmf(cardinalities: np.ndarray) -> np.ndarray:
        """Return the probabilities that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
        return np.diff(np.exp(cardinalities[..., None] * log_survival))

    return (
        np.einsum("...i,...i", leading_zero_pmf(sizes), leading_zero_pmf(other_sizes))
        * BUCKETS
        / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of occupied buckets that match, corrected for expected collisions.

    Inputs support NumPy broadcasting.
    """
    both_empty = np.einsum(
        "...i,...i",
        registers == 0,
        other_registers == 0,
        dtype=np.uint16,
        casting="unsafe",
    )
    n_matches = (registers == other_registers).sum(
        axis=-1, dtype=np.uint16
    ) - both_empty
    return (n_matches - expected_collisions(sizes, other_sizes)) / np.maximum(
        BUCKETS - both_empty, 1
    )
