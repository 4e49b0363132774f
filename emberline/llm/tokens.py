"""Vectorised tokenisation and hashing of UTF-8 text batches, without allocating a Python object per token."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import sizes_to_offsets, mix64, concat_ranges

# Lookup tables for ``bytes.translate`` that mark which bytes belong to a word.
NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
ALPHANUMERIC = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))

# Texts are processed in chunks so that the working arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 17

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Tokens for a batch of texts. The tokens of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``joined``, where text ``i`` begins at ``origins[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    joined: bytes


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int] = len, limit: int = CHUNK_SIZE
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each chunk as soon as its total size reaches ``limit``."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += max(size_fn(item), 64)
        if total_size >= limit:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk


def split_bytes(texts: Sequence[bytes]) -> Tokens:
    """Tokenise texts into individual bytes."""
    joined = b"".join(texts)
    bounds = sizes_to_offsets(list(map(len, texts)))
    offsets = np.arange(len(joined) + 1)
    return Tokens(
        np.frombuffer(joined, np.uint8).astype(np.uint64),
        offsets[:-1],
        offsets[1:],
        bounds,
        bounds,
        joined,
    )


def split_words(texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE) -> Tokens:
    """Tokenise texts into maximal runs of the bytes marked in ``word_bytes``."""
    padding = b" " * 8
    joined = padding + b" ".join(texts) + padding
    offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + len(padding)
    in_word = np.frombuffer(joined.translate(word_bytes), bool)
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Tokens(
        hash_slices(joined, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, offsets),
        offsets,
        joined,
    )


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice to 64 bits, reading eight bytes at a time. At least eight bytes must follow the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_slices = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_slices] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    slice_ids = np.repeat(long_slices, n_extra_blocks)
    block_hashes = mix64(
        uint64_view[starts[slice_ids] + offsets]
        & _LOW_BYTES[np.minimum(sizes[slice_ids] - offsets, 8)]
    )
    np.add.at(hashes, slice_ids, mix64(block_hashes + offsets.astype(np.uint64)))
    return hashes


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` tokens by repeated doubling. Includes n-grams that cross text boundaries."""
    if len(hashes) < length:
        return hashes[:0]
    ngrams, current_length = hashes, 1
    for bit in f"{length:b}"[1:]:
        ngrams = (
            ngrams[:-current_length] * pow(_HASH_BASE, current_length, 1 << 64)
            + ngrams[current_length:]
        )
        current_length *= 2
        if bit == "1":
            ngrams = ngrams[:-1] * _HASH_BASE + hashes[current_length:]
            current_length += 1
    return mix64(ngrams)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
