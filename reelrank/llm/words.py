"""Vectorized word splitting and 64-bit hashing of words and n-grams.

Per-text lists are represented as one flat array of values plus an array of list lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import list_element_indices, list_lengths, list_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sum_per_list(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(values, list_offsets(lengths)[non_empty])
    sums = np.zeros(len(lengths), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def distinct_per_list(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated lists and their new lengths. Sorts `values` in place."""
    for start, stop in pairwise([0, *np.cumsum(lengths).tolist()]):
        values[start:stop].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[list_offsets(lengths)[lengths > 0]] = True
    return values[is_first], sum_per_list(is_first, lengths)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte lengths of `strings`, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and lengths; the inverse of `string_bytes`."""
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def split_at_word_starts(
    data: np.ndarray, is_word_start: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts of `lengths` bytes at each word start; return the words and per-text counts."""
    starts = np.flatnonzero(is_word_start)
    words = to_binary(data, np.diff(starts, append=len(data))).view(pa.string())
    return words, np.diff(starts.searchsorted(np.cumsum(lengths)), prepend=0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace; return the non-empty words and per-text word counts."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = np.asarray(pc.binary_length(words)) > 0
    return words.filter(non_empty), sum_per_list(non_empty, list_lengths(word_lists))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash the full contents of each string, reading it in 8-byte chunks."""
    data, lengths = string_bytes(strings)
    starts = list_offsets(lengths)
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=1
    )

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        salt = (bytes_left + ((seed + 1) << 32)).view(np.uint64) * GOLDEN_GAMMA
        return mix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]) + salt
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_idx] - 1) // 8
    string_idx, chunk_idx = list_element_indices(num_tail_chunks)
    string_idx = long_idx[string_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    tail_hashes = hash_chunks(
        starts[string_idx] + chunk_offsets, lengths[string_idx] - chunk_offsets
    )
    hashes[long_idx] += sum_per_list(tail_hashes, num_tail_chunks)
    return hashes


def ngram_hashes(tokens: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram ending at each position, for n from 1 to `max_order`.

    The first n - 1 positions of a text include tokens of the previous text; callers must skip them.
    """
    hashes = tokens
    yield hashes
    for _ in range(1, max_order):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + tokens)
        yield hashes
