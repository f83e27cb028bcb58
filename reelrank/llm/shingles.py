"""Conversion of texts to sets of hashed word shingles."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelrank.functions.arrays import list_element_indices, to_list_array
from reelrank.llm.batches import map_column, to_struct_array
from reelrank.llm.words import (
    distinct_per_list,
    hash_strings,
    ngram_hashes,
    split_words,
    sum_per_list,
)

_HASH_RANGE_STEPS = 1 << 10


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, and their count.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle of
    all its words, and a text with no words yields none.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    text_indices, positions = list_element_indices(counts)
    widths = np.minimum(counts, width)
    last_indices = np.cumsum(counts) - 1
    full_text_hashes = np.zeros(len(texts), np.uint64)
    for length, hashes in enumerate(ngram_hashes(hash_strings(words), width), 1):
        full_text_hashes[counts == length] = hashes[last_indices[counts == length]]
    is_short = (counts > 0) & (counts < width)
    hashes[last_indices[is_short]] = full_text_hashes[is_short]
    is_complete = positions >= widths[text_indices] - 1
    return distinct_per_list(
        hashes[is_complete].view(np.int64), sum_per_list(is_complete, counts)
    )


def shingle_set(text: Column, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `fingerprint` and `shingles`.

    If `sample_fraction` is below 1, only shingles in that fraction of the hash range are included.
    The range is the same for every text, and size and fingerprint still describe the full set.
    """

    def build_shingle_sets(texts: pa.Array) -> pa.StructArray:
        hashes, sizes = shingle_hashes(texts, width)
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        fingerprints = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        is_sampled = (
            hashes & (_HASH_RANGE_STEPS - 1) < sample_fraction * _HASH_RANGE_STEPS
        )
        shingles = to_list_array(hashes[is_sampled], sum_per_list(is_sampled, sizes))
        return to_struct_array(
            size=sizes, fingerprint=pa.array(fingerprints), shingles=shingles
        )

    return map_column(
        build_shingle_sets,
        text,
        "size bigint, fingerprint binary, shingles array<bigint>",
    )
