"""Word-level tokenization cache, so that repeated words are encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.words import string_bytes, sum_per_list

# Token ids are serialized as little-endian uint32, matching the training shard format.
TOKEN_ID = np.dtype("<u4")
# Larger slices repeat more words, so a smaller fraction of their words needs a cache lookup.
CACHED_SLICE_BYTES = 4 << 20
CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


class WordCache:
    """Caches the output of `encode_words` for up to `max_words` words."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        max_words: int = CACHED_WORDS,
    ) -> None:
        self._encode_words = encode_words
        self._max_words = max_words
        self._known: dict[str, bytes] = {}

    def encode(
        self, words: pa.Array, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the number of tokens per text.

        `word_counts` is the number of words in each text.
        """
        dict_array = pc.dictionary_encode(words)
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_words = [unique_words[i] for i in miss_indices]
        for i, word, ids in zip(
            miss_indices, uncached_words, self._encode_words(uncached_words)
        ):
            encoded[i] = ids
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        if len(self._known) > self._max_words:
            # Frequent words tend to appear first, so keep the oldest entries and evict the rest.
            self._known = dict(islice(self._known.items(), self._max_words // 2))

        data, byte_lengths = string_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return (
            data.view(TOKEN_ID),
            sum_per_list(byte_lengths, word_counts) // TOKEN_ID.itemsize,
        )
