"""Tokenization with a `tokenizers` file, for the operators that count or pack tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelrank.functions.arrays import list_offsets
from reelrank.llm.word_cache import (
    CACHED_SLICE_BYTES,
    CACHED_WORDS,
    TOKEN_ID,
    WordCache,
)
from reelrank.llm.words import (
    split_at_word_starts,
    split_words,
    string_bytes,
    sum_per_list,
    to_binary,
)

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PUNCTUATION = '.,;:!?")#$%&*'
_PROBE_TEXT = " It's  a\ttest,\r\n12 \x0bof\x0cspaces .\nAnd" + " And".join(
    _PUNCTUATION
)


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but also split punctuation after letters, for fewer distinct words."""
    words, word_counts = split_words(texts)
    data, lengths = string_bytes(words)
    is_punctuation = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
    is_word_start = is_punctuation[data]
    is_word_start[1:] &= (data[:-1] | 0x20) - ord("a") < 26
    is_word_start[list_offsets(lengths)] = True
    return split_at_word_starts(data, is_word_start, sum_per_list(lengths, word_counts))


class DocumentTokenizer:
    """Encodes texts without special tokens and appends `eos_id` to each.

    The tokenizer file is read on the driver and serialized with the tasks. Each task caches the
    token ids of up to `cached_words` words and encodes texts in proportionally sized slices. A
    smaller cache uses less memory and is slower, but produces the same ids.
    """

    def __init__(
        self, path: str, eos_id: int, cached_words: int = CACHED_WORDS
    ) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = eos_id
        self._cached_words = cached_words
        self.slice_bytes = 1 + CACHED_SLICE_BYTES * cached_words // CACHED_WORDS

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        """Whether the tokenizer drops whitespace and encodes each word independently."""
        words = _split_words_and_punctuation(pa.array([_PROBE_TEXT]))[0].to_pylist()
        text_ids, separator_ids, *word_ids = self._encode_each(
            [_PROBE_TEXT, _SEPARATOR, *words]
        )
        return (
            text_ids == b"".join(word_ids) and len(separator_ids) == TOKEN_ID.itemsize
        )

    @cached_property
    def _cache(self) -> WordCache:
        encode_fn = self._encode_words if self._works_by_word else self._encode_each
        return WordCache(encode_fn, self._cached_words)

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield np.array(encoding.ids, TOKEN_ID).tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Like `_encode_each`, but halve the cost by batching words into one delimited text."""
        itemsize = TOKEN_ID.itemsize
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            [data] = self._encode_each([f" {_SEPARATOR} ".join([*batch, ""])])
            ids = np.frombuffer(data, TOKEN_ID)
            ends = (np.flatnonzero(ids == ids[-1]) * itemsize).tolist()
            if len(ends) == len(batch):
                yield from (
                    data[prev + itemsize : end]
                    for prev, end in pairwise([-itemsize, *ends])
                )
            else:
                # A word contains the separator, so fall back to encoding words individually.
                yield from self._encode_each(batch)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian uint32 bytes."""
        if self._works_by_word:
            ids, token_counts = self._cache.encode(*_split_words_and_punctuation(texts))
        else:
            ids, token_counts = self._cache.encode(texts, np.ones(len(texts), int))
        ids_with_eos = np.insert(ids, np.cumsum(token_counts), self._end_id)
        return to_binary(ids_with_eos, (token_counts + 1) * TOKEN_ID.itemsize)
