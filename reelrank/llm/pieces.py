"""SentencePiece encoding by dynamic programming over prefixes, and decoding.

BPE encoding is defined by repeatedly merging the highest-scoring adjacent pair. A token sequence is
the result if and only if every adjacent pair is *compatible*: encoding the pair's text on its own
yields the same two tokens. Each prefix of a text therefore has exactly one possible last token: the
piece that ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the pieces that end at each position, a table records the compatible one, and the
ids are recovered by backtracking through the table from the end of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, cached_property, lru_cache, partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from reelrank.functions.arrays import list_lengths, list_offsets, to_list_array
from reelrank.llm.batches import map_column, sanitize_text_column, with_struct_fields
from reelrank.llm.piece_model import SPACE_SYMBOL, PieceModel
from reelrank.llm.word_cache import CACHED_SLICE_BYTES, TOKEN_ID, WordCache
from reelrank.llm.words import (
    split_at_word_starts,
    string_bytes,
    sum_per_list,
    to_binary,
)
from reelrank.validation import require_columns


def merge_history(scores: dict[str, float], token: str) -> list[tuple[float, str, str]]:
    """Return the merge steps that build a token from its characters, or [] if it is unreachable.

    Each step holds the score of the next merge and the first and last symbol before that merge.
    """
    symbols, steps = list(token), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        if (best_score := max(merge_scores)) == -inf:
            return []
        steps.append((best_score, symbols[0], symbols[-1]))
        idx = merge_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return [*steps, (-inf, token, token)]


def make_compatibility_check(scores: dict[str, float]) -> Callable[[str, str], bool]:
    """Return a predicate that checks whether two adjacent tokens are compatible.

    An empty left token represents the start of the text. The predicate replays both merge histories
    in score order, and rejects the pair if the two symbols at the boundary would merge first. Ties
    go to the leftmost merge.
    """
    get_history = cache(partial(merge_history, scores))

    @lru_cache(maxsize=1 << 18)
    def is_compatible(left: str, right: str) -> bool:
        left_history = get_history(left)
        right_history = get_history(right)
        if not left or not right_history:
            return bool(right_history)
        left_step = right_step = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_step += 1
            elif left_score > -inf:
                left_step += 1
            else:
                return True

    return is_compatible


class PieceEncoder:
    """Encodes arrays of texts. Lookup tables are built lazily on the executor."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._model.ids:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Lookup table of the byte pairs that can occur within one piece or UTF-8 character."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        data = np.frombuffer(b"\xff".join(map(str.encode, self._model.ids)), np.uint8)
        joinable[data[:-1], data[1:]] = True
        return joinable.ravel()

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            partial(
                self._encode_words, make_compatibility_check(self._model.scores), {}
            )
        )

    def _encode_words(
        self,
        is_compatible: Callable[[str, str], bool],
        token_ids: dict[str, bytes],
        words: list[str],
    ) -> Iterator[bytes]:
        find_matches = self._automaton.iter
        for word in words:
            # The last token defaults to the character itself if no longer piece is compatible. The
            # extra entry is a sentinel at index -1 that represents the empty prefix.
            last_token, resolved_end = [*word, ""], -1
            for end, piece in find_matches(word):
                if end > resolved_end and is_compatible(
                    last_token[end - len(piece)], piece
                ):
                    last_token[end], resolved_end = piece, end
            reversed_ids, end = [], len(word) - 1
            while token := last_token[end]:
                if token not in token_ids:
                    token_ids[token] = self._ids_of(token)
                reversed_ids.append(token_ids[token])
                end -= len(token)
            yield b"".join(reversed_ids[::-1])

    def _ids_of(self, token: str) -> bytes:
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        token_ids = (
            [ids[token]]
            if token in ids
            else [byte_ids[byte] for byte in token.encode()]
        )
        return np.array(token_ids, TOKEN_ID).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, first splitting it into words where no piece can span."""
        data, lengths = string_bytes(pc.replace_substring(texts, SPACE_SYMBOL, " "))
        non_empty = lengths > 0
        if self._model.adds_leading_space:
            data = np.insert(data, list_offsets(lengths)[non_empty], 32)
            lengths = lengths + non_empty
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_word_start[list_offsets(lengths)[non_empty]] = True
        ids, counts = self._cache.encode(
            *split_at_word_starts(data, is_word_start, lengths)
        )
        return to_list_array(ids.astype(np.int32), counts)


class PieceDecoder:
    """Decodes arrays of token id lists."""

    def __init__(self, model: PieceModel) -> None:
        initial_surfaces = list(model.surfaces)
        if model.adds_leading_space:
            for id_ in model.ids.values():
                initial_surfaces[id_] = initial_surfaces[id_].removeprefix(b" ")
        self._surfaces = pa.array(
            [*model.surfaces, *initial_surfaces], pa.large_binary()
        )
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        self._unknown_id = model.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._is_visible)
        counts = list_lengths(id_lists)
        ids = np.asarray(id_lists.flatten().fill_null(self._unknown_id))
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        is_visible = self._is_visible[ids]
        visible_counts = sum_per_list(is_visible, counts)
        ids[
            np.flatnonzero(is_visible)[list_offsets(visible_counts)[visible_counts > 0]]
        ] += vocab_size
        surfaces = self._surfaces.take(ids)
        data, sizes = string_bytes(surfaces)
        if is_visible.all():
            try:
                return to_binary(data, sum_per_list(sizes, counts)).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            map(_join_surfaces, to_list_array(surfaces, counts).to_pylist()),
            pa.string(),
        )


def _join_surfaces(surfaces: list[bytes]) -> str:
    """Join surfaces, replacing each invalid UTF-8 byte with U+FFFD.

    A control id in the middle of a multi-byte sequence makes that sequence invalid.
    """
    bounds = [
        0,
        *(idx for idx, surface in enumerate(surfaces) if not surface),
        len(surfaces),
    ]
    runs = (b"".join(surfaces[start:stop]) for start, stop in pairwise(bounds))
    text = "".join(run.decode(errors="surrogateescape") for run in runs)
    return text.translate(dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd"))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column that matches sentencepiece's encoding of `text`, without BOS or EOS ids.

    A null or empty text produces no ids. Rows are encoded independently and in full, so duplicates
    are preserved, and time and memory are linear in the text length. An existing `ids` column is
    overwritten, and empty input produces empty output.
    """
    ids = map_column(
        PieceEncoder(model).encode,
        sanitize_text_column(docs),
        "array<int>",
        CACHED_SLICE_BYTES,
    )
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `decoded` column that matches sentencepiece's decoding of `ids`.

    A null list is treated as empty, and a null or out-of-range id as the unknown piece. Lists are
    never truncated and duplicate rows are preserved. An existing `decoded` column is overwritten,
    and empty input produces empty output.
    """
    require_columns(encoded, ["ids"], "encoded")
    decoded = map_column(PieceDecoder(model).decode, col("ids"), "string")
    return with_struct_fields(encoded, struct(decoded.alias("decoded")))
