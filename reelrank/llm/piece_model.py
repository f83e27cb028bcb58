"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

SPACE_SYMBOL = "▁"


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := ord(stream.read(1))) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. `SPACE_SYMBOL` is stored as a plain space."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a `.model` file on the driver; tasks receive the parsed vocabulary.

        Raises ValueError for models that need a different algorithm: unigram models, models that
        normalise text, and models with user-defined pieces or without byte fallback.
        """
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback")
        if (
            normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or not normalizer.get(_ESCAPE_SPACES, True)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(f"{path} normalises text, which is not supported")

        ids = {}
        scores = {}
        byte_ids = {}
        surfaces = []
        unknown_id = 0
        pieces = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        for id_, piece in enumerate(pieces):
            text = piece[_TEXT].decode().replace(SPACE_SYMBOL, " ")
            kind = piece.get(_KIND, _NORMAL)
            if kind == _NORMAL:
                ids[text], (scores[text],) = id_, struct.unpack(
                    "<f", piece.get(_SCORE, bytes(4))
                )
                surfaces.append(text.encode())
            elif kind == _BYTE:
                byte_ids[int(text[1:-1], 16)] = id_
                surfaces.append(bytes.fromhex(text[3:-1]))
            elif kind == _UNKNOWN:
                unknown_id = id_
                surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
            elif kind == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(f"{path} has a user-defined or unused piece: {text!r}")
        adds_leading_space = bool(normalizer.get(_DUMMY_PREFIX, True))
        return cls(ids, scores, byte_ids, unknown_id, surfaces, adds_leading_space)
