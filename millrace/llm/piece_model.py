"""Read the vocabulary from a SentencePiece model file (a serialised protocol buffer)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceModel:
    """The text, merge score and kind of each token id, plus the special-token and dummy-prefix settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int = 1
    end_id: int = 2
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE model with byte fallback and no text normalisation. Raise `ValueError` for any other model."""
    fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_parse_protobuf_fields(payload))
        for number, payload in fields
        if number == _PIECES
    ]
    trainer, normaliser = (
        dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALISER)
    )
    pieces = tuple(entry[_TEXT].decode() for entry in entries)
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    mergeable = {piece for piece, kind in zip(pieces, kinds) if kind == NORMAL}
    requirements = {
        "be of the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "mark spaces in front of words": not trainer.get(_SPACE_AS_SUFFIX)
        and normaliser.get(_ESCAPE_SPACES, 1),
        "leave texts unnormalised": not normaliser.get(_CHARACTER_MAP)
        and not normaliser.get(_SQUEEZE_SPACES, 1),
        "have no user-defined or unused pieces": set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "have each character of its pieces as a piece": set("".join(mergeable))
        <= mergeable,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model {path} must {' and '.join(unmet)}")
    return PieceModel(
        pieces,
        tuple(entry.get(_SCORE, 0.0) for entry in entries),
        kinds,
        trainer.get(_BEGIN_ID, PieceModel.begin_id),
        trainer.get(_END_ID, PieceModel.end_id),
        bool(normaliser.get(_DUMMY_PREFIX, 1)),
        trainer.get(_UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()).decode(),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("Not a SentencePiece model")
        yield field_number, readers[wire_type]()
