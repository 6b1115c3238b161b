"""Load the vocabulary of a SentencePiece BPE model from its model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MERGE_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary with the ``ids`` and ``scores`` of normal pieces and each id's decoded text."""

    ids: dict[str, int] = field(hash=False)
    scores: dict[str, float] = field(hash=False)
    byte_ids: tuple[int, ...]
    surfaces: tuple[str, ...]
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalisation, or raise ``ValueError``."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
        if not (
            trainer.get(_MODEL_TYPE) == _MERGE_TYPE
            and trainer.get(_BYTE_FALLBACK)
            and not trainer.get(_SPACE_AS_SUFFIX)
            and not normalizer.get(_CHARACTER_MAP)
            and not normalizer.get(_SQUEEZE_SPACES, True)
            and normalizer.get(_MARK_SPACES, True)
            and set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

        ids = {}
        scores = {}
        byte_ids = [0] * 256
        surfaces = []
        for piece_id, (piece, piece_type) in enumerate(zip(pieces, piece_types)):
            text, surface = piece[_TEXT].decode(), ""
            if piece_type == _NORMAL:
                ids[text], scores[text] = piece_id, *struct.unpack("<f", piece[_SCORE])
                surface = text.replace(SPACE_MARK, " ")
            elif piece_type == _BYTE:
                byte_ids[byte_value := int(text[1:-1], 16)] = piece_id
                surface = bytes([byte_value]).decode(errors="surrogateescape")
            elif piece_type == _UNKNOWN:
                surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
            surfaces.append(surface)
        if not set("".join(ids)) <= ids.keys():
            raise ValueError(
                f"{path} has pieces with characters that are not pieces themselves"
            )
        adds_leading_space = bool(normalizer.get(_DUMMY_PREFIX, True))
        return cls(ids, scores, tuple(byte_ids), tuple(surfaces), adds_leading_space)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
