"""The parts of a SentencePiece model file that the library's Python interface does not expose."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from struct import unpack

SPACE_MARK = "▁"

# Field numbers and enum values from the public `sentencepiece_model.proto`.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's vocabulary, indexed by piece id, and its normalisation settings."""

    serialised: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_unigram: bool
    is_bpe: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    mark_spaces: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file. Models that treat whitespace as a suffix are not supported."""
        serialised = Path(path).read_bytes()
        entries = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, value in _fields(serialised):
            if field_number == _PIECES:
                entries.append(dict(_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer_spec = specs[_TRAINER]
        normaliser_spec = specs[_NORMALISER]
        if trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(f"{path} treats white space as a suffix")
        return cls(
            serialised,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            is_unigram=trainer_spec.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM,
            is_bpe=trainer_spec.get(_ALGORITHM) == _BPE,
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            mark_spaces=bool(normaliser_spec.get(_MARK_SPACES, True)),
        )

    def without_normalisation(self) -> bytes:
        """Return the serialised model with normalisation disabled, for pre-normalised text.

        Appending the overrides is enough because protobuf uses the last value of a field.
        """
        flag_fields = (_DUMMY_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES)
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, *(b for f in flag_fields for b in (f << 3, 0))]
        )
        return (
            self.serialised + bytes([_NORMALISER << 3 | 2, len(overrides)]) + overrides
        )


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value
