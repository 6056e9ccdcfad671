"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re

import numpy as np

from plybank.llm import arrays
from plybank.llm.piece_model import SPACE_MARK, USER_DEFINED, PieceModel

_SPACE = ord(" ")

# Maps a source offset to (match length in bytes, replacement).
Rules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie, then null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._offsets = units >> 10 << ((units & 0x200) >> 6)
        self._ends_rule = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def longest_matches(self, source: np.ndarray) -> Rules:
        """Return the length and replacement of the longest rule at each offset with a match."""
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        matches = {}
        while len(starts):
            labels = source[starts + depth]
            nodes = nodes ^ labels
            has_transition = self._labels.take(nodes, mode="clip") == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


class Normaliser:
    """Applies a model's normalisation rules to text before tokenisation."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._space = (SPACE_MARK if model.mark_spaces else " ").encode()
        user_pieces = [
            p.encode()
            for p, kind in zip(model.pieces, model.kinds)
            if kind == USER_DEFINED
        ]
        pattern = b"|".join(map(re.escape, sorted(user_pieces, key=len, reverse=True)))
        self._protected = re.compile(b"(?=(%b))" % pattern) if user_pieces else None

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8; return it with each byte's source offset, plus the end offset.

        All bytes produced by one character or rule map to the start of that character or match.
        """
        rules = self._rules(text)
        data, offsets = _apply_rewrite_rules(text, rules)
        if self._model.squeeze_spaces:
            data, offsets = _remove_extra_spaces(data, offsets)
        if self._model.dummy_prefix and text:
            prefix_offset = (
                _first_non_space(text, rules) if self._model.squeeze_spaces else 0
            )
            data = np.concatenate([[_SPACE], data], dtype=np.uint8, casting="unsafe")
            offsets = np.concatenate([[prefix_offset], offsets], dtype=np.int32)
        normalised = data.tobytes().replace(b" ", self._space)
        offsets = np.repeat(offsets, (data == _SPACE) * (len(self._space) - 1) + 1)
        offsets = np.concatenate([offsets, [len(text)]], dtype=np.int32)

        end = len(normalised)
        while self._model.squeeze_spaces and normalised.endswith(self._space, 0, end):
            end -= len(self._space)
        return normalised[:end], offsets[: end + 1]

    def _rules(self, text: bytes) -> Rules:
        rules = (
            self._map.longest_matches(np.frombuffer(text, np.uint8))
            if self._map
            else {}
        )
        if self._protected:
            rules |= {
                m.start(): (len(m[1]), m[1]) for m in self._protected.finditer(text)
            }
        return rules


def _apply_rewrite_rules(text: bytes, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Apply the rules from left to right, skipping matches that overlap one already applied."""
    source = np.frombuffer(text, np.uint8)
    offsets = np.arange(len(source), dtype=np.int32)
    if not text.isascii():
        offsets = np.maximum.accumulate(offsets * (source & 0xC0 != 0x80))
    if not rules:
        return source, offsets
    parts = []
    repeats = np.ones(len(source), np.int64)
    cursor = 0
    for start, (length, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
            cursor = start + length
            repeats[start:cursor] = 0
            repeats[start] = len(replacement)
    return np.frombuffer(b"".join([*parts, text[cursor:]]), np.uint8), np.repeat(
        offsets, repeats
    )


def _first_non_space(text: bytes, rules: Rules) -> int:
    """Return the offset of the first character or match that is not normalised to one space."""
    offset = 0
    while (rule := rules.get(offset, (1, text[offset : offset + 1])))[1] == b" ":
        offset += rule[0]
    return offset


def _remove_extra_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces; in other runs, keep only spaces from the first character or rule."""
    is_space = data == _SPACE
    run_bounds = arrays.run_bounds(is_space)
    run_start = np.repeat(run_bounds[:-1], np.diff(run_bounds))
    keep_mask = ~is_space | ((run_start > 0) & (offsets == offsets[run_start]))
    return data[keep_mask], offsets[keep_mask]
