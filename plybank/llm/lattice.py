"""Subword segmentation lattice, with the forward-backward algorithm in log space."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from plybank.llm import arrays


class PieceTrie:
    """A byte trie with vectorised matching from many positions. Piece ids follow input order."""

    def __init__(self, pieces: Sequence[bytes]):
        children, terminals = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminals[node] = piece_id
        self._edges = np.fromiter(children, np.int64)
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    @cached_property
    def _edge_index(self) -> pd.Index:
        return pd.Index(self._edges)

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece in `data` that ends by `limits[start]`."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        matches, length = [], 0
        while len(starts):
            nodes = self._edge_index.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.int32),
                    piece_ids[matched],
                )
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A lattice with one state per byte boundary of each word and one arc per piece occurrence.

    If no arc crosses a boundary, every path passes through it, so the word splits into independent
    *parts*. This keeps the recurrence short even for long text without spaces. Arcs are grouped
    into steps by their offset within the part and their length. All arcs in a step belong to
    different parts, so each step runs as a single vectorised operation.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, word_bounds = arrays.from_binary(words)
        byte_to_word = arrays.group_indices(word_bounds)
        starts, lengths, piece_ids = trie.occurrences(
            data, word_bounds[1:][byte_to_word]
        )
        max_ends = np.zeros(len(data) + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, starts + lengths)
        bounds = np.flatnonzero(
            np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        )
        byte_to_part = arrays.group_indices(bounds)
        self._word_of_part = byte_to_word[bounds[:-1]]

        step_keys = (starts - bounds[byte_to_part[starts]]) * int(
            lengths.max()
        ) + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max())), kind="stable"
        )
        starts = starts[order]
        self._step_bounds = arrays.run_bounds(step_keys[order])
        self._pieces = piece_ids[order]
        self._parts = byte_to_part[starts]
        self._sources = starts + self._parts
        self._targets = self._sources + lengths[order]
        state_bounds = bounds + np.arange(len(bounds))
        self._first = state_bounds[:-1]
        self._last = state_bounds[1:] - 1

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total weight over all segmentations."""
        return np.bincount(
            self._word_of_part, self._forward(log_weights[self._pieces])[self._last]
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        arc_weights = log_weights[self._pieces]
        forward = self._forward(arc_weights)
        backward = self._sweep(
            self._last, self._targets, self._sources, arc_weights, direction=-1
        )
        log_joint = forward[self._sources] + arc_weights + backward[self._targets]
        posteriors = np.exp(log_joint - forward[self._last][self._parts])
        arc_counts = posteriors * word_counts[self._word_of_part][self._parts]
        return np.bincount(self._pieces, arc_counts, len(log_weights))

    def _forward(self, arc_weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._first, self._sources, self._targets, arc_weights, direction=1
        )

    def _sweep(
        self, start_states, sources, targets, arc_weights, direction: int
    ) -> np.ndarray:
        log_sums = np.full(self._last[-1] + 1, -np.inf)
        log_sums[start_states] = 0
        starts = self._step_bounds[:-1][::direction]
        ends = self._step_bounds[1:][::direction]
        for step in map(slice, starts, ends):
            states = targets[step]
            log_sums[states] = np.logaddexp(
                log_sums[states], log_sums[sources[step]] + arc_weights[step]
            )
        return log_sums
