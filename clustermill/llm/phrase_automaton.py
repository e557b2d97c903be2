"""An Aho-Corasick automaton over all word n-grams of a set of items, using about 22 bytes per word.

N-grams overlap, so their trie has several states per word. States are therefore implicit: each is a
``position`` in the items' words and a ``depth``, identifying the first occurrence of that sequence.
Most transitions just read the next word from there, so only branching edges need a lookup table. A
failure link drops the first word and points to the first occurrence of the remaining suffix.

Scanning is vectorized: the text is split into fixed-size chunks, or *lanes*, that advance together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The ID of any out-of-vocabulary word. Also used as the separator between items and between texts.
UNKNOWN_WORD_ID = 0

_LANE_WORDS = 64


class Matches(NamedTuple):
    """N-gram matches as parallel arrays: last word position, length in words, and state ID."""

    lasts: np.ndarray
    lengths: np.ndarray
    states: np.ndarray


class PhraseAutomaton:
    """Match any ``width`` consecutive words of an item, and any shorter item in full.

    ``word_ids`` holds the items' word IDs, with ``UNKNOWN_WORD_ID`` before, between and after items.
    """

    def __init__(self, word_ids: np.ndarray, width: int):
        self._words = word_ids.astype(np.int32)
        self._width = width
        self._base = int(word_ids.max()) + 1
        # Per position: the length of the longest previously seen prefix, and its first occurrence.
        self._n_repeated = np.zeros(len(word_ids), np.min_scalar_type(width + 1))
        self._earlier = np.zeros(len(word_ids), np.int32)
        # Per position: the length of the shortest item under ``width`` words that ends there.
        self._shortest = np.full_like(self._n_repeated, width + 1)
        separators = np.flatnonzero(word_ids == UNKNOWN_WORD_ID)
        starts = separators[:-1] + 1
        lengths = np.diff(separators) - 1
        is_short = (lengths > 0) & (lengths < width)
        starts = starts[is_short]
        lengths = lengths[is_short]
        self._shortest[starts + lengths - 1] = lengths
        self._grow_trie()

        self._short_items = self._state(self._first_place(starts, lengths), lengths)
        duplicate_positions = np.flatnonzero(self._n_repeated == width)
        states = np.append(
            self._short_items, self._state(self._earlier[duplicate_positions], width)
        )
        order = np.argsort(states)
        self._final_states = states[order]
        self._final_places = np.append(starts, duplicate_positions)[order].astype(
            np.int32
        )
        self._short_items.sort()

    def scan(self, word_ids: np.ndarray) -> Matches:
        """Return all n-gram matches in ``word_ids``, in no particular order."""
        positions, depths = self._states_along(word_ids)
        last_indices = np.flatnonzero(depths == self._width)
        matches = [
            (
                last_indices,
                depths[last_indices],
                self._state(positions[last_indices], self._width),
            )
        ]
        last_indices = np.arange(len(word_ids))
        while (
            candidates := np.flatnonzero(
                self._shortest[positions + depths - 1] <= depths
            )
        ).size:
            last_indices, positions, depths = (
                last_indices[candidates],
                positions[candidates],
                depths[candidates],
            )
            states = self._state(positions, depths)
            closest = self._short_items.take(
                self._short_items.searchsorted(states), mode="clip"
            )
            matches.append(
                tuple(
                    column[closest == states]
                    for column in (last_indices, depths, states)
                )
            )
            positions, depths = self._failure(positions, depths)
        return Matches(*map(np.concatenate, zip(*matches, strict=True)))

    def places_of(self, states: np.ndarray) -> np.ndarray:
        """Return all start positions, in the items' words, of the n-grams for matched ``states``."""
        lows, highs = (
            self._final_states.searchsorted(states, side) for side in ("left", "right")
        )
        depths, first_positions = np.divmod(states, len(self._words))
        stored_positions = (
            self._final_places[low:high] for low, high in zip(lows, highs, strict=True)
        )
        return np.concatenate(
            [first_positions[depths == self._width], *stored_positions]
        )

    def _grow_trie(self) -> None:
        """Build the trie level by level, extending each position until its prefix is unique."""
        positions = np.flatnonzero(self._words).astype(np.int32)
        first_positions = np.zeros_like(positions)
        edges = []
        targets = []
        for depth in range(self._width):
            keys = self._edge(first_positions, depth, self._words[positions + depth])
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            positions = positions[order]
            first_positions = first_positions[order]
            is_first = np.append(keys[:1] >= 0, keys[1:] != keys[:-1])
            is_branch = is_first & (positions != first_positions)
            edges.append(keys[is_branch])
            targets.append(positions[is_branch])
            del keys, order

            group_ids = np.cumsum(is_first, dtype=np.int32) - 1
            first_positions = positions[is_first][group_ids]
            self._n_repeated[positions[~is_first]] = depth + 1
            self._earlier[positions[~is_first]] = first_positions[~is_first]
            can_extend = self._words[positions + depth + 1] != UNKNOWN_WORD_ID
            if depth + 1 < self._width:
                short_item_groups = group_ids[
                    ~can_extend & (self._words[positions - 1] == UNKNOWN_WORD_ID)
                ]
                ends = positions[np.isin(group_ids, short_item_groups)] + depth
                self._shortest[ends] = np.minimum(self._shortest[ends], depth + 1)
            can_extend &= ~(is_first & np.roll(is_first, -1))
            positions = positions[can_extend]
            first_positions = first_positions[can_extend]
        self._from_root = np.zeros(self._base, np.int32)
        self._from_root[edges[0]] = targets[0]
        self._edges = np.concatenate([[-1], *edges[1:]])
        self._targets = np.concatenate([np.zeros(1, np.int32), *targets[1:]])

    def _state(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return np.int64(len(self._words)) * depths + positions

    def _edge(
        self, positions: np.ndarray, depths: np.ndarray | int, word_ids: np.ndarray
    ) -> np.ndarray:
        return self._state(positions, depths) * self._base + word_ids

    def _first_place(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        positions = np.where(depths > 0, positions, 0)
        active_lanes = np.flatnonzero(depths)
        while (
            active_lanes := active_lanes[
                self._n_repeated[positions[active_lanes]] >= depths[active_lanes]
            ]
        ).size:
            positions[active_lanes] = self._earlier[positions[active_lanes]]
        return positions

    def _failure(
        self, positions: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._first_place(positions + 1, depths - 1), depths - 1

    def _step(self, state: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        # Default to the root's transition on this word, for lanes that fall back to the root.
        next_state = np.array(
            [self._from_root[word_ids], word_ids != UNKNOWN_WORD_ID], np.int32
        )
        active_lanes = np.flatnonzero((word_ids != UNKNOWN_WORD_ID) & (state[1] > 0))
        positions, depths = state[:, active_lanes]
        while active_lanes.size:
            edge_keys = self._edge(positions, depths, word_ids[active_lanes])
            edge_indices = self._edges.searchsorted(edge_keys, side="right") - 1
            has_implicit_edge = (
                self._words[positions + depths] == word_ids[active_lanes]
            ) & (depths < self._width)
            has_edge = has_implicit_edge | (self._edges[edge_indices] == edge_keys)
            children = np.where(
                has_implicit_edge, positions, self._targets[edge_indices]
            )
            next_state[:, active_lanes[has_edge]] = (
                children[has_edge],
                depths[has_edge] + 1,
            )
            needs_fallback = ~has_edge & (depths > 1)
            active_lanes = active_lanes[needs_fallback]
            positions, depths = self._failure(
                positions[needs_fallback], depths[needs_fallback]
            )
        return next_state

    def _states_along(self, word_ids: np.ndarray) -> np.ndarray:
        # A state depends only on the last ``width`` words, so lanes need just ``width - 1`` of overlap.
        overlap = self._width - 1
        padded = np.pad(
            word_ids, (overlap, _LANE_WORDS), constant_values=UNKNOWN_WORD_ID
        )
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        states = [np.zeros((2, len(lanes)), np.int32)]
        for column in lanes.T:
            states.append(self._step(states[-1], column))
        return np.stack(states[-_LANE_WORDS:], axis=-1).reshape(2, -1)[
            :, : len(word_ids)
        ]
