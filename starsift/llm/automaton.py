"""A generalised suffix automaton over the words of test items.

It accepts every contiguous word sequence of any item and has at most two states per word. It is
stored as flat arrays, so it is cheap to broadcast and matching is vectorised across chunks of text.
"""

import math

import numpy as np

from starsift.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)

# Sentinel for an out-of-vocabulary word, and for the boundary between two texts.
SEPARATOR = -1

_ROOT, _NONE = 0, -1
_LANE_WORDS = 128


def to_word_stream(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the word IDs of several texts as one stream, with ``SEPARATOR`` after each text."""
    return np.insert(words, offsets[1:], SEPARATOR)


class ItemAutomaton:
    """Finds windows of the test items in a stream of word IDs.

    An item's windows are its word n-grams, where n is the smaller of ``min_words`` and the
    ``coverage`` fraction of its word count, rounded up.
    """

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, min_words: int, coverage: float
    ):
        self._alphabet = int(words.max(initial=0)) + 1
        self._reach = min_words
        self._build(
            [words[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        )
        widths = [
            min(min_words, math.ceil(round(coverage * n, 9))) for n in np.diff(offsets)
        ]
        self._mark_windows(words, offsets, np.array(widths, np.int64))

    def windows_in(
        self, stream: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and window ID of every window occurrence in the stream."""
        states, lengths = self.longest_matches(stream)
        positions = np.arange(len(stream))
        windows = self._longest_window[states]
        matches = [np.empty((2, 0), np.int64)]
        while len(active := np.flatnonzero(windows != _NONE)):
            positions = positions[active]
            windows = windows[active]
            matches.append(
                np.stack([positions, windows])[
                    :, self._width[windows] <= lengths[positions]
                ]
            )
            windows = self._next_shorter[windows]
        positions, windows = np.concatenate(matches, axis=1)
        return positions + 1 - self._width[windows], positions + 1, windows

    def items_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items that contain the given windows, and the item count per window."""
        starts = self._item_bounds[windows]
        counts = self._item_bounds[windows + 1] - starts
        return self._items[concat_ranges(starts, counts)], counts

    def longest_matches(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word of the stream.

        The stream is split into lanes that advance in lockstep. Each starts ``min_words`` early, so
        lengths are exact up to ``min_words`` and never underestimated enough to miss a window.
        """
        num_lanes = -(-len(stream) // _LANE_WORDS)
        overlap = self._reach
        padded = np.full(overlap + num_lanes * _LANE_WORDS, SEPARATOR, np.int64)
        padded[overlap : overlap + len(stream)] = stream
        current = state, length = np.zeros((2, num_lanes), np.int64)
        history = np.empty((overlap + _LANE_WORDS, 2, num_lanes), np.int32)
        for step in range(len(history)):
            word = padded[step::_LANE_WORDS][:num_lanes]
            current *= word != SEPARATOR
            # The root has a transition for every item word, so following suffix links terminates.
            pending = np.flatnonzero(word != SEPARATOR)
            while len(pending):
                keys = state[pending] * self._alphabet + word[pending]
                indices = np.searchsorted(self._moves, keys)
                has_transition = self._moves[indices] == keys
                matched = pending[has_transition]
                pending = pending[~has_transition]
                state[matched] = self._targets[indices[has_transition]]
                length[matched] += 1
                state[pending] = self._link[state[pending]]
                length[pending] = self._longest[state[pending]]
            history[step] = current
        states, lengths = (
            history[overlap:].transpose(1, 2, 0).reshape(2, -1)[:, : len(stream)]
        )
        return states, lengths

    def _build(self, items: list[list[int]]) -> None:
        """Build the automaton online (Blumer et al., 1985), starting each item at the root."""
        transitions, link, max_length = [{}], [_NONE], [0]

        def add_state(edges: dict, suffix_link: int, length: int) -> int:
            transitions.append(edges)
            link.append(suffix_link)
            max_length.append(length)
            return len(transitions) - 1

        def get_or_clone_target(state: int, word: int) -> int:
            """Return the transition target of length ``max_length[state] + 1``, cloning if needed."""
            target = transitions[state][word]
            if max_length[target] == max_length[state] + 1:
                return target
            link[target] = add_state(
                dict(transitions[target]), link[target], max_length[state] + 1
            )
            while state != _NONE and transitions[state][word] == target:
                transitions[state][word] = link[target]
                state = link[state]
            return link[target]

        for item in items:
            last = _ROOT
            for word in item:
                if word in transitions[last]:
                    last = get_or_clone_target(last, word)
                    continue
                state, last = last, add_state({}, _ROOT, max_length[last] + 1)
                while state != _NONE and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state != _NONE:
                    link[last] = get_or_clone_target(state, word)

        keys = [
            state * self._alphabet + word
            for state, edges in enumerate(transitions)
            for word in edges
        ]
        order = np.argsort(keys)
        # Append a sentinel key so binary search always returns an in-bounds index.
        self._moves = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self._targets = np.array(
            [dst for edges in transitions for dst in edges.values()], np.int32
        )[order]
        self._link, self._longest = np.array([link, max_length], np.int32)

    def _mark_windows(
        self, words: np.ndarray, offsets: np.ndarray, widths: np.ndarray
    ) -> None:
        """Assign IDs to the distinct windows, and link each state to the windows that end there."""
        counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
        item = row_indices(lengths_to_offsets(counts))
        states, _ = self.longest_matches(to_word_stream(words, offsets))
        states = states[concat_ranges(offsets[:-1] + widths - 1, counts) + item].astype(
            np.int64
        )
        while (too_long := self._longest[self._link[states]] >= widths[item]).any():
            states[too_long] = self._link[states[too_long]]

        window_keys, window_ids = np.unique(
            states << 32 | widths[item], return_inverse=True
        )
        window_states, self._width = np.divmod(window_keys, 2**32)
        window_ids, self._items = np.divmod(
            sorted_distinct(window_ids << 32 | item), 2**32
        )
        self._item_bounds = run_offsets(window_ids)

        # Windows are sorted by state and width. A state with none inherits via its suffix link.
        groups = run_offsets(window_states)
        own_window = np.full(len(self._link), _NONE)
        own_window[window_states[groups[:-1]]] = groups[1:] - 1
        source = np.where(
            (own_window == _NONE) & (self._link != _NONE),
            self._link,
            np.arange(len(own_window)),
        )
        while not np.array_equal(next_source := source[source], source):
            source = next_source
        self._longest_window = own_window[source]
        self._next_shorter = np.arange(len(window_states)) - 1
        self._next_shorter[groups[:-1]] = self._longest_window[
            self._link[window_states[groups[:-1]]]
        ]
