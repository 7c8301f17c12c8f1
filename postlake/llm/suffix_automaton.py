"""A generalised suffix automaton over the words of benchmark items.

It accepts every contiguous word sequence in any item and has at most two states per word (Blumer
et al., "Complete inverted files for efficient text retrieval and analysis", 1987). Scanning a text
yields the length of the longest match ending at each word, in linear time.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

ROOT_STATE = 0


class _AutomatonBuilder:
    """Incremental builder tracking each state's maximum length, suffix link and transitions."""

    def __init__(self):
        self.lengths = [0]
        self.links = [-1]
        self.moves = [{}]

    def extend(self, last_state: int, word_id: int) -> int:
        """Append a word to the longest string of ``last_state`` and return the resulting state."""
        if word_id in self.moves[last_state]:
            return self._exact_target(last_state, word_id)
        new_state = self._add_state(self.lengths[last_state] + 1, ROOT_STATE, {})
        state = last_state
        while state >= 0 and word_id not in self.moves[state]:
            self.moves[state][word_id] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word_id)
        return new_state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer strings."""
        target = self.moves[state][word_id]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word_id) == target:
            self.moves[state][word_id] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1


class WindowAutomaton:
    """Matcher for item windows: n-grams of ``window_words`` words, or the whole item if shorter."""

    def __init__(
        self, items: Sequence[tuple[frozenset[str], Sequence[str]]], window_words: int
    ):
        """Build the automaton from ``(item_ids, words)`` pairs."""
        self._numbers: dict[str, int] = {}
        builder = _AutomatonBuilder()
        for _, words in items:
            state = ROOT_STATE
            for word in words:
                state = builder.extend(
                    state, self._numbers.setdefault(word, len(self._numbers))
                )

        # Flat arrays take a tenth of the memory of a dictionary per state.
        self._lengths = array("i", builder.lengths)
        self._links = array("i", builder.links)
        self._first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self._labels = array("i", chain.from_iterable(map(sorted, builder.moves)))
        self._targets = array(
            "i",
            (edges[word_id] for edges in builder.moves for word_id in sorted(edges)),
        )

        states_by_length = sorted(
            range(1, len(self._lengths)), key=self._lengths.__getitem__
        )
        self._windows = self._file_windows(items, window_words, states_by_length)
        self._nearest_window = array("i", [ROOT_STATE]) * len(self._lengths)
        for state in states_by_length:
            suffix_window_state = self._nearest_window[self._links[state]]
            self._nearest_window[state] = (
                state if state in self._windows else suffix_window_state
            )

    def longest_matches(self, words: Iterable[str]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        labels = self._labels
        edge_offsets = self._first_move
        state, length = ROOT_STATE, 0
        for word_id in map(self._numbers.get, words):
            if word_id is None:
                state, length = ROOT_STATE, 0
            else:
                while True:
                    end = edge_offsets[state + 1]
                    edge_index = bisect_left(labels, word_id, edge_offsets[state], end)
                    if edge_index < end and labels[edge_index] == word_id:
                        break
                    state = self._links[state]
                    length = self._lengths[state]
                state = self._targets[edge_index]
                length = length + 1
            yield state, length

    def occurrences(
        self, words: Iterable[str]
    ) -> Iterator[tuple[int, int, int, frozenset[str]]]:
        """Yield (start, end, longest match length at end, item ids) for each matching window."""
        for end, (state, length) in enumerate(self.longest_matches(words), 1):
            while (state := self._nearest_window[state]) != ROOT_STATE:
                window_size, item_ids = self._windows[state]
                if length >= window_size:
                    yield end - window_size, end, length, item_ids
                state = self._links[state]

    def _file_windows(
        self, items: Sequence, window_words: int, states_by_length: list[int]
    ) -> dict[int, tuple[int, frozenset[str]]]:
        """Map each state that represents a window to that window's size and item ids."""
        window_states = list(range(len(self._lengths)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window_words:
                window_states[state] = window_states[self._links[state]]
        ids_by_state: dict[int, list[frozenset[str]]] = {}
        for item_ids, words in items:
            for state, length in self.longest_matches(words):
                if length >= min(window_words, len(words)):
                    ids_by_state.setdefault(window_states[state], []).append(item_ids)
        return {
            state: (
                min(self._lengths[state], window_words),
                ids.union(*other_ids) if other_ids else ids,
            )
            for state, (ids, *other_ids) in ids_by_state.items()
        }
