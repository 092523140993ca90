"""A generalised suffix automaton over sequences of words (Blumer et al., 1985)."""

import sys
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class WindowAutomaton:
    """Matches word windows (n-grams) from many items against a word stream, in time linear in the stream length.

    An item is a ``(label, words)`` pair. A window is ``size`` consecutive words of an item, or the whole item if shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes]]], size: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Each state matches its own windows plus those inherited through its suffix link.
        by_state = self._locate_windows(items, size)
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._length.__getitem__):
            own_windows = tuple(
                (length, frozenset(labels))
                for length, labels in sorted(by_state.get(state, {}).items())
            )
            self._windows[state] = self._windows[self._link[state]] + own_windows
        self._shortest = [
            windows[0][0] if windows else sys.maxsize for windows in self._windows
        ]

    def occurrences(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield ``(start, end, labels)`` for every occurrence of a window in ``words``."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        min_window_sizes = self._shortest
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
                if match_length >= min_window_sizes[state]:
                    for size, labels in self._windows[state]:
                        if size <= match_length:
                            yield end - size, end, labels

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self._length[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._moves) - 1

    def _locate_windows(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], size: int
    ) -> dict[int, dict]:
        """Map each state that contains windows to their item labels, grouped by window length."""
        by_state = defaultdict(lambda: defaultdict(set))
        for label, words in items:
            state, length = 0, min(size, len(words))
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._length[self._link[state]] >= length:
                    state = self._link[state]
                if end >= length:
                    by_state[state][length].add(label)
        return by_state
