"""Relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, 2010)."""

from collections.abc import Hashable, Iterator, Sequence


class ReferenceBlock:
    """Reference passages indexed by a suffix automaton whose paths are exactly their word-level substrings."""

    def __init__(self) -> None:
        # Per state: its transitions, the length of its longest substring, and its suffix link.
        self._next: list[dict[Hashable, int]] = [{}]
        self._length = [0]
        self._suffix = [-1]
        self._last = 0

    def factors(self, words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
        """Greedily parse ``words`` into maximal matches against the block, yielding each factor's start and end.

        A standard parse starts each factor where the previous one ends, so it can miss a long match that crosses
        the boundary. Here each factor is also extended as far left as possible, so every matching substring is
        contained in a factor. Words absent from the block belong to no factor.
        """
        transitions = self._next
        lengths = self._length
        suffix_links = self._suffix
        state = start = 0
        for position, word in enumerate(words):
            if word not in transitions[state]:
                if start < position:
                    yield start, position
                while state and word not in transitions[state]:
                    state = suffix_links[state]
                start = position - lengths[state] + (word not in transitions[state])
            state = transitions[state].get(word, 0)
        if start < len(words):
            yield start, len(words)

    def add(self, words: Sequence[Hashable]) -> None:
        """Index a passage in linear time. A separator prevents matches from crossing passage boundaries."""
        transitions = self._next
        lengths = self._length
        suffix_links = self._suffix
        for word in (*words, None):
            state, self._last = self._last, len(lengths)
            transitions.append({})
            lengths.append(lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = self._last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[self._last] = self._state_after(state, word)

    def _state_after(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        transitions = self._next
        lengths = self._length
        suffix_links = self._suffix
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(lengths)
        transitions.append(transitions[target].copy())
        lengths.append(lengths[state] + 1)
        suffix_links.append(suffix_links[target])
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone
