"""Multi-pattern glob matching with a bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992)."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

# Maximum number of 64-bit state words held in memory per batch of strings.
_STATE_WORDS = 1 << 18

_BYTES = np.arange(256)
_ANY = np.ones(256, bool)
_NO_SLASH = _BYTES != ord("/")
_CONTINUATION = _BYTES >> 6 == 0b10

_TOKEN = re.compile(rb"\\.|\*\*|.", re.DOTALL)


class WildcardAutomaton:
    """Matches entire strings against all glob patterns in a single pass per string.

    ``**`` matches any sequence, ``*`` any sequence without a slash, and ``?`` one character other than a slash.
    A backslash escapes the next character.

    Each pattern has one bit for its start state and one for each byte or ``?`` it consumes, all packed into an
    array of 64-bit words. Each input byte shifts active bits to the next state under the ``advance`` mask and keeps
    them active under the ``stay`` mask, which implements the self-loops for stars. Start states cannot be entered
    from the preceding bit, so matches never cross pattern boundaries.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        compiled_patterns = [list(_compile_states(pattern)) for pattern in patterns]
        ends = np.cumsum([len(states) for states in compiled_patterns], dtype=np.int64)
        n_words = (int(ends[-1]) if patterns else 0) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._start, self._final = np.zeros((2, n_words), np.uint64)
        self._ends = ends
        for states, end in zip(compiled_patterns, ends.tolist()):
            for state, (entry_mask, loop_mask) in enumerate(states, end - len(states)):
                word = state // 64
                bit = np.uint64(1 << state % 64)
                self._advance[entry_mask, word] |= bit
                self._stay[loop_mask, word] |= bit
                self._start[word] |= bit * (state == end - len(states))
                self._final[word] |= bit * (state == end - 1)

    def first_match(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each UTF-8 string, or -1 if none matches."""
        batch_size = max(_STATE_WORDS // len(self._start), 1)
        matches = np.full(len(strings), -1)
        for start in range(0, len(strings), batch_size):
            accepted = self._run(strings[start : start + batch_size]) & self._final
            rows = np.flatnonzero(accepted.any(axis=1))
            word = np.argmax(accepted[rows] != 0, axis=1)
            bits = accepted[rows, word]
            state = 64 * word + np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[start + rows] = np.searchsorted(self._ends, state, side="right")
        return matches

    def _run(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's final state. Sorting longest first keeps unfinished strings in a leading slice."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(-lengths)
        starts = (np.cumsum(lengths) - lengths)[order]
        data = np.frombuffer(b"".join(strings), np.uint8)
        states = np.tile(self._start, (len(strings), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            byte = data[starts[:n_active] + position]
            active = states[:n_active]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active &= self._stay[byte]
            active |= shifted & self._advance[byte]
        return states[np.argsort(order)]


def _compile_states(pattern: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for the incoming transition and self-loop of each state in a pattern."""
    entry_mask = loop_mask = ~_ANY
    for token in _TOKEN.findall(pattern.encode()):
        if token in (b"*", b"**"):
            loop_mask = loop_mask | (_NO_SLASH if token == b"*" else _ANY)
            continue
        yield entry_mask, loop_mask
        if token == b"?":
            entry_mask = _NO_SLASH & ~_CONTINUATION
            loop_mask = _CONTINUATION
        else:
            entry_mask, loop_mask = _BYTES == token[-1], ~_ANY
    yield entry_mask, loop_mask
