"""Positional postings and phrase search for a single index segment."""

from collections.abc import Iterator
from typing import Self

import numpy as np

from starsift.llm.words import TokenizedTexts, concat_ranges

# Phrases are searched in batches whose rarest terms have roughly this many postings in total.
_CANDIDATE_BATCH_SIZE = 1 << 19


class Postings:
    """Positional inverted index over the concatenated documents of a segment.

    Each posting is encoded as ``term * length + position``, so one sorted array holds every term's posting list.
    """

    def __init__(self, gaps: np.ndarray, bounds: np.ndarray) -> None:
        self.gaps, self.bounds = gaps, bounds
        self._length = max(int(bounds[-1]), 1)
        # Sentinels at both ends keep predecessor and successor lookups in bounds.
        self._sorted = np.concatenate(([-(1 << 62)], np.cumsum(gaps), [1 << 62]))

    @classmethod
    def of(cls, tokenized: TokenizedTexts) -> Self:
        """Build postings from tokenized texts, using their vocabulary ids as term ids."""
        postings = np.sort(
            tokenized.ids.astype(np.int64) * len(tokenized.ids)
            + np.arange(len(tokenized.ids))
        )
        return cls(np.diff(postings, prepend=0), tokenized.bounds)

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (phrase index, document index, start, end) arrays.

        ``phrases`` is a matrix of term ids with one phrase per row. A match contains the terms in order within a
        single document, with at most ``slop`` intervening words in total.
        """
        term_bases = phrases.astype(np.int64) * self._length
        list_starts = np.searchsorted(self._sorted, term_bases)
        list_sizes = (
            np.searchsorted(self._sorted, term_bases + self._length) - list_starts
        )
        term_order = np.argsort(list_sizes, axis=1)
        rarest = (np.arange(len(phrases)), term_order[:, 0])
        list_starts = list_starts[rarest]
        list_sizes = list_sizes[rarest]
        for batch in np.split(
            rarest[0],
            np.flatnonzero(np.diff(np.cumsum(list_sizes) // _CANDIDATE_BATCH_SIZE)) + 1,
        ):
            phrase_idx = np.repeat(batch, list_sizes[batch])
            position = (
                self._sorted[concat_ranges(list_starts[batch], list_sizes[batch])]
                % self._length
            )
            for offsets in term_order.T[1:]:
                offset = offsets[phrase_idx]
                expected = (
                    term_bases[phrase_idx, offset]
                    + position
                    + offset
                    - term_order[phrase_idx, 0]
                )
                within_slop = (
                    self._sorted[np.searchsorted(self._sorted, expected - slop)]
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                position = position[within_slop]
            start, end = self._tightest(
                term_bases[phrase_idx], term_order[phrase_idx, 0], position
            )
            doc_idx = np.searchsorted(self.bounds, position, side="right") - 1
            is_match = (start >= self.bounds[doc_idx]) & (
                end <= self.bounds[doc_idx + 1]
            )
            is_match &= end - start <= phrases.shape[1] + slop
            yield phrase_idx[is_match], doc_idx[is_match], start[is_match], end[
                is_match
            ]

    def _tightest(
        self, term_bases: np.ndarray, anchor: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span with the terms in order and the term at offset ``anchor`` fixed at ``position``.

        If no such span exists, the returned span extends outside the segment.
        """
        first = last = position
        for offset, base in enumerate(term_bases.T):
            next_position = (
                self._sorted[np.searchsorted(self._sorted, base + last, side="right")]
                - base
            )
            last = np.where(
                offset > anchor, np.minimum(next_position, self._length), last
            )
        for offset, base in reversed(list(enumerate(term_bases.T))):
            prev_position = (
                self._sorted[np.searchsorted(self._sorted, base + first) - 1] - base
            )
            first = np.where(offset < anchor, np.maximum(prev_position, -1), first)
        return first, last + 1
