"""Split texts into passages using minimizers (Roberts et al., 2004), so identical windows can be grouped by key.

A window's *anchor* (minimizer) is the minimum hash of its word k-grams, where k is a third of the window size. It
depends only on the window's contents, so identical windows have the same anchor. Adjacent windows usually share an
anchor, and those that do are merged into a *passage*.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm.words import hash_words, split_words, text_chunks

PASSAGE_SCHEMA = (
    "doc_id long, text_key long, anchor long, digest binary, start int, end int"
)

# The odd 64-bit integer nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchored_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``PASSAGE_SCHEMA`` batches of passages that cover every window of the texts exactly once.

    Each passage is shorter than two windows. ``digest`` is a 128-bit hash of the words from ``start`` to ``end``.
    """
    k = max(window // 3, 1)
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        hashes = hash_words(words.vocabulary)[words.ids]
        window_starts = words.window_starts(window)
        anchors = _rolling_reduce(
            _rolling_reduce(hashes, k, _mix_hashes), window - k + 1, np.minimum
        )[window_starts].view(np.int64)
        doc_indices = words.owners()[window_starts]

        is_run_start = np.ones(len(window_starts), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        # Cap the passage length: in repetitive text, a run of windows with the same anchor is unbounded.
        run_offsets = window_starts - np.maximum.accumulate(
            window_starts * is_run_start
        )
        first_windows = np.flatnonzero(run_offsets % (window - k + 1) == 0)
        starts = window_starts[first_windows]
        ends = starts + np.diff(first_windows, append=len(window_starts)) + window - 1

        hash_buffer = hashes.data
        digests = [
            xxhash.xxh3_128_digest(hash_buffer[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        text_starts = words.bounds[doc_indices[first_windows]]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices[first_windows]),
                "text_key": chunk["text_key"].take(doc_indices[first_windows]),
                "anchor": anchors[first_windows],
                "digest": pa.array(digests, pa.binary()),
                "start": (starts - text_starts).astype(np.int32),
                "end": (ends - text_starts).astype(np.int32),
            }
        )


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered width at each step."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER + right
    return mixed ^ mixed >> np.uint64(29)
