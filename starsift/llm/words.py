"""Tokenize a partition's texts into arrays of word ids."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that empty texts also count toward the chunk limit.
_ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start positions of all windows of ``window_size`` words that lie within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.lengths() - window_size + 1, 0)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 bytes. ``bytes.split`` and ``bytes.lower`` act only on ASCII whitespace and letters."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64, len(vocabulary)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each chunk with the row that brings it to at least ``target_bytes``."""
    # Python workers are reused across unrelated tasks, so release memory left over from earlier ones.
    pa.default_memory_pool().release_unused()
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        while len(batch):
            n_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            pending.append(batch[:n_rows])
            remaining_bytes -= sizes[:n_rows].sum()
            batch, sizes = batch[n_rows:], sizes[n_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
