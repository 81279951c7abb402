"""Fast path for encoding plain words with byte-level tokenizers that lowercase and use an end-of-word suffix.

Normalization and pre-tokenization dominate tokenizer runtime. A *plain* word (Latin letters with optional trailing
punctuation) needs little of either: it splits into its *stem*, the lowercased letters, and the punctuation.
"""

import string
from collections.abc import Sequence
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from starsift.llm.words import as_bytes

# ASCII and Latin-1 letters, none of which are combining characters, and the punctuation that may end a word.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,;:!?)"'

_PLAIN_WORD_PATTERN = rf"\A[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*\z"
_STEM_PATTERN = rf"\A[{_LETTERS.lower()}]+\z"

# Plain words that cover every supported letter and trailing punctuation mark.
PROBE_WORDS = [
    f"{letter}e{letter}{suffix}"
    for letter, suffix in zip(
        _LETTERS, cycle(["", *_TRAILING_PUNCTUATION, _TRAILING_PUNCTUATION])
    )
]

_STEM_BATCH_SIZE = 64


def split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain words into stems and trailing punctuation. Other words are unchanged, with empty punctuation."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    plain_words = pc.if_else(is_plain, words, "")
    return pc.if_else(
        is_plain,
        pc.utf8_lower(pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION)),
        words,
    ), pc.utf8_ltrim(plain_words, _LETTERS)


def is_stem(words: pa.Array) -> pa.Array:
    """Return a boolean mask of the words that consist only of a stem."""
    return pc.match_substring_regex(words, _STEM_PATTERN)


class StemEncoder:
    """Encodes batches of stems directly with a tokenizer's model, then splits the ids at end-of-word tokens."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._id_type = id_type
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, stems: Sequence[bytes]) -> Sequence[bytes]:
        """Return the serialized token ids of each stem."""
        lines = (
            b" ".join(stems[start : start + _STEM_BATCH_SIZE]).decode()
            for start in range(0, len(stems), _STEM_BATCH_SIZE)
        )
        ids_by_line = (
            self._bare.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(ids_by_line), self._id_type)
        byte_offsets = (
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return as_bytes(
            pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
        )
