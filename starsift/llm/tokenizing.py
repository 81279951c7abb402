"""Encode texts as serialized token ids using the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.stems import (
    PROBE_WORDS,
    StemEncoder,
    is_stem,
    split_trailing_punctuation,
)
from starsift.llm.words import as_bytes, split_words

# An encoder clears its word cache once it reaches this many entries.
WORD_CACHE_SIZE = 250_000

# Each library Encoding takes about a kilobyte even for one word, so limit the number of texts per call.
_TEXT_BATCH_SIZE = 256

# Covers every kind of whitespace next to letters, digits, combining marks and punctuation.
_PROBE_TEXT = " One two's\t3 45.\n\n(Four)  ́é ΟΔΟΣ 's\r\n-\x0b- 語\x0c語 "


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with padding and truncation disabled, regardless of its saved settings."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def id_type(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """Return little-endian uint16 if every token id fits, otherwise little-endian uint32."""
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


def ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether a probe text encodes to the concatenated token ids of its individual words."""
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]


class TextEncoder:
    """Encodes texts without the tokenizer's special tokens and appends an end id to each.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached in ``known``. Plain words use
    the ``stems`` encoder if a probe shows that the tokenizer is compatible. In word-level mode, one text per batch
    is also encoded in full as a consistency check, and a mismatch raises an error.
    """

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, known: dict[bytes, bytes]
    ) -> None:
        self._tokenizer = tokenizer
        self.id_type = id_type(self._tokenizer, end_id)
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = ignores_white_space(self._tokenizer)
        self._stems = self._stem_encoder() if self._by_word else None
        self._known = known

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, serialized as ``id_type``."""
        # Spark already runs one task per core, and each extra thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(as_bytes(texts))
        )
        return [ids + self._end for ids in encoded]

    def _stem_encoder(self) -> StemEncoder | None:
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        encoder = StemEncoder(self._tokenizer, self.id_type)
        words = pa.array(PROBE_WORDS)
        stems, punctuation = map(as_bytes, split_trailing_punctuation(words))
        encoded_by_stem = map(
            add, encoder.encode(stems), self._encode_whole(punctuation)
        )
        return (
            encoder
            if list(encoded_by_stem) == list(self._encode_whole(as_bytes(words)))
            else None
        )

    def _encode_whole(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXT_BATCH_SIZE]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> Sequence[bytes]:
        if len(self._known) >= WORD_CACHE_SIZE:
            self._known.clear()
        words = split_words(texts)
        word_parts = (
            split_trailing_punctuation(words.vocabulary)
            if self._stems
            else [words.vocabulary]
        )
        encoded_words = pc.binary_join_element_wise(
            *map(self._look_up, word_parts), b""
        ).take(words.ids)
        encoded = as_bytes(
            pc.binary_join(pa.ListArray.from_arrays(words.bounds, encoded_words), b"")
        )
        # Skip the check for single-text chunks, since the last text of a chunk can be arbitrarily long.
        if len(texts) > 1 and encoded[0] != next(
            self._encode_whole(as_bytes(texts[:1]))
        ):
            raise ValueError("the tokenizer encodes a text otherwise than its words")
        return encoded

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = as_bytes(dict_encoded.dictionary)
        encodings = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        cache_misses = np.flatnonzero(np.equal(encodings, None))
        self._learn(dict_encoded.dictionary.take(cache_misses))
        encodings[cache_misses] = np.fromiter(
            map(self._known.get, distinct_words[cache_misses]),
            object,
            len(cache_misses),
        )
        return pa.array(encodings, pa.binary()).take(dict_encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        if self._stems:
            stem_mask = is_stem(words)
            stems = as_bytes(words.filter(stem_mask))
            words = words.filter(pc.invert(stem_mask))
            self._known.update(zip(stems, self._stems.encode(stems), strict=True))
        remaining_words = as_bytes(words)
        self._known.update(zip(remaining_words, self._encode_whole(remaining_words)))
