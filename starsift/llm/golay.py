"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

The 4,096 codewords partition the space of 23-bit vectors: each vector is within Hamming distance 3 of exactly one.
Decoding therefore maps similar vectors to the same 12-bit index, or to that of a neighbouring codeword (Berkovich and
El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

CODE_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = CODE_BITS - INDEX_BITS

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def generate_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _compute_syndromes(vectors: np.ndarray) -> np.ndarray:
    for bit in range(CODE_BITS - 1, _CHECK_BITS - 1, -1):
        vectors = vectors ^ (vectors >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return vectors


# Lookup tables: parity bits by codeword index, and error pattern by syndrome.
_PARITY_TABLE = _compute_syndromes(np.arange(1 << INDEX_BITS) << _CHECK_BITS)
_ERROR_PATTERNS = generate_flip_masks(CODE_BITS, 3)[
    np.argsort(_compute_syndromes(generate_flip_masks(CODE_BITS, 3)))
]


def decode(vectors: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit vector."""
    syndromes = _PARITY_TABLE[vectors >> _CHECK_BITS] ^ vectors & (1 << _CHECK_BITS) - 1
    return (vectors ^ _ERROR_PATTERNS[syndromes]) >> _CHECK_BITS


def home_key(fingerprints: np.ndarray) -> np.ndarray:
    """Decode each fingerprint's three segments (22, 21 and 21 bits) and pack the indices into a 36-bit key."""
    key = np.zeros_like(fingerprints)
    for shift, width in ((42, 22), (21, 21), (0, 21)):
        key = key << INDEX_BITS | decode(fingerprints >> shift & (1 << width) - 1)
    return key


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint-key pairs such that any two fingerprints within Hamming distance ``max_distance`` share a key.

    Two such fingerprints have a common neighbour within ``ceil(max_distance / 2)`` bit flips of each, so the keys
    are the ``home_key`` values of all neighbours within that radius. By the pigeonhole principle, n flips affect at
    most n segments, while the others keep their index. For a distance of 2, that is one segment with at most five
    neighbouring codewords, giving at most 16 keys.
    """
    keys = np.sort(
        home_key(
            fingerprints[:, None] ^ generate_flip_masks(64, (max_distance + 1) // 2)
        ),
        axis=1,
    )
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return (
        np.repeat(fingerprints, is_first_occurrence.sum(axis=1)),
        keys[is_first_occurrence],
    )
