"""Compute 64-bit hashes of words and word n-grams (shingles)."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of `shingle_size` words.

    Shorter input yields one shingle, and empty input yields none. The probability of any hash
    collision between two sets of a million shingles each is 1 in 18 million.
    """
    if not len(hashes):
        return np.empty(0, np.int64)
    shingle_size = min(shingle_size, len(hashes))
    n_shingles = len(hashes) - shingle_size + 1
    shingles = hashes[:n_shingles].copy()
    for offset in range(1, shingle_size):
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> _HALF_WORD_BITS
        shingles += hashes[offset : offset + n_shingles]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[
        np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
    ]
