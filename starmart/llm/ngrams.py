"""Word and n-gram hashing that is deterministic across processes."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" "
    for byte in (bytes([value]) for value in range(256))
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine token hashes into a 64-bit hash of each n-gram."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes * _ODD_MULTIPLIER + hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes


def distinct_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to ``2 ** bits`` buckets and return the distinct buckets in ascending order."""
    buckets = np.sort((hashes >> np.uint64(64 - bits)).astype(np.int32))
    return np.concatenate([buckets[:1], buckets[1:][buckets[1:] != buckets[:-1]]])
