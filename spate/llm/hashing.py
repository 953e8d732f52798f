"""Hash words and word n-grams on the executors."""

import numpy as np
import xxhash

from spate.session import shipped

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@shipped
def word_hashes(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@shipped
def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` word hashes."""
    n_ngrams = max(len(words) - width + 1, 0)
    hashes = words[:n_ngrams]
    for offset in range(1, width):
        hashes = hashes * _MULTIPLIER + words[offset : offset + n_ngrams]
    return hashes
