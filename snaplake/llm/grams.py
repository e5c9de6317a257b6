"""Word n-gram hashing for use inside executor tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# The odd 64-bit number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(words: Sequence[bytes], n: int) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word n-gram, in order. Requires at least ``n`` words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    window_size = 1
    # Combine the hashes of two adjacent or overlapping windows, doubling the window size until it reaches n.
    while window_size < n:
        step = min(window_size, n - window_size)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[step:]
        window_size += step
    return hashes
