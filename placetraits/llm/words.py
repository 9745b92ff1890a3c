"""Hashes of words, and of what is made of them."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words kept per worker; the frequent ones come early, later ones are hashed each time.
MAX_WORDS = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes by word, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_WORDS and len(word) <= 100:
            self[word] = value
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads unsigned 64-bit numbers over their range, one to one."""
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(29))
