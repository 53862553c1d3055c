"""Hashes of runs of words, computed with numpy."""

from __future__ import annotations

import numpy as np
import xxhash


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` words, by its first word's position."""
    if len(words) < k:
        return np.zeros(0, np.int64)
    rolled = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - k + 1 + i]
        rolled ^= rolled >> np.uint64(29)
    return rolled.view(np.int64)


def shingle_set(text: str, k: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``k`` words.

    Words are what lies between ASCII white space, in lower case for A to Z. A text of fewer
    words is one run; a text without words has none.
    """
    words = hash_words(text.encode("utf-8", "surrogatepass").lower().split())
    return np.unique(run_hashes(words, min(k, len(words)))) if len(words) else np.zeros(0, np.int64)
