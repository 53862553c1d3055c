"""Hashed character n-grams of whole texts, computed with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_STEP, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)

# Characters hashed at once, so that memory does not grow with the length of a text.
BLOCK = 1 << 18


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, each run of other characters a single space."""
    plain = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32)


def has_letter(points: np.ndarray) -> bool:
    return len(points) > 2


def buckets(points: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers below ``2 ** bits`` of every n-gram of the given sizes, block by block."""
    longest = max(sizes)
    for at in range(0, len(points), BLOCK):
        part = points[at:at + BLOCK + longest - 1]
        rolled, found = part, []
        for n in range(2, longest + 1):
            if len(rolled) < 2:
                break
            rolled = rolled[:-1] * _STEP + part[n - 1:]
            if n in sizes:
                found.append(((rolled[:BLOCK] + np.uint32(n)) * _MIX) >> np.uint32(32 - bits))
        if found:
            yield np.concatenate(found)
