"""Words as numbers, for comparing sequences of words without moving their text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers that make a sequence's number depend on the order of its words.
MIX = np.uint64(0x9E3779B97F4A7C15)


def split(text: str | None) -> list[bytes]:
    """The words of a text; bytes split at the space and U+0009 to U+000D only."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sequences(numbers: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of so many words, by the words' own numbers."""
    count = max(len(numbers) - length + 1, 0)
    joined = np.zeros(count, np.uint64)
    for i in range(length):
        joined = (joined ^ numbers[i : i + count]) * MIX
        joined ^= joined >> np.uint64(29)
    return joined
