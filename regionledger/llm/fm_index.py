"""A compressed full-text index over sequences of word numbers, searched backwards for many places at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Symbols by position, one bit per level, with counts of the ones before every 64th."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in range(max(int(alphabet - 1).bit_length(), 1) - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, bool)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((shift, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions lie among the symbols once the levels have sorted them."""
        for shift, words, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at


class Index:
    """FM-index of a text whose suffixes are told apart by their first ``depth`` symbols or more.

    Symbol 0 separates sequences and takes part in no match.
    """

    def __init__(self, text: np.ndarray, alphabet: int, depth: int):
        rank, length = text.astype(np.int64), 1
        while length < depth + 1:
            ahead = np.zeros(len(rank), np.int64)
            ahead[:-length] = rank[length:] + 1
            _, rank = np.unique(rank * (int(rank.max()) + 2) + ahead, return_inverse=True)
            length *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.starts = np.searchsorted(text[self.suffixes], np.arange(alphabet + 1))
        self.tree = WaveletTree(text[self.suffixes - 1], alphabet)
        symbols = np.arange(alphabet)
        self.first = self.starts[:-1] - self.tree.place(symbols, np.zeros(alphabet, np.int64))

    def repeats(self, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, low, high) for every run of ``length`` symbols of ``text`` that the index holds more than once.

        The interval from low to high in ``suffixes`` has all its places. Searches go on backwards, one symbol a step,
        while what they have matched still has several places.
        """
        end = np.arange(length - 1, len(text))
        symbol = text[end]
        low, high = self.starts[symbol], self.starts[symbol + 1]
        for step in range(1, length):
            going_on = (high - low > 1) & (symbol > 0)
            end, low, high = end[going_on], low[going_on], high[going_on]
            symbol = text[end - step]
            low = self.first[symbol] + self.tree.place(symbol, low)
            high = self.first[symbol] + self.tree.place(symbol, high)
        found = (high - low > 1) & (symbol > 0)
        return end[found] - length + 1, low[found], high[found]
