"""A compressed full-text index over integer symbols, searched in bulk."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of any symbol before any position, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for level in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bit = ((symbols >> level) & 1).astype(bool)
            space = np.zeros(len(bit) // 64 + 1, np.uint64)
            octets = np.packbits(bit, bitorder="little")
            space.view(np.uint8)[: len(octets)] = octets
            ones = np.bitwise_count(space).astype(np.int64)
            self.levels.append((level, space, np.cumsum(ones) - ones, int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where each position comes to lie on the last level, along its symbol."""
        for level, words, before, zeros in self.levels:
            word = positions >> 6
            below = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            positions = np.where((symbols >> level) & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Finds patterns of up to ``order`` symbols by backward search.

    Suffixes are sorted by their first ``order`` symbols, which is all that
    such patterns need.  ``positions`` holds where the sorted suffixes start.
    """

    def __init__(self, symbols: np.ndarray, order: int):
        alphabet = int(symbols.max()) + 1
        self.positions = _sorted_suffixes(symbols, order)
        self.tree = WaveletMatrix(symbols[self.positions - 1], alphabet)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        every = np.arange(alphabet)
        self.origin = self.tree.places(every, np.zeros(alphabet, np.int64))

    def extend(self, symbols: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with one more symbol in front."""
        base = self.starts[symbols] - self.origin[symbols]
        return base + self.tree.places(symbols, lo), base + self.tree.places(symbols, hi)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of ``patterns``: how many symbols match from its end on,
        and the range of suffixes that start with these."""
        last = patterns[:, -1]
        lo, hi = self.starts[last], self.starts[last + 1]
        matched = (hi > lo).astype(np.int64)
        for column in range(patterns.shape[1] - 2, -1, -1):
            new_lo, new_hi = self.extend(patterns[:, column], lo, hi)
            longer = (new_hi > new_lo) & (matched == patterns.shape[1] - 1 - column)
            lo, hi = np.where(longer, new_lo, lo), np.where(longer, new_hi, hi)
            matched += longer
        return matched, lo, hi


def _sorted_suffixes(symbols: np.ndarray, order: int) -> np.ndarray:
    ranks, width = symbols.astype(np.int64), 1
    while True:
        step = min(width, order - width)
        if step <= 0:
            return np.argsort(ranks, kind="stable")
        pairs = ranks * (int(ranks.max()) + 1) + np.roll(ranks, -step)
        if width + step == order:
            return np.argsort(pairs, kind="stable")
        ranks = np.unique(pairs, return_inverse=True)[1]
        width += step
