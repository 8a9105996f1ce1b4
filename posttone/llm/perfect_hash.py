"""A minimal perfect hash: distinct keys to the slots 0, 1, 2 ... without gaps."""

from __future__ import annotations

import numpy as np

from posttone.llm.words import combine


class PerfectHash:
    """Slots for distinct keys, given as an array of two 64-bit halves a row.

    On each level the keys left are hashed to twice as many cells.  A key alone
    in its cell stays there; the others go to the next level.  A key's slot is
    the number of taken cells before its own, over all levels.  ``keys`` holds
    each slot's key, against which every lookup is checked.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = np.arange(len(keys)), 0
        slots = np.empty(len(keys), np.int64)
        while len(left):
            cells = _cells(keys[left], len(self.levels), 2 * len(left))
            single = np.bincount(cells, minlength=2 * len(left)) == 1
            before = taken + np.cumsum(single) - single
            self.levels.append((single, before))
            alone = single[cells]
            slots[left[alone]] = before[cells[alone]]
            taken += int(alone.sum())
            left = left[~alone]
        self.keys = np.empty_like(keys)
        self.keys[slots] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 for a key that has none."""
        slots = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (single, before) in enumerate(self.levels):
            cells = _cells(keys[left], level, len(single))
            there = single[cells]
            slots[left[there]] = before[cells[there]]
            left = left[~there]
        found = np.flatnonzero(slots >= 0)
        slots[found[(self.keys[slots[found]] != keys[found]).any(axis=1)]] = -1
        return slots


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.full(len(keys), 2 * level + 1, np.uint64)
    return (combine(combine(seed, keys[:, 0]), keys[:, 1]) % np.uint64(size)).astype(np.int64)
