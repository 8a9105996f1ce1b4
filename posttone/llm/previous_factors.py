"""Longest previous factors: how much of the text at each place occurred before."""

from __future__ import annotations

import numpy as np


def previous_factors(data: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """For each place, the length of its longest match with a place before it.

    ``data`` holds bytes, and ``places`` ascending positions in it; each has
    ``order`` bytes (16 at least) or more from there on, and matches count up to
    that length.  The suffixes at these places are sorted.  Of all earlier
    places the longest match is with the nearest one on either side in this
    suffix order: the previous or the next smaller value.
    """
    if not len(places):
        return np.empty(0, np.int64)
    levels, last = _ranks(data, places, order)
    suffixes = np.argsort(last, kind="stable")
    before = _previous_smaller(suffixes)
    after = len(suffixes) - 1 - _previous_smaller(suffixes[::-1])[::-1]
    longest = np.zeros(len(places), np.int64)
    for neighbour, there in ((before, before >= 0), (after, after < len(suffixes))):
        own, other = suffixes[there], suffixes[neighbour[there]]
        same = last[own] == last[other]
        length = np.full(len(own), order)
        length[~same] = _common_length(levels, places[own[~same]], places[other[~same]], order)
        longest[own] = np.maximum(longest[own], length)
    return longest


def _ranks(data: np.ndarray, places: np.ndarray, order: int) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """Ranks of all strings of 8, 16, 32 ... bytes, and of ``order`` bytes at the places."""
    padded = np.concatenate([data, np.zeros(order + 8, np.uint8)])
    eights = np.ndarray(len(padded) - 7, ">u8", padded.data, strides=(1,)).astype(np.uint64)
    levels, width = [(1, eights)], 8
    ranks = np.unique(eights, return_inverse=True)[1]
    levels.append((8, ranks.astype(np.int32)))
    while 2 * width <= order:
        pairs = ranks[:-width] * (int(ranks.max()) + 1) + ranks[width:]
        ranks, width = np.unique(pairs, return_inverse=True)[1], 2 * width
        levels.append((width, ranks.astype(np.int32)))
    # Two overlapping strings make up one of any length in between.
    return levels, ranks[places] * (int(ranks.max()) + 1) + ranks[places + order - width]


def _common_length(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray, order: int) -> np.ndarray:
    length = np.zeros(len(a), np.int64)
    for width, ranks in reversed(levels[1:]):
        length += width * (ranks[a + length] == ranks[b + length])
    _, eights = levels[0]
    differ = eights[a + length] ^ eights[b + length]
    for size in (4, 2, 1):  # leading zero bytes of the difference
        zero = differ >> np.uint64(64 - 8 * size) == 0
        length += size * zero
        differ = np.where(zero, differ << np.uint64(8 * size), differ)
    return np.minimum(length, order)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Where the nearest smaller value before each of several distinct values is, or -1.

    All values between one and its candidate are larger than it.  So a larger
    candidate can hand over its own one, for all values at once.
    """
    found = np.arange(len(values)) - 1
    left = np.flatnonzero(values[found] > values)
    left = left[left > 0]
    while len(left):
        found[left] = found[found[left]]
        left = left[found[left] >= 0]
        left = left[values[found[left]] > values[left]]
    return found
