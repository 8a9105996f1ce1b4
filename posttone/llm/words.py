"""Words of many texts at once, as numpy arrays of positions and hashes.

A word is a run of characters other than the space and the five control
characters from tab to carriage return.  All of these are single bytes in
UTF-8, so words are found on the bytes of a whole Arrow column, without a
Python object for each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = "[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
# Odd multipliers of a multiply-and-shift hash.
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """``data``: the texts' bytes, end to end; ``starts`` and ``ends``: each
    word's bytes; ``counts``: words of each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def column_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end (null: empty), and the
    offsets of its texts.  ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if len(texts) and offsets[-1] > offsets[0]:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    else:
        data = np.empty(0, np.uint8)
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text of a string column."""
    data, offsets = column_bytes(texts, lower)
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of the ordered pair (a, b) of 64-bit hashes."""
    x = a * _K1 + b
    x ^= x >> np.uint64(32)
    x *= _K2
    x ^= x >> np.uint64(29)
    return x


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(words.data) + 1, "<u8", padded.data, strides=(1,))
    length = words.ends - words.starts
    out = combine(length.astype(np.uint64), np.full(len(length), _K2))
    at = np.arange(len(length))
    done = 0
    while len(at):
        left = np.minimum(length[at] - done, 8)
        out[at] = combine(out[at], eights[words.starts[at] + done] & _MASKS[left])
        done += 8
        at = at[length[at] > done]
    return out


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive items, by its first item.

    The runs cross text boundaries; callers keep those inside a text.  Runs
    of twice the length combine two shorter ones, so this takes about
    2 log2(size) passes.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out, done, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - done)
                out = combine(out[:n], power[done : done + n])
            done += width
        if done == size:
            return out[: len(hashes) - size + 1]
        power = combine(power[:-width], power[width:])
        width *= 2


def sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Smallest or largest value of each run of ``size`` values; ``pick`` is
    ``np.minimum`` or ``np.maximum``."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :])
