"""Removal of byte strings that occur earlier in the corpus.

A string of 100 bytes goes if the same bytes also start at an earlier place: in a
document with a smaller id, or further ahead in the same one.  The first
copy stays.

1. Each string has a key, the smallest hash of the 32-byte pieces in it.  Equal
   strings have equal keys, and neighbouring ones mostly share one.  Keys are
   counted over all documents.
2. Runs of strings under a key that occurs again become regions and go to
   shards by key.  Of equal regions that a task meets, only the first one goes
   there; the others are copies already.  Strings under a very common key are
   keyed by all their bytes instead, so no shard grows with one key; those
   known to be copies are joined to ranges.
3. Each shard lays its distinct regions end to end in order of their places, sorts
   their suffixes, and computes longest previous factors.  A factor of 100 bytes
   or more is a copy.
4. Covered bytes are taken out of the texts.

Regions are compared by 64-bit hashes, strings in a shard by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.previous_factors import previous_factors
from posttone.llm.shared_keys import COUNTS, SharedKeys, key_counts, shared_keys
from posttone.llm.tables import (
    firsts,
    left_join_few,
    packed,
    pieces,
    run_positions,
    run_sums,
    text_bytes,
    unpacked,
)
from posttone.llm.words import column_bytes, combine, sliding

GRAM = 32
# Keys that one counting task is sized for, bytes of one shard, and spans of one
# merging task.
TASK_KEYS = 1_500_000
SHARD_BYTES = 1_000_000
TASK_SPANS = 1_000_000
# Uses from which a key counts as very common.
COMMON = 20_000
# Each byte has a dozen numbers of eight bytes while its strings get their keys,
# so texts are worked on in smaller pieces than elsewhere.
PIECE_BYTES = 1 << 18

PLACE = ("doc_id", "text_key", "start")
REGIONS = "shard int, region long, doc_id long, text_key long, start long, length long, bytes binary"


def repeated_ranges(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 100, common: int = COMMON
) -> DataFrame:
    """``doc_id, ranges``: for documents with repeated strings, their bytes.

    ``window`` (64 at least) is the length of the strings.  ``ranges`` packs three
    64-bit numbers for each maximal range: a key of the document's text, start
    and end.  Places are ordered by id, text key and start: rows with
    the same id and text count as one document, other texts under that id as
    further ones.  Rows with a null id or text take no part.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be {2 * GRAM} at least")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).dropna()
    size = text_bytes(texts)
    tasks = 2 * size // (window - GRAM) // TASK_KEYS + 1
    counts = texts.select("text").mapInArrow(lambda b: _string_keys(b, window, tasks), COUNTS)
    found = shared_keys(counts, tasks, max(common, size // 10_000_000))  # at most some thousand are very common
    shards = found.uses * (window + (window - GRAM) // 2) // SHARD_BYTES + 1
    keys = docs.sparkSession.sparkContext.broadcast(found)
    return (
        texts.mapInArrow(lambda b: _regions(b, window, shards, keys.value), REGIONS)
        .groupBy("shard")
        .applyInArrow(lambda t: _shard_copies(t, window), "doc_id long, text_key long, start long, end long")
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(found.uses // TASK_SPANS + 1)).alias("part"))
        .applyInArrow(_merged, "doc_id long, ranges binary")
    )


def without_earlier_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 100, common: int = COMMON
) -> DataFrame:
    """``docs`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    ``kept_bytes`` are the bytes left of the text in UTF-8, end to end (null: none),
    and ``n_spans`` counts the maximal ranges removed.  Every row stays.  An
    input column of one of the new names is replaced.
    """
    ranges = repeated_ranges(docs, id_column, text_column, window, common)
    docs = docs.drop("kept_bytes", "n_bytes", "n_removed", "n_spans", "_ranges")
    joined = left_join_few(docs, ranges.select(F.col("doc_id").alias("_id"), F.col("ranges").alias("_ranges")), id_column, "_id")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    schema += ["kept_bytes binary", "n_bytes long", "n_removed long", "n_spans long"]
    return joined.mapInArrow(lambda b: _cut(b, text_column), ", ".join(schema))


def _slices(texts: pa.Array, window: int):
    """All strings of ``window`` bytes with their keys, from stretches of bounded size.

    Yields the stretch's first byte, its bytes, hashes of its pieces and of its
    strings' keys, and for each text in it the first string and their number.
    """
    data, offsets = column_bytes(texts)
    for lo in range(0, len(data) - window + 1, PIECE_BYTES):
        part = np.ascontiguousarray(data[lo : lo + PIECE_BYTES + window - 1])
        grams = _gram_hashes(part)
        keys = sliding(grams, window - GRAM + 1, np.minimum)
        own = np.arange(np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, lo + len(keys)))
        start = np.maximum(offsets[own], lo)
        count = np.maximum(np.minimum(offsets[own + 1] - window + 1, lo + len(keys)) - start, 0)
        own, start, count = own[count > 0], start[count > 0], count[count > 0]
        yield lo, part, grams, keys, own, start - lo, count


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    eights = np.ndarray(len(data) - 7, "<u8", data.data, strides=(1,))
    sixteens = combine(eights[:-8], eights[8:])
    return combine(sixteens[:-16], sixteens[16:])


def _string_keys(batches: Iterator[pa.RecordBatch], window: int, tasks: int) -> Iterator[pa.RecordBatch]:
    """The pieces that are a key of some string around them, and how often they occur."""
    width = window - GRAM + 1
    for batch in pieces(batches, "text", PIECE_BYTES):
        for _, _, grams, keys, _, start, count in _slices(batch.column("text"), window):
            at = run_positions(start, count)
            chosen = np.zeros(len(grams) + width - 1, np.uint64)
            chosen[at + width - 1] = keys[at]
            # A key is at most each piece around it, so the largest decides.
            is_key = sliding(chosen, width, np.maximum) == grams
            yield key_counts(*np.unique(_spread(grams[is_key]), return_counts=True), tasks)


def _spread(keys: np.ndarray) -> np.ndarray:
    """Smallest hashes are small numbers; hashed again, keys spread evenly over tasks."""
    return combine(keys, np.uint64(0))


def _text_key(data: np.ndarray) -> int:
    digest = hashlib.blake2b(np.ascontiguousarray(data), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    return tuple(
        np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
        for b in (base, pow(base, -1, 1 << 64))
    )


def _runs(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]))
    return new, np.diff(np.append(new, len(keys)))


def _regions(
    batches: Iterator[pa.RecordBatch], window: int, shards: int, shared: SharedKeys
) -> Iterator[pa.RecordBatch]:
    """Regions with their bytes; those known to be copies come without bytes."""
    power, inverse = _powers(PIECE_BYTES + window)
    earliest: dict[int, tuple] = {}  # of regions under very common keys
    for batch in pieces(batches, "text", PIECE_BYTES):
        data, offsets = column_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        text_keys: dict[int, int] = {}
        for lo, part, grams, keys, own, start, count in _slices(batch.column("text"), window):
            if not len(own):
                continue
            at, text = run_positions(start, count), np.repeat(own, count)
            keys = _spread(keys[at])
            new, strings = _runs(keys, text)
            often = np.isin(keys[new], shared.common)
            if often.any():
                single = np.repeat(often, strings)
                keys[single] = _string_hashes(grams, at[single], window)
                new, strings = _runs(keys, text)
                often = single[new]
            use = np.flatnonzero(often | shared.may_hold(keys[new]))
            if not len(use):
                continue
            first, strings, keys, text = at[new[use]], strings[use], keys[new[use]], text[new[use]]
            length = strings + window - 1
            sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * power[: len(grams)], dtype=np.uint64)])
            content = (sums[first + length - GRAM + 1] - sums[first]) * inverse[first]
            region = combine(combine(content, length.astype(np.uint64)), keys)
            for t in np.unique(text).tolist():
                if t not in text_keys:
                    text_keys[t] = _text_key(data[offsets[t] : offsets[t + 1]])
            doc, text_key = ids[text], np.array([text_keys[t] for t in text.tolist()])
            begin = first + lo - offsets[text]
            order = np.lexsort([begin, text_key, doc, region])
            new_place = np.concatenate([[True], np.diff(np.column_stack([doc, text_key, begin])[order], axis=0).any(axis=1)])
            new_region = np.concatenate([[True], region[order][1:] != region[order][:-1]])
            # Rows written twice have equal places; none of them is a copy.
            leader = np.maximum.accumulate(np.where(new_region, np.arange(len(order)), 0))
            group = np.cumsum(new_place | new_region)
            is_first = np.empty(len(order), bool)
            is_first[order] = group == group[leader]
            for r in np.flatnonzero(often[use] & is_first).tolist():
                place = (int(doc[r]), int(text_key[r]), int(begin[r]))
                known = earliest.setdefault(int(region[r]), place)
                is_first[r] = place <= known
                earliest[int(region[r])] = min(place, known)
            joined, sizes = _joined(np.flatnonzero(often[use] & ~is_first), text, begin, length)
            single = np.flatnonzero(is_first | ~often[use])
            rows, sizes = np.concatenate([single, joined]), np.concatenate([length[single], sizes])
            # A range has many keys, so it goes to any shard, by its document.
            anywhere = combine(doc[joined].astype(np.uint64), begin[joined].astype(np.uint64))
            to = np.concatenate([keys[single], anywhere]) % np.uint64(shards)
            whole = is_first[rows]
            filled = packed(part[run_positions(first[rows[whole]], sizes[whole])], np.where(whole, sizes, 0))
            validity = pa.py_buffer(np.packbits(whole, bitorder="little"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(to.astype(np.int32)),
                    pa.array(region[rows].view(np.int64)),
                    *(pa.array(column[rows]) for column in (doc, text_key, begin)),
                    pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(rows), [validity, *filled.buffers()[1:]]),
                ],
                ["shard", "region", *PLACE, "length", "bytes"],
            )


def _joined(
    rows: np.ndarray, text: np.ndarray, begin: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first of each run of ``rows`` that touch or overlap in one text, and the run's
    length.  Rows are in the order of texts, begins and ends."""
    end = begin + length
    apart = (text[rows[1:]] != text[rows[:-1]]) | (begin[rows[1:]] > end[rows[:-1]])
    first, last = rows[np.append(True, apart)[: len(rows)]], rows[np.append(apart, True)[: len(rows)]]
    return first, end[last] - begin[first]


def _string_hashes(grams: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A hash of all bytes of the strings at some places."""
    out = grams[at]
    for step in [*range(GRAM, window - GRAM, GRAM), window - GRAM]:
        out = combine(out, grams[at + step])
    return out


def _shard_copies(table: pa.Table, window: int) -> pa.Table:
    """The copied bytes of one shard's regions, as ranges of their documents."""
    place = np.column_stack([table.column(name).to_numpy() for name in PLACE])
    region, length = (table.column(name).to_numpy() for name in ("region", "length"))
    filled = np.flatnonzero(table.column("bytes").is_valid().to_numpy())
    order = filled[np.lexsort(place[filled].T[::-1])]
    _, first, which = np.unique(region[order], return_index=True, return_inverse=True)
    whole = np.ones(len(region), bool)
    whole[order] = (place[order] != place[order[first[which]]]).any(axis=1)
    # Distinct regions, end to end in order of their places.
    laid = order[np.sort(first)]
    data, sizes = unpacked(table.column("bytes").take(pa.array(laid)), "uint8")
    strings = sizes - window + 1
    at = run_positions(firsts(sizes), strings)
    copy = previous_factors(data, at, window) >= window
    own = np.repeat(np.arange(len(laid)), strings)
    edge = np.flatnonzero(np.diff(own, prepend=-1))
    before, after = np.append(False, copy)[:-1], np.append(copy, False)[1:]
    before[edge], after[edge[1:] - 1] = False, False
    begin, end = np.flatnonzero(copy & ~before), np.flatnonzero(copy & ~after)
    row = np.concatenate([np.flatnonzero(whole), laid[own[begin]]])
    base = firsts(sizes)[own[begin]]
    start = place[row, 2] + np.concatenate([np.zeros(whole.sum(), np.int64), at[begin] - base])
    size = np.concatenate([length[whole], at[end] - at[begin] + window])
    return pa.table({"doc_id": place[row, 0], "text_key": place[row, 1], "start": start, "end": start + size})


def _merged(table: pa.Table) -> pa.Table:
    """Each document's ranges, where those that touch or overlap are one."""
    doc, key, start, end = (table.column(n).to_numpy() for n in ("doc_id", "text_key", "start", "end"))
    order = np.lexsort([start, key, doc])
    doc, key, start, end = doc[order], key[order], start[order], end[order]
    text = np.cumsum(np.concatenate([[False], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])]))
    # Later texts lie further out on one line, so one running maximum serves all.
    shift = text * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reach[:-1]]))
    until = np.append(new[1:], len(start)) - 1
    ranges = np.column_stack([key[new], start[new], reach[until] - shift[until]])
    first = np.flatnonzero(np.concatenate([[True], doc[new][1:] != doc[new][:-1]]))
    numbers = np.diff(np.append(first, len(new)))
    return pa.table({"doc_id": doc[new][first], "ranges": packed(ranges.ravel(), 3 * numbers)})


def _cut(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, text_column):
        data, offsets = column_bytes(batch.column(text_column))
        lengths = np.diff(offsets)
        ranges, numbers = unpacked(batch.column("_ranges").fill_null(b""), "int64")
        ranges, row = ranges.reshape(-1, 3), np.repeat(np.arange(len(lengths)), numbers // 3)
        text_key = np.zeros(len(lengths), np.int64)
        for t in np.flatnonzero(numbers).tolist():
            text_key[t] = _text_key(data[offsets[t] : offsets[t + 1]])
        own = ranges[:, 0] == text_key[row]
        ranges, row = ranges[own], row[own]
        covered = run_positions(ranges[:, 1] + offsets[row], ranges[:, 2] - ranges[:, 1])
        keep = np.ones(len(data), bool)
        keep[covered] = False
        left = run_sums(keep.astype(np.int64), lengths)
        columns = {n: batch.column(n) for n in batch.schema.names if n != "_ranges"}
        columns |= {
            "kept_bytes": packed(data[keep] if len(covered) else data, left),
            "n_bytes": pa.array(lengths),
            "n_removed": pa.array(lengths - left),
            "n_spans": pa.array(np.bincount(row, minlength=len(lengths))),
        }
        yield pa.RecordBatch.from_pydict(columns)
