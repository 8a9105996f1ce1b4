"""Removal of passages that earlier documents have too.

A window of 50 consecutive words goes if the same words also start in a
document with a smaller id.  Equal windows are found with compressed full-text
indexes, one per shard:

1. Each window has a key, made of the smallest and the largest hash of the
   ten-word runs in it.  Equal windows have equal keys, and neighbouring
   windows mostly share one.  Keys are counted over all documents.
2. Runs of windows under a key that several documents have become regions.
   They go to shards by key.  A filter of bounded size tells which keys are
   shared; where it errs, a region is looked up in vain.  Windows under a very common
   key are keyed by all their words instead, so no shard grows with one key.
3. Each task sends the first of equal regions to its shard, which merges those of
   all tasks, indexes them and runs them through backward search.  Runs of ten
   words are the index's symbols, so five steps match a window.  The range of suffixes gives the smallest document.
4. Covered words are taken out of the texts.

Words are compared by 32-bit hashes, so windows would have to differ in words
that all collide to be taken for equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.fm_index import FMIndex
from posttone.llm.shared_keys import COUNTS, SharedKeys, key_counts, shared_keys
from posttone.llm.tables import (
    firsts,
    left_join_few,
    packed,
    pieces,
    run_positions,
    run_sums,
    stored,
    text_bytes,
    unpacked,
)
from posttone.llm.words import combine, find_words, sequence_hashes, sliding, word_hashes

BLOCK = 10
# Keys that one counting task is sized for, and words of one shard.
TASK_KEYS = 1_500_000
SHARD_WORDS = 500_000
# Documents from which a key counts as very common.
COMMON = 20_000
# Several hashes a word are held at once, so texts are worked on in smaller pieces than elsewhere.
PIECE_BYTES = 1 << 18


def repeated_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50
) -> DataFrame:
    """``doc_id, spans``: for documents with repeated windows, their word ranges.

    ``window`` is a multiple of ten.  Each span has ``text_key`` (a hash of the
    document's words, which tells apart rows with the same id), ``start`` and
    ``end`` in words; spans may touch or overlap.  Rows with a null id or text
    take no part.
    """
    if window % BLOCK or window < 2 * BLOCK:
        raise ValueError(f"window must be a multiple of {BLOCK}, {2 * BLOCK} at least")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).dropna()
    size = text_bytes(texts)
    tasks = size // (6 * BLOCK * TASK_KEYS) + 1
    least = max(COMMON, size // 10_000_000)  # at most some thousand keys are very common
    counts = texts.select("text").mapInArrow(lambda b: _window_keys(b, window, tasks), COUNTS)
    shared = spark.sparkContext.broadcast(shared_keys(counts, tasks, least))
    regions = stored(
        texts.mapInArrow(
            lambda b: _regions(b, window, shared.value),
            "region long, key long, doc_id long, text_key long, start int, words binary",
        )
    )
    total = regions.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = total // (4 * SHARD_WORDS) + 1
    owners = (
        regions.where("words is not null")
        .select("region", "doc_id", "words", F.pmod("key", F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(lambda t: _search_shard(t, window), "region long, owners binary")
    )
    return (
        regions.select("region", "doc_id", "text_key", "start")
        .join(owners, "region")
        .mapInArrow(lambda b: _covered(b, window), "doc_id long, text_key long, start int, end int")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("text_key", "start", "end")).alias("spans"))
    )


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed`` added.

    ``kept_text`` holds the words left, joined by one space; it is empty for a
    null text.  Every row stays.  An input column of one of the new names is
    replaced.
    """
    spans = repeated_spans(docs, id_column, text_column, window)
    spans = spans.select(F.col("doc_id").alias("_owner"), F.col("spans").alias("_spans"))
    docs = docs.drop("kept_text", "n_words", "n_removed")
    joined = left_join_few(docs, spans, id_column, "_owner")
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["kept_text string, n_words long, n_removed long"]
    )
    return joined.mapInArrow(lambda b: _cut(b, text_column), schema)


def digests(kept_texts: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of the result of ``without_repeats``."""
    return kept_texts.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _ordered_sums(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each run of hashes that depends on their order."""
    within = run_positions(np.zeros_like(lengths), lengths).astype(np.uint64)
    return combine(run_sums(combine(hashes, within), lengths), lengths.astype(np.uint64))


def _text_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _ordered_sums(hashes, counts).view(np.int64)


def _runs(texts: pa.Array, window: int, common: np.ndarray):
    """Runs of windows with one key: words, their hashes, and for each run its
    text, first word, number of windows and key; and whether the key is that of
    a single window."""
    words = find_words(texts)
    hashes = word_hashes(words)
    long = np.flatnonzero(words.counts >= window)
    if not len(long):
        return words, hashes, *[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64), np.empty(0, bool)
    blocks = sequence_hashes(hashes, BLOCK)
    count = window - BLOCK + 1
    keys = combine(sliding(blocks, count, np.minimum), sliding(blocks, count, np.maximum))
    windows = words.counts[long] - window + 1
    at = run_positions(firsts(words.counts)[long], windows)
    keys, text = keys[at], np.repeat(long, windows)
    single = np.isin(keys, common)
    if single.any():
        keys[single] = sequence_hashes(hashes, window)[at[single]]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]))
    return words, hashes, text[new], at[new], np.diff(np.append(new, len(at))), keys[new], single[new]


def _window_keys(batches: Iterator[pa.RecordBatch], window: int, tasks: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", PIECE_BYTES):
        _, _, text, _, _, keys, _ = _runs(batch.column("text"), window, np.empty(0, np.uint64))
        _, once = np.unique(combine(keys, text.astype(np.uint64)), return_index=True)
        keys, uses = np.unique(keys[once], return_counts=True)
        yield key_counts(keys, uses, tasks)


def _regions(batches: Iterator[pa.RecordBatch], window: int, known: SharedKeys) -> Iterator[pa.RecordBatch]:
    """Regions; the first of equal ones in this task, by document, has its words."""
    least: dict[int, int] = {}
    for batch in pieces(batches, "text", PIECE_BYTES):
        words, hashes, text, start, windows, keys, single = _runs(batch.column("text"), window, known.common)
        shared = np.flatnonzero(single | known.may_hold(keys))
        if not len(shared):
            continue
        text, start, windows, keys = text[shared], start[shared], windows[shared], keys[shared]
        length = windows + window - 1
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        cells = short[run_positions(start, length)]
        region = combine(_ordered_sums(cells.astype(np.uint64), length), keys)
        text_key = _text_keys(hashes, words.counts)
        doc = batch.column("doc_id").cast(pa.int64()).to_numpy()[text]
        order = np.lexsort([doc, region])
        one = order[np.unique(region[order], return_index=True)[1]]
        earlier = [least.get(r, d + 1) > d for r, d in zip(region[one].tolist(), doc[one].tolist())]
        one = np.sort(one[np.array(earlier, bool)])
        least.update(zip(region[one].tolist(), doc[one].tolist()))
        own = np.zeros(len(region), np.int64)
        own[one] = length[one]
        filled = packed(cells[run_positions(firsts(length)[one], length[one])], own)
        again = np.ones(len(region), bool)
        again[one] = False
        validity = pa.py_buffer(np.packbits(~again, bitorder="little"))
        filled = pa.Array.from_buffers(pa.binary(), len(region), [validity, *filled.buffers()[1:]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(region.view(np.int64)),
                pa.array(keys.view(np.int64)),
                pa.array(doc),
                pa.array(text_key[text]),
                pa.array((start - firsts(words.counts)[text]).astype(np.int32)),
                filled,
            ],
            ["region", "key", "doc_id", "text_key", "start", "words"],
        )


def _search_shard(table: pa.Table, window: int) -> pa.Table:
    """The smallest document of each window of each region of one shard."""
    region, doc = (table.column(name).to_numpy() for name in ("region", "doc_id"))
    order = np.lexsort([doc, region])
    table = table.take(pa.array(order[np.unique(region[order], return_index=True)[1]]))
    words, length = unpacked(table.column("words"), "uint32")
    least = table.column("doc_id").to_numpy()
    blocks = sequence_hashes(words.astype(np.uint64) * np.uint64(0x100000001), BLOCK)
    # Ten interleaved rows of symbols for each region, each followed by a stop.
    steps, stride = window // BLOCK, BLOCK
    symbols = length - BLOCK + 1
    rows = -(-symbols // stride) + 1
    region = np.repeat(np.arange(len(length)), rows * stride)
    within = run_positions(np.zeros(len(length), np.int64), rows * stride)
    place = (within % rows[region]) * stride + within // rows[region]
    inside = place < symbols[region]
    inside &= within % rows[region] < rows[region] - 1
    names = np.zeros(len(region), np.int64)
    start = firsts(length)
    names[inside] = np.unique(blocks[(start[region] + place)[inside]], return_inverse=True)[1] + 1
    index = FMIndex(names, steps)
    windows = length - window + 1
    owner = np.repeat(np.arange(len(length)), windows)
    first = run_positions(np.zeros(len(length), np.int64), windows)
    at = firsts(rows * stride)[owner] + (first % stride) * rows[owner] + first // stride
    lo = np.empty(len(at), np.int64)
    hi = np.empty(len(at), np.int64)
    for part in range(0, len(at), 1 << 18):
        here = slice(part, part + (1 << 18))
        _, lo[here], hi[here] = index.search(names[at[here, None] + np.arange(steps)])
    ranges, which = np.unique(lo, return_inverse=True)
    ends = np.empty(len(ranges), np.int64)
    ends[which] = hi
    documents = np.append(least[region[index.positions]], np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(documents, np.column_stack([ranges, ends]).ravel())[::2]
    return pa.table({"region": table.column("region"), "owners": packed(smallest[which], windows)})


def _covered(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, windows = unpacked(batch.column("owners"), "int64")
        row = np.repeat(np.arange(len(windows)), windows)
        doc = batch.column("doc_id").to_numpy()
        hit = owners < doc[row]
        edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
        border = firsts(windows)[1:]
        first = np.union1d(np.flatnonzero(edge[:-1] == 1), border[hit[border]])
        last = np.union1d(np.flatnonzero(edge[1:] == -1), border[hit[border - 1]] - 1)
        own = row[first]
        start = batch.column("start").to_numpy()[own] + first - firsts(windows)[own]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc[own]),
                pa.array(batch.column("text_key").to_numpy()[own]),
                pa.array(start.astype(np.int32)),
                pa.array((start + last - first + window).astype(np.int32)),
            ],
            ["doc_id", "text_key", "start", "end"],
        )


def _cut(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, text_column):
        words = find_words(batch.column(text_column))
        keep = np.ones(len(words.starts), bool)
        found = batch.column("_spans").to_pylist()
        if any(found):
            text_key = _text_keys(word_hashes(words), words.counts)
            for i, start in enumerate(firsts(words.counts).tolist()):
                for span in found[i] or ():
                    if span["text_key"] == text_key[i]:
                        keep[start + span["start"] : start + span["end"]] = False
        removed = words.counts - run_sums(keep.astype(np.int64), words.counts)
        length = (words.ends - words.starts)[keep] + 1
        # Each word with the byte before it, which becomes the joining space.
        data = np.concatenate([[np.uint8(32)], words.data])[run_positions(words.starts[keep], length)]
        data[firsts(length)] = 32
        sizes = run_sums(np.where(keep, words.ends - words.starts + 1, 0), words.counts)
        lead = firsts(sizes)[sizes > 0]
        data = np.delete(data, lead)
        sizes = sizes - (sizes > 0)
        text = packed(data, sizes).cast(pa.string())
        columns = {n: batch.column(n) for n in batch.schema.names if n != "_spans"}
        columns |= {"kept_text": text, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
        yield pa.RecordBatch.from_pydict(columns)
