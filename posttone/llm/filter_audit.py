"""How the order of text filters changes what each of them removes.

A document fails some set of the filters, written as a bit mask.  The mask alone
decides at which step each order of the filters removes the document.  So every mask stands
for one big integer with a field for each step of each order: 1 where that
step removes the document.  Adding these integers counts all orders at once; a
field has 64 bits, more than any number of documents needs, so fields never
run into each other.

All other figures follow from the sums.  A filter that comes first removes all
that fail it; one that comes last removes what fails no other filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.tables import kept, pieces, run_sums
from posttone.llm.words import find_words, word_hashes

# The filters, in the order of their bits.
FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << bit for bit in range(5))
LETTERS = "ABCDE"

FIELD = np.dtype("<i8")
OUTCOMES = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)

_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, by language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``, of which a document's largest values count.
    The filters remove texts with fewer than 100 words (A), with fewer than 80
    distinct words in 100 (B), with more than 10 capitals A-Z in 100 characters
    (C), with one of the characters ``#$%&*|`` (D), and texts that a row with a
    smaller id has too (E).

    A null text is an empty one, and a null language the part ``""``.  Of rows
    with equal texts the one with the smallest id passes E, a null id being the
    largest; of several with that id, one passes.  An empty table gives no
    rows.
    """
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"),
    )
    found = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")).mapInArrow(
        _judged, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, fails int, content binary"
    )
    no = F.lit(False)
    found = kept(
        found.join(known, "doc_id", "left").select(
            "doc_id", "part", "fails", "content", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
        )
    )
    # Every row counts as a copy at first; then one row of each text is moved.
    # That takes no join, however many rows share a text.
    order = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.struct("part", "fails", "good", "toxic").alias("first")
    )
    firsts = found.groupBy("content").agg(F.min(order).alias("least")).select("least.first.*")
    copies = F.col("fails").bitwiseOR(F.lit(COPY)).alias("fails")
    columns = ("good", "toxic")
    tallies = (
        found.select("part", copies, *columns, F.lit(1).alias("n"))
        .unionByName(firsts.select("part", copies, *columns, F.lit(-1).alias("n")))
        .unionByName(firsts.select("part", "fails", *columns, F.lit(1).alias("n")))
        .groupBy("part", "fails", *columns)
        .agg(F.sum("n").alias("n"))
    )
    return step_outcomes(tallies, LETTERS)


def step_outcomes(tallies: DataFrame, letters: str) -> DataFrame:
    """What filters remove at each step of all their orders, for each part.

    ``tallies`` has ``part``, ``fails`` (a bit for each filter, the first
    letter's being the lowest), ``good``, ``toxic`` and ``n``, the number of such documents.
    """
    return tallies.groupBy("part").applyInArrow(lambda t: _part_outcomes(t, letters), OUTCOMES)


@lru_cache(maxsize=4)
def packed_outcomes(filters: int) -> tuple[np.ndarray, list[int]]:
    """All orders of so many filters, and each mask's integer.

    The integer's fields are the steps of the first order, of the second one
    and so on, and a last field that is always 1.
    """
    orders = np.array(list(permutations(range(filters))))
    numbers = []
    for fails in range(1 << filters):
        failed = (fails >> orders) & 1
        removed = failed & (np.cumsum(failed, axis=1) == 1)
        numbers.append(int.from_bytes(np.append(removed, 1).astype(FIELD).tobytes(), "little"))
    return orders, numbers


def unpacked_outcomes(total: int, filters: int) -> tuple[np.ndarray, int]:
    """Documents removed at each step of each order, and all documents."""
    orders, _ = packed_outcomes(filters)
    fields = np.frombuffer(total.to_bytes((orders.size + 1) * FIELD.itemsize, "little"), FIELD)
    return fields[:-1].reshape(orders.shape), int(fields[-1])


def _part_outcomes(table: pa.Table, letters: str) -> pa.Table:
    size = len(letters)
    orders, numbers = packed_outcomes(size)
    every = good = toxic = 0
    for row in table.to_pylist():
        number = row["n"] * numbers[row["fails"]]
        every += number
        good += number * row["good"]
        toxic += number * row["toxic"]
    removed, total = unpacked_outcomes(every, size)
    first, last = orders[:, 0], orders[:, -1]
    fails, alone, share = (np.zeros(size, np.int64) for _ in range(3))
    fails[first] = removed[:, 0]
    alone[last] = removed[:, -1]
    np.add.at(share, orders, removed)
    names = ["".join(letters[i] for i in order) for order in orders]
    columns = {
        "part": pa.array([table.column("part")[0].as_py()] * orders.size),
        "filter_order": pa.array(names).take(pa.array(np.repeat(np.arange(len(names)), size))),
        "step": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(names))),
    }
    figures = {
        "kept": total - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": fails[orders] - removed,
        "unique_fails": alone[orders],
        "good_lost": unpacked_outcomes(good, size)[0],
        "toxic_lost": unpacked_outcomes(toxic, size)[0],
        "shapley": share[orders],
    }
    return pa.table(columns | {name: pa.array(values.ravel()) for name, values in figures.items()})


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that each text fails by itself, and a digest of the text."""
    for batch in pieces(batches, "text"):
        words = find_words(batch.column("text"))
        data, starts = words.data, words.text_starts
        lengths = np.diff(starts)
        text = np.repeat(np.arange(len(lengths)), words.counts)
        # A word with its text's number: equal only for the same word of one text.
        marked = word_hashes(words) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        distinct = np.bincount(text[np.unique(marked, return_index=True)[1]], minlength=len(lengths))
        characters = run_sums(((data & 0xC0) != 0x80).astype(np.int64), lengths)
        fails = np.where(words.counts < 100, FEW_WORDS, 0)
        fails |= np.where(100 * distinct < 80 * words.counts, REPETITIVE, 0)
        fails |= np.where(100 * run_sums(_CAPITAL[data].astype(np.int64), lengths) > 10 * characters, CAPITALS, 0)
        fails |= np.where(run_sums(_SYMBOL[data].astype(np.int64), lengths) > 0, SYMBOLS, 0)
        view = memoryview(np.ascontiguousarray(data))
        content = [hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(fails.astype(np.int32)), pa.array(content, pa.binary())],
            ["doc_id", "part", "fails", "content"],
        )
