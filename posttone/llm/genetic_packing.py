"""Packing of tokenized documents into sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into full pieces; the first piece
takes what is left over.  All shorter pieces are dealt into groups of bounded
size.  For each group, several islands evolve packings: a child takes whole
well-filled bins of one parent, drops the other parent's bins that hold the
same pieces, and best-fits what that displaced.  Islands pass their best
packing on to the next one between epochs.  Each group's emptiest bins, one in
fifty, are packed once more together with those of other groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.tables import kept, pieces
from posttone.llm.tokens import token_ids

GROUP = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
# Sequence numbers of one group; above the pieces that a group can have.
_NUMBERS = 1 << 16
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.

    A document's ids are those of its text (null: none) and then ``end_id``.
    ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence.  Every row of ``docs`` is packed, repeated ones
    each time; ids may be null.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    cut = kept(texts.mapInArrow(lambda b: _cut_documents(b, ranks_path, capacity, end_id), _PIECE))
    whole = cut.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return whole.unionByName(pack_pieces(cut.where(F.col("length") < capacity), capacity))


def pack_pieces(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` (columns as above, ``length`` below ``capacity``) with
    ``sequence_id`` and ``offset``."""
    done, first, count = [], 0, items.count()
    while True:
        groups = -(-count // GROUP) or 1
        placed = kept(_packed_groups(items, capacity, groups, first))
        first += groups
        columns = [c for c in placed.columns if c != "again"]
        done.append(placed.where("not again").select(columns) if groups > 1 else placed.select(columns))
        if groups == 1:
            break
        items = placed.where("again").drop("again", "sequence_id", "offset")
        count = items.count()
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def _packed_groups(items: DataFrame, capacity: int, groups: int, first: int) -> DataFrame:
    # Rows are dealt by their number, so that many equal ones spread as well.
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)) + first
    grouped = kept(
        items.select(group.alias("pack"), F.struct("length", "doc_id", "piece", "start", "ids_crc32").alias("item"))
        .groupBy("pack")
        .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
    )
    kind = "pack long, island int, lengths array<int>, best array<int>, cost double"
    islands = grouped.select(
        "pack",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.transform("items", lambda x: x["length"].cast("int")).alias("lengths"),
        F.lit(None).cast("array<int>").alias("migrant"),
    )
    spread = min(groups * ISLANDS, 10_000)
    for epoch in range(EPOCHS):
        evolved = islands.repartition(spread, "pack", "island").mapInArrow(
            lambda b, epoch=epoch: _evolved(b, capacity, epoch), kind
        )
        if epoch < EPOCHS - 1:
            evolved = kept(evolved)
            moved = evolved.select(
                "pack", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("best").alias("other")
            )
            islands = evolved.join(moved, ["pack", "island"]).select(
                "pack", "island", "lengths", F.array("best", "other").alias("both")
            )
            islands = islands.select("pack", "island", "lengths", F.flatten("both").alias("migrant"))
    best = evolved.groupBy("pack").agg(F.min_by("best", F.struct("cost", "island")).alias("best"))
    return grouped.join(best, "pack").mapInArrow(
        lambda b: _placed(b, capacity), _PIECE + ", sequence_id long, offset long, again boolean"
    )


def _cut_documents(
    batches: Iterator[pa.RecordBatch], ranks_path: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), ranks_path, end_id)):
            start, end = 0, len(ids) % capacity or min(capacity, len(ids))
            piece = 0
            while start < len(ids):
                rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())))
                start, end, piece = end, end + capacity, piece + 1
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
        )


class Packing:
    """Bins as lists of items, with their free room."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []

    def add_bin(self, items: list[int]) -> None:
        self.bins.append(items)
        self.free.append(self.capacity - sum(map(self.lengths.__getitem__, items)))

    def best_fit(self, items: list[int]) -> None:
        """Puts each item, in the given order, where the least room stays."""
        rooms = sorted((free, b) for b, free in enumerate(self.free))
        for item in items:
            length = self.lengths[item]
            at = bisect_left(rooms, (length, -1))
            if at < len(rooms):
                free, b = rooms.pop(at)
                self.bins[b].append(item)
            else:
                free, b = self.capacity, len(self.bins)
                self.bins.append([item])
                self.free.append(0)
            self.free[b] = free - length
            if free > length:
                insort(rooms, (free - length, b))

    def cost(self) -> float:
        """Number of bins, less a share below one that uneven filling raises."""
        uneven = sum(((self.capacity - free) / self.capacity) ** 2 for free in self.free)
        return len(self.bins) - uneven / (len(self.bins) + 1)

    def numbers(self) -> np.ndarray:
        out = np.empty(len(self.lengths), np.int32)
        for number, items in enumerate(self.bins):
            out[items] = number
        return out


def _from_numbers(numbers: np.ndarray, lengths: list[int], capacity: int) -> Packing:
    packing = Packing(lengths, capacity)
    order = np.argsort(numbers, kind="stable")
    for items in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1):
        packing.add_bin(items.tolist())
    return packing


def _child(one: Packing, other: Packing, random: np.random.Generator) -> Packing:
    """Well-filled bins of ``other`` put into ``one``."""
    full = np.argsort(other.free, kind="stable")[: len(other.bins) // 2 + 1]
    chosen = full[random.random(len(full)) < 0.5]
    child = Packing(one.lengths, one.capacity)
    taken = set()
    for b in chosen.tolist():
        child.add_bin(list(other.bins[b]))
        taken.update(other.bins[b])
    displaced = []
    for items in one.bins:
        if taken.isdisjoint(items):
            child.add_bin(list(items))
        else:
            displaced += [x for x in items if x not in taken]
    # The worst-filled bins are given up as well, to break up what doesn't fit.
    for b in np.argsort(child.free)[::-1][: 1 + len(child.bins) // 50].tolist():
        displaced += child.bins[b]
        child.bins[b] = []
        child.free[b] = one.capacity
    left = [b for b in range(len(child.bins)) if child.bins[b]]
    child.bins, child.free = [child.bins[b] for b in left], [child.free[b] for b in left]
    child.best_fit(sorted(displaced, key=one.lengths.__getitem__, reverse=True))
    return child


def evolve(
    lengths: list[int], capacity: int, seeds: list[np.ndarray], random: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Bin numbers of the best packing found, and its cost.

    Ends early once no packing can have fewer bins.
    """
    least = -(-sum(lengths) // capacity)
    population = [_from_numbers(seed, lengths, capacity) for seed in seeds]
    while len(population) < POPULATION:
        packing = Packing(lengths, capacity)
        noise = random.random(len(lengths)) * (0.1 * capacity * min(len(population), 1))
        packing.best_fit(np.argsort(-(np.array(lengths) + noise), kind="stable").tolist())
        population.append(packing)
        if len(packing.bins) == least:
            break
    population.sort(key=Packing.cost)
    for _ in range(GENERATIONS * POPULATION):
        if len(population[0].bins) == least:
            break
        a, b = random.choice(len(population), 2, replace=False)
        population.append(_child(population[a], population[b], random))
        population.sort(key=Packing.cost)
        population.pop()
    return population[0].numbers(), population[0].cost()


def _evolved(batches: Iterator[pa.RecordBatch], capacity: int, epoch: int) -> Iterator[pa.RecordBatch]:
    names = ["pack", "island", "lengths", "best", "cost"]
    for batch in batches:
        for row in batch.to_pylist():
            lengths = row["lengths"]
            seeds = row["migrant"]
            seeds = list(np.array(seeds, np.int32).reshape(-1, len(lengths))) if seeds else []
            random = np.random.default_rng([row["pack"], row["island"], epoch])
            best, cost = evolve(lengths, capacity, seeds, random)
            cells = [[row["pack"]], [row["island"]], [lengths], [best], [cost]]
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(cells, kinds)], names)


def _placed(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            items = batch.column("items")[i].values
            numbers = batch.column("best")[i].values.to_numpy()
            pack = batch.column("pack")[i].as_py()
            order = np.argsort(numbers, kind="stable")
            lengths = items.field("length").to_numpy()[order]
            numbers = numbers[order]
            first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
            before = np.cumsum(lengths) - lengths
            sizes = np.diff(np.append(first, len(numbers)))
            filled = np.add.reduceat(lengths, first)
            # The emptiest bins are packed again with those of other groups.
            again = np.zeros(len(filled), bool)
            again[np.argsort(filled, kind="stable")[: 1 + len(filled) // 50]] = True
            columns = {n: items.field(n).take(pa.array(order)) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns |= {
                "sequence_id": pa.array(pack * _NUMBERS + numbers.astype(np.int64)),
                "offset": pa.array(before - np.repeat(before[first], sizes)),
                "again": pa.array(np.repeat(again, sizes)),
            }
            yield pa.RecordBatch.from_pydict(columns)
