"""Near-duplicate embeddings by hashing to points of the E8 lattice.

In each of several tables, a random rotation picks eight directions, and a
vector's eight coordinates are decoded to the nearest point of the E8 lattice.
A vector also visits the lattice cells next to its own that it nearly fell
into.  Vectors that meet in a cell are compared by cosine.

Vectors that meet more than once count once: a pair belongs to the first table
and cell where it can meet, which the task works out from the vectors.  Cells
with many vectors are split into blocks, and pairs of blocks are compared on
their own, so no task and no result grows with the pairs of a hot cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.components import connected_components
from posttone.llm.tables import kept, packed, unpacked
from posttone.llm.vectors import stored_type, usable_rows
from posttone.llm.words import combine

PROBES = 6
# Lattice units per unit of a vector's projection.  Vectors at cosine 0.98 then
# come to lie about a third of a unit apart, unrelated ones several units.
SCALE = 5.0
# Vectors of one cell that are compared in one piece.
BLOCK_ROWS = 2000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest lattice points, doubled so that they are whole numbers.

    E8 holds the whole vectors of even sum, and those shifted by one half.
    """
    whole = _nearest_even(points)
    half = _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(-1) < ((points - whole) ** 2).sum(-1)
    return np.round(2 * np.where(closer[..., None], half, whole)).astype(np.int64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    near = np.round(points)
    off = points - near
    worst = np.abs(off).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) < 0, -1.0, 1.0)
    step = step * (near.sum(-1, keepdims=True) % 2)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, doubled."""
    signs = np.array(np.meshgrid(*[[-1, 1]] * 8)).reshape(8, -1).T
    halves = signs[signs.prod(1) > 0]
    pairs = []
    for i in range(8):
        for j in range(i):
            for a in (-2, 2):
                for b in (-2, 2):
                    row = np.zeros(8, np.int64)
                    row[i], row[j] = a, b
                    pairs.append(row)
    return np.concatenate([halves, pairs])


@lru_cache(maxsize=64)
def directions(length: int, table: int, block: int) -> np.ndarray:
    random = np.random.default_rng([length, table, block])
    width = max(length, 8)
    return np.linalg.qr(random.normal(size=(width, 8)))[0][:length] * SCALE * np.sqrt(width / 64)


def cells(unit: np.ndarray, tables: int, blocks: int) -> np.ndarray:
    """Cell numbers by vector, table and visit; the first visit is to the own cell."""
    out = np.empty((len(unit), tables, 1 + PROBES), np.uint64)
    for table in range(tables):
        base = np.full((len(unit), 1 + PROBES), table * 1000 + unit.shape[1], np.uint64)
        gaps, codes, own = [], [], []
        for block in range(blocks):
            point = unit @ directions(unit.shape[1], table, block)
            near = nearest_e8(point)
            # How much farther each neighbouring lattice point is than the own.
            gap = 2.0 - (2 * point - near) @ neighbours().T / 2
            best = np.argpartition(gap, PROBES - 1, axis=1)[:, :PROBES]
            gaps.append(np.take_along_axis(gap, best, 1))
            own.append(_code(near))
            codes.append(_code(near[:, None, :] + neighbours()[best]))
        # Each probe leaves the own cell in one block only.
        order = np.argsort(np.concatenate(gaps, axis=1), axis=1, kind="stable")[:, :PROBES]
        for block in range(blocks):
            code = np.repeat(own[block][:, None], 1 + PROBES, axis=1)
            mine = order // PROBES == block
            code[:, 1:] = np.where(mine, np.take_along_axis(codes[block], order % PROBES, 1), code[:, 1:])
            base = combine(base, code)
        out[:, table] = base
    return out


def _code(points: np.ndarray) -> np.ndarray:
    code = np.zeros(points.shape[:-1], np.uint64)
    for axis in range(8):
        code = combine(code, points[..., axis].astype(np.uint64))
    return code


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    blocks: int | None = None,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Vectors with equal labels and a cosine of ``least`` or more link.  A null
    label or vector, a zero vector and one with a null or non-finite component
    link with nothing, nor do vectors of different lengths.  ``n_links`` counts
    the rows linked directly, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the rows that bear it.  Rows are told apart by
    id.  ``blocks``, the number of lattice points in a cell's number, grows with
    the logarithm of the table unless given, and the number of tables with it.
    """
    rows = vectors.select(
        F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    )
    if blocks is None:
        blocks = 1 + int(np.log(max(rows.count() / 200_000, 1)) / np.log(500))
    tables = 4 * 2 ** (blocks - 1)
    kind = stored_type(vectors, vector_column)
    labelled = rows.where("label is not null").select("vec_id", "vector", F.xxhash64("label").alias("label"))
    met = labelled.mapInArrow(
        lambda b: _visits(b, tables, blocks, kind), "cell long, visit int, vec_id long, vector binary"
    )
    crowded = (
        met.groupBy("cell").agg(F.count("*").alias("n")).where(f"n > {BLOCK_ROWS}")
        .select("cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts"))
    )
    met = met.join(crowded, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    met = met.withColumn("mine", mine).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select(
        "cell", "visit", "vec_id", "vector", "mine",
        F.least("mine", "with").alias("one"), F.greatest("mine", "with").alias("two"),
    )
    found = kept(
        met.groupBy("cell", "one", "two").applyInArrow(
            lambda t: _compared(t, least, tables, blocks, kind), "vec_id long, links long, star long"
        )
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "vec_id", "star").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _visits(batches: Iterator[pa.RecordBatch], tables: int, blocks: int, kind: str) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            for rows, matrix in usable_rows(batch.column("vector")):
                label = batch.column("label").to_numpy()[rows].view(np.uint64)
                number = cells(_unit(matrix), tables, blocks)
                number = combine(number, np.broadcast_to(label[:, None, None], number.shape))
                each = tables * (1 + PROBES)
                row = np.repeat(np.arange(len(rows)), each)
                data = packed(matrix.astype(kind).ravel(), np.full(len(rows), matrix.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(number.reshape(-1).view(np.int64)),
                        pa.array(np.tile(np.arange(each, dtype=np.int32), len(rows))),
                        batch.column("vec_id").cast(pa.int64()).take(pa.array(rows[row])),
                        data.take(pa.array(row)),
                    ],
                    ["cell", "visit", "vec_id", "vector"],
                )


def _compared(table: pa.Table, least: float, tables: int, blocks: int, kind: str) -> pa.Table:
    """Links within a cell, or between two blocks of it: how many each vector
    has, and for each group of linked vectors a star around its smallest id."""
    nothing = pa.table({x: pa.array([], pa.int64()) for x in ("vec_id", "links", "star")})
    visit = table.column("visit").to_numpy()
    if len(visit) < 2 or (visit % (1 + PROBES) != 0).all():
        return nothing
    ids, mine = table.column("vec_id").to_numpy(), table.column("mine").to_numpy()
    one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
    values, lengths = unpacked(table.column("vector"), kind)
    unit = _unit(values.astype(np.float64).reshape(len(lengths), -1))
    left, right = np.flatnonzero(mine == one), np.flatnonzero(mine == two)
    met = unit[left] @ unit[right].T >= least
    met &= ids[left][:, None] != ids[right]
    home = visit % (1 + PROBES) == 0
    met &= home[left][:, None] | home[right]
    a, b = np.nonzero(met)
    if not len(a):
        return nothing
    used = np.union1d(left[a], right[b])
    number = np.zeros(len(ids), np.int64)
    number[used] = np.arange(len(used))
    own = cells(unit[used], tables, blocks)
    here = visit[left[0]] // (1 + PROBES)
    first = np.ones(len(a), bool)
    for start in range(0, len(a), 1 << 16):
        part = slice(start, start + (1 << 16))
        x, y = own[number[left[a[part]]]], own[number[right[b[part]]]]
        in_x = visit[left[a[part]]] % (1 + PROBES)
        in_y = visit[right[b[part]]] % (1 + PROBES)
        # All places where the pair meets, in one order: tables, then the cell
        # of the smaller id's vector, then that of the other.
        swap = (ids[left[a[part]]] > ids[right[b[part]]])[:, None]
        at_x = (x[:, :, :1] == y).any(axis=2)
        at_y = (y[:, :, :1] == x).any(axis=2)
        places = np.stack([np.where(swap, at_y, at_x), np.where(swap, at_x, at_y)], axis=2).reshape(len(x), -1)
        home_small = np.where(swap[:, 0], in_y, in_x) == 0
        first[part] = places.argmax(axis=1) == 2 * here + ~home_small
    a, b = left[a[first]], right[b[first]]
    if one == two:
        half = ids[a] < ids[b]
        a, b = a[half], b[half]
    if not len(a):
        return nothing
    linked, place = np.unique(ids[np.concatenate([a, b])], return_inverse=True)
    links = np.bincount(place, minlength=len(linked))
    x, y = np.split(place, 2)
    root = np.arange(len(linked))
    while True:  # the smallest label spreads over all links
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        root = root[root]
        if (root == before).all():
            break
    return pa.table({"vec_id": linked, "links": links.astype(np.int64), "star": linked[root]})
