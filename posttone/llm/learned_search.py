"""Nearest neighbours by largest inner product, over learned partitions.

On a sample, the graph of nearest neighbours is cut into equally large parts
that keep neighbours together.  A small network learns in which parts a
vector's neighbours lie.  It then files every vector under its likeliest part,
and sends each query to its likeliest parts until their probabilities add up to
a share that reached the wanted recall on the sample.  There, all vectors are
compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttone.llm.tables import kept, packed, unpacked
from posttone.llm.vectors import stored_type, usable_rows

GRAPH_NEIGHBOURS = 10
HIDDEN = 96
# Vectors and queries that are compared in one piece.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000


@dataclass
class Router:
    """Network weights, and the share of probability that queries cover."""

    center: np.ndarray
    weights: list[np.ndarray]
    cover: float = 1.0

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _softmax(_forward(self.weights, vectors - self.center)[1])

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors by parts: the parts to search for each."""
        found = self.probabilities(vectors)
        order = np.argsort(-found, axis=1, kind="stable")
        ranked = np.take_along_axis(found, order, 1)
        chosen = np.zeros(found.shape, bool)
        np.put_along_axis(chosen, order, np.cumsum(ranked, axis=1) - ranked < self.cover, 1)
        return chosen


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = weights
    hidden = np.maximum(x @ inner + inner_bias, 0)
    return hidden, hidden @ outer + outer_bias


def nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of the ``count`` largest inner products of each query."""
    found = [
        np.argpartition(-(queries[i : i + 500] @ vectors.T), count - 1, axis=1)[:, :count]
        for i in range(0, len(queries), 500)
    ]
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """Nodes dealt into equally large parts with few edges between them.

    Starts from halves along main directions; then nodes move to the part where
    most of their neighbours are, those that gain most first, while there is room.
    """
    count = len(vectors)
    of = np.zeros(count, np.int64)
    for _ in range(int(np.log2(parts))):
        new = 2 * of
        for part in np.unique(of):
            own = np.flatnonzero(of == part)
            centered = vectors[own] - vectors[own].mean(axis=0)
            along = np.linalg.svd(centered[random.permutation(len(own))[:2000]], full_matrices=False)[2][0]
            new[own[np.argsort(centered @ along)[len(own) // 2 :]]] += 1
        of = new
    room = int(np.ceil(1.1 * count / parts))
    head, tail = np.repeat(np.arange(count), graph.shape[1]), graph.ravel()
    for _ in range(20):
        votes = np.zeros((count, parts))
        np.add.at(votes, (head, of[tail]), 1)
        np.add.at(votes, (tail, of[head]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(count), best] - votes[np.arange(count), of]
        sizes = np.bincount(of, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable").tolist():
            if gain[node] <= 0:
                break
            if sizes[best[node]] < room and random.random() < 0.7:
                sizes[of[node]] -= 1
                sizes[best[node]] += 1
                of[node] = best[node]
                moved += 1
        if moved < count // 500:
            break
    return of


def fit(vectors: np.ndarray, parts: int, neighbours: int, recall: float, seed: int = 3) -> Router:
    """A router fitted to a sample; ``parts`` is a power of two."""
    random = np.random.default_rng(seed)
    count = len(vectors)
    center = vectors.mean(axis=0)
    near = nearest(vectors, vectors, min(GRAPH_NEIGHBOURS + 1, count))
    of = balanced_parts(near, vectors, parts, random)
    wanted = np.zeros((count, parts))
    np.add.at(wanted, (np.repeat(np.arange(count), near.shape[1]), of[near.ravel()]), 1 / near.shape[1])
    size = vectors.shape[1]
    weights = [
        random.normal(0, np.sqrt(2 / size), (size, HIDDEN)) / (vectors.std() + 1e-12),
        np.zeros(HIDDEN),
        random.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)),
        np.zeros(parts),
    ]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps, batch = 30 * (count // 256 + 1), min(256, count)
    for step in range(1, steps + 1):  # gradient steps scaled by their running size
        at = random.integers(0, count, batch)
        x = vectors[at] - center
        hidden, out = _forward(weights, x)
        error = (_softmax(out) - wanted[at]) / batch
        back = error @ weights[2].T * (hidden > 0)
        for w, m, s, g in zip(weights, means, squares, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    router = Router(center, weights)
    asked = random.permutation(count)[:1000]
    true = nearest(vectors[asked], vectors, min(neighbours + 1, count))
    home = router.probabilities(vectors).argmax(axis=1)
    for cover in (*np.arange(0.3, 1.0, 0.02), 0.99, 0.999):
        router.cover = float(cover)
        if np.take_along_axis(router.parts(vectors[asked]), home[true], 1).mean() >= recall:
            return router
    router.cover = 2.0
    return router


def search(
    vectors: DataFrame,
    is_query,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample: int = 6000,
    recall: float = 0.97,
    parts: int | None = None,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest found of each query.

    ``is_query`` is a condition on ``vec_id``; candidates are all other rows.
    Ties go to the smaller id.  Vectors that are null, all zero or hold a null
    or non-finite component take no part, and vectors of another length than a
    query are no candidates of it.  The router is fitted to about ``sample``
    vectors, or eight for each part if that is more, chosen by a hash; the index
    holds every vector.  ``parts``, a power of two, grows with the square root
    of the table unless given.  A query that finds fewer than ``neighbours`` in its
    parts is sent to all of them.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.where("vec_id is not null")
    kind = stored_type(vectors, vector_column)
    count = rows.count()
    if parts is None:
        parts = 2 ** max(3, min(12, int(np.log2(max(count, 1)) / 2) - 3))
    sample = max(sample, 8 * parts)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000))
    some = rows.where(draw < int(1_000_000 * min(1.0, sample / max(count, 1)))).orderBy("vec_id").limit(2 * sample)
    routers = {}
    for _, matrix in usable_rows(some.toArrow().column("vector").combine_chunks()):
        if len(matrix) >= 4 * parts:
            routers[matrix.shape[1]] = fit(matrix, parts, neighbours, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(routers)
    filed = rows.withColumn("asked", F.coalesce(is_query, F.lit(False))).mapInArrow(
        lambda b: _filed(b, shared.value, kind), "part long, query boolean, vec_id long, vector binary"
    )
    found = kept(_compared(filed, neighbours, kind))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    full = best.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = filed.where("query").dropDuplicates(["vec_id"]).join(full, "vec_id", "left_anti")
    short = kept(short.withColumn("length", F.expr("part div 65536")).drop("part"))
    if not short.isEmpty():
        parts_of = filed.where("not query").select("part", F.expr("part div 65536").alias("length")).distinct()
        again = short.join(parts_of, "length").select(*filed.columns)
        more = _compared(again.unionByName(filed.where("not query")), neighbours, kind)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(more)
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return best.select("query_id", "rank", "vec_id", "score")


def _compared(filed: DataFrame, neighbours: int, kind: str) -> DataFrame:
    """``query_id, vec_id, score``: the nearest to each query in each block of its parts."""
    sizes = filed.groupBy("part").agg(
        F.ceil(F.count_if(~F.col("query")) / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("query") / BLOCK_QUERIES).cast("int").alias("rounds"),
    )
    dealt = filed.join(sizes.where("blocks > 0 and rounds > 0"), "part")
    own = F.when(F.col("query"), F.col("rounds")).otherwise(F.col("blocks"))
    other = F.when(F.col("query"), F.col("blocks")).otherwise(F.col("rounds"))
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("vec_id"), own).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), other - 1)))
    pair = F.when(F.col("query"), F.struct(F.col("with").alias("a"), F.col("mine").alias("b"))).otherwise(
        F.struct(F.col("mine").alias("a"), F.col("with").alias("b"))
    )
    return (
        dealt.select("part", pair.alias("pair"), "query", "vec_id", "vector")
        .groupBy("part", "pair")
        .applyInArrow(lambda t: _ranked(t, neighbours, kind), "query_id long, vec_id long, score double")
    )


def _filed(batches: Iterator[pa.RecordBatch], routers: dict[int, Router], kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in usable_rows(batch.column("vector")):
            size = matrix.shape[1]
            ids = batch.column("vec_id").cast(pa.int64()).to_numpy()[rows]
            asked = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False)[rows])
            if size in routers:
                home = routers[size].probabilities(matrix).argmax(axis=1)
                query, part = np.nonzero(routers[size].parts(matrix[asked]))
            else:  # too few to learn from: one part
                home, query, part = np.zeros(len(rows), int), np.arange(len(asked)), np.zeros(len(asked), int)
            row = np.concatenate([np.arange(len(rows)), asked[query]])
            data = packed(matrix.astype(kind).ravel(), np.full(len(rows), size)).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([home, part]) + size * 65536),
                    pa.array(np.arange(len(row)) >= len(rows)),
                    pa.array(ids[row]),
                    data,
                ],
                ["part", "query", "vec_id", "vector"],
            )


def _ranked(table: pa.Table, neighbours: int, kind: str) -> pa.Table:
    query = table.column("query").to_numpy()
    ids = table.column("vec_id").to_numpy()
    values, lengths = unpacked(table.column("vector"), kind)
    matrix = values.astype(np.float64).reshape(len(lengths), -1)
    asked, others = np.flatnonzero(query), np.flatnonzero(~query)
    heads, tails, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for at in range(0, len(asked) if len(others) else 0, 200):
        own = asked[at : at + 200]
        score = matrix[own] @ matrix[others].T
        score[ids[own][:, None] == ids[others]] = -np.inf
        if len(others) > neighbours:  # all that tie with the last one stay for now
            last = -np.partition(-score, neighbours - 1, axis=1)[:, neighbours - 1 : neighbours]
            row, column = np.nonzero((score >= last) & (score > -np.inf))
        else:
            row, column = np.nonzero(score > -np.inf)
        heads.append(ids[own[row]])
        tails.append(ids[others[column]])
        scores.append(score[row, column])
    head, tail, score = np.concatenate(heads), np.concatenate(tails), np.concatenate(scores)
    order = np.lexsort((tail, -score, head))
    head, tail, score = head[order], tail[order], score[order]
    new = np.flatnonzero(np.diff(head, prepend=head[:1] - 1))
    best = np.arange(len(head)) - np.repeat(new, np.diff(np.append(new, len(head)))) < neighbours
    return pa.table({"query_id": head[best], "vec_id": tail[best], "score": score[best]})
