"""A random forest over sparse features, grown one level at a time.

Each tree works on all rows, and each node tries its own random features, one in
``sqrt(number of features)``.  Only the features that a row has are stored and
counted, so a post costs as much as it has words, however many features there are.
The forest of ``pyspark.ml`` keeps a number for each feature of each row.

For each level, the tasks send their rows down the trees and return the features
that the open nodes try.  Spark counts classes on both sides of every possible
split, and the best split of each node comes back to grow the next level.  All
counts are whole numbers, so the same rows and seed give the same forest however
the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = -1
# Rows that are laid out with all their features at a time.
DENSE_ROWS = 500


@dataclass
class Forest:
    """Nodes of all trees; tree ``t`` starts at node ``t``.

    A row whose ``feature`` is at least ``threshold`` goes to node ``low + 1``,
    any other one to ``low``.  ``counts`` has the training rows of each class.
    """

    trees: int
    features: int
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    counts: np.ndarray

    def places(self, rows: SparseRows) -> np.ndarray:
        """The node where each row ends, for each tree."""
        place = np.empty((self.trees, len(rows.sizes)), np.int32)
        for start in range(0, len(rows.sizes), DENSE_ROWS):
            place[:, start:start + DENSE_ROWS] = self._dense_places(*rows.dense(start, start + DENSE_ROWS))
        return place

    def _dense_places(self, values: np.ndarray, columns: np.ndarray) -> np.ndarray:
        row = np.tile(np.arange(len(values)) * values.shape[1], self.trees)
        place = np.repeat(np.arange(self.trees, dtype=np.int32), len(values))
        ends, moving = place.copy(), np.arange(len(place))
        while True:
            wanted = self.feature[place]
            inner = wanted != LEAF
            ends[moving[~inner]] = place[~inner]
            if not inner.any():
                return ends.reshape(self.trees, -1)
            moving, place, row = moving[inner], place[inner], row[inner]
            high = values.ravel()[row + columns[wanted[inner]]] >= self.threshold[place]
            place = self.low[place] + high

    def classes(self, rows: SparseRows) -> np.ndarray:
        """The class of each row: the one with the greatest mean share in its leaves."""
        shares = self.counts / self.counts.sum(axis=1, keepdims=True)
        return sum(shares[place] for place in self.places(rows)).argmax(axis=1)


class SparseRows:
    """Features and values of some rows, one row after the other."""

    def __init__(self, features: pa.Array, values: pa.Array, known: int):
        self.features = known
        self.sizes = features.value_lengths().to_numpy(zero_copy_only=False)
        self.feature = features.flatten().to_numpy()
        self.value = values.flatten().to_numpy()
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def dense(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Some rows with a column for each feature that one of them has, and the
        column of each feature.  Column 0 is for those that no row has."""
        first, last = np.searchsorted(self.owner, (start, stop))
        feature = self.feature[first:last]
        used = np.unique(feature)
        columns = np.zeros(self.features, np.int64)
        columns[used] = np.arange(1, len(used) + 1)
        values = np.zeros((min(stop, len(self.sizes)) - start, len(used) + 1))
        values[self.owner[first:last] - start, columns[feature]] = self.value[first:last]
        return values, columns


def _tried(node: np.ndarray, rows: SparseRows, one_in: int, seed: int) -> np.ndarray:
    """Which features of each row its node tries: a random choice fixed by node, feature and seed."""
    mixed = np.repeat(node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed), rows.sizes)
    mixed += rows.feature.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(factor)
    return mixed <= np.uint64((2**64 - 1) // one_in)


def grow(rows: DataFrame, classes: int, features: int, trees: int, max_depth: int, seed: int) -> Forest:
    """Fit a forest to ``features array<int>, values array<double>, class int``.

    Values are positive; a feature that a row lacks counts as 0.  ``rows`` is read
    once for each level.
    """
    context = rows.sparkSession.sparkContext
    sizes = {r["class"]: r["count"] for r in rows.groupBy("class").count().collect()}
    root = [sizes.get(c, 0) for c in range(classes)]
    forest = Forest(
        trees, features,
        np.full(trees, LEAF, np.int32), np.zeros(trees), np.zeros(trees, np.int32), np.array([root] * trees),
    )
    first = 0  # of the nodes of the deepest level
    for _ in range(max_depth):
        if not _mixed(forest.counts[first:]).any():
            break
        sent = context.broadcast((forest, first))
        tries = rows.mapInArrow(_tries(sent, max(round(features**0.5), 1), seed), _tries_schema(classes))
        splits = best_splits(tries, classes).toArrow().sort_by("node")
        sent.destroy()
        first = len(forest.feature)
        forest = _split(forest, splits, classes)
    return forest


def _mixed(counts: np.ndarray) -> np.ndarray:
    return (counts > 0).sum(axis=1) > 1


def _tries_schema(classes: int) -> str:
    return "node int, feature int, value double, class int, " + ", ".join(f"all{c} long" for c in range(classes))


def _tries(sent, one_in: int, seed: int):
    """The features that open nodes try, with the classes of the node's rows."""

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, first = sent.value
        is_open = _mixed(forest.counts)
        is_open[:first] = False
        for batch in batches:
            rows = SparseRows(batch["features"], batch["values"], forest.features)
            label = batch["class"].to_numpy()
            for place in forest.places(rows):
                at = np.flatnonzero(_tried(place, rows, one_in, seed))
                at = at[is_open[place[rows.owner[at]]]]
                owner = rows.owner[at]
                node = place[owner]
                columns = {
                    "node": node, "feature": rows.feature[at], "value": rows.value[at], "class": label[owner],
                    **{f"all{c}": counts[node] for c, counts in enumerate(forest.counts.T)},
                }
                yield pa.RecordBatch.from_pydict(columns)

    return tries


def best_splits(tries: DataFrame, classes: int) -> DataFrame:
    """The split of each node that leaves the least Gini impurity, if one lessens it.

    ``high0``, ``high1`` and so on count the rows of each class at or above ``value``.
    """
    every = [f"all{c}" for c in range(classes)]
    high = [f"high{c}" for c in range(classes)]
    by_value = tries.groupBy("node", "feature", "value", *every).agg(
        *[F.count_if(F.col("class") == c).alias(name) for c, name in enumerate(high)]
    )
    above = Window.partitionBy("node", "feature").orderBy(F.desc("value"))
    sides = by_value.select("node", "feature", "value", *every, *[F.sum(name).over(above).alias(name) for name in high])
    low = [F.col(a) - F.col(h) for a, h in zip(every, high)]
    purity = _purity([F.col(h) for h in high]) + _purity(low)
    gain = purity - _purity([F.col(a) for a in every])
    best = F.max(F.struct(gain.alias("gain"), "feature", "value", *high)).alias("best")
    return sides.where(sum(low) > 0).groupBy("node").agg(best).select("node", "best.*").where("gain > 1e-9")


def _purity(counts: list[Column]) -> Column:
    return sum(c.cast("double") * c for c in counts) / sum(counts)


def _split(forest: Forest, splits: pa.Table, classes: int) -> Forest:
    """Give each split node its two children."""
    node = splits["node"].to_numpy()
    low = len(forest.feature) + 2 * np.arange(len(node), dtype=np.int32)
    forest.feature[node] = splits["feature"].to_numpy()
    forest.threshold[node] = splits["value"].to_numpy()
    forest.low[node] = low
    high = np.array([splits[f"high{c}"].to_numpy() for c in range(classes)]).T
    children = np.stack([forest.counts[node] - high, high], axis=1).reshape(-1, classes)
    new = len(children)
    return Forest(
        forest.trees,
        forest.features,
        np.append(forest.feature, np.full(new, LEAF, np.int32)),
        np.append(forest.threshold, np.zeros(new)),
        np.append(forest.low, np.zeros(new, np.int32)),
        np.append(forest.counts, children, axis=0),
    )
