"""The prefix tree of conversations: which openings they share, and what that saves.

Each distinct sequence of first turns is a node, named by a digest of 128 bits.
Nodes are enumerated by grouping these digests.  Nodes with very many rows,
and the root, form the top of the tree; their number is bounded.  Everything
below is cut into subtrees, which go whole to shards.  A shard gives its
nodes the slots of a minimal perfect hash, keeps its figures in flat arrays by
slot, and adds them up through an array of parent slots, deepest nodes first.
The top takes the sums of the subtrees and is added up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttone.llm.perfect_hash import PerfectHash
from posttone.llm.tables import kept
from posttone.llm.words import WORD

# Nodes that one shard is sized for, rows from which a node belongs to the top,
# and the most nodes there, the root aside.
SHARD_NODES = 500_000
TOP_ROWS = 10_000
TOP_NODES = 100_000

EMPTY_DIGEST = hashlib.sha256().hexdigest()
NODE = "a long, b long, up_a long, up_b long, depth long, conv_id long, n_convs long, words long"
SUMS = "children long, leaves long, saved long"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, content, words`` of each turn, for ``prefix_trie``.

    Turns are numbered from 1 by ``turn``, null first; those with the same number
    follow each other by a digest.  ``content`` is the digest of role and text
    (null: empty), and ``words`` the text's number of words.  Rows with a null
    ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    return (
        conversations.where("conv_id is not null")
        .select("conv_id", "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
        .select("conv_id", F.row_number().over(order).alias("position"), "content", "words")
    )


def prefix_trie(turns: DataFrame, top_rows: int = TOP_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (a long), ``position``, ``content`` and ``words``.
    A row with a null ``content`` adds a conversation but no turn.  Returns

    - ``conv_id`` (the smallest conversation that starts with the node's turns)
      and ``depth``, which name the node, and ``parent_conv_id``;
    - ``n_convs``, the conversations that start so, and ``n_children``;
    - ``n_leaves``, the nodes without children below it, or itself;
    - ``saved_tokens``: the words of last turns that need not be stored again, over the subtree;
    - ``ends_sha256``: a digest of the conversations that end there, ascending
      and joined by commas.

    Repeated turns count as further turns.  No rows give no nodes.
    """
    path = Window.partitionBy("conv_id").orderBy("position", "content")
    steps = turns.where("content is not null").withColumn("depth", F.row_number().over(path).cast("long"))
    for seed, half in enumerate(("a", "b")):
        # Differs with the turn's place, so the sum of a path names its order too.
        own = F.xxhash64(F.lit(seed), "depth", "content")
        steps = steps.withColumn(f"own_{half}", own).withColumn(
            half, F.bit_xor(f"own_{half}").over(path.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    zero = F.lit(0).cast("long")
    steps = kept(
        steps.select(
            "conv_id", "depth", "a", "b",
            F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
            F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"),
            "words", F.lead("depth").over(path).isNull().alias("ends"),
        ).unionByName(
            turns.groupBy("conv_id").agg((F.count("content") == 0).alias("ends")).select(
                "conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"),
                F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"), zero.alias("words"), "ends",
            )
        )
    )
    # So many rows or more can have at most TOP_NODES nodes.
    least = max(top_rows, steps.count() // TOP_NODES)
    top = steps.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("depth").alias("depth"))
    top = top.where((F.col("n") > least) | (F.col("depth") == 0)).select("a", "b", F.lit(True).alias("top"))
    below = F.when(F.col("top").isNull(), F.struct("depth", "a", "b"))
    nodes = kept(
        steps.join(F.broadcast(top), ["a", "b"], "left")
        .withColumn("subtree", F.min(below).over(Window.partitionBy("conv_id")))
        .groupBy("a", "b")
        .agg(
            *(F.min(name).alias(name) for name in ("up_a", "up_b", "depth", "conv_id")),
            F.count("*").alias("n_convs"), F.min("words").alias("words"),
            F.min(F.when(F.col("top").isNull(), F.xxhash64("subtree"))).alias("subtree"),
        )
    )
    columns = ["a", "b", "up_a", "up_b", "depth", "conv_id", "n_convs", "words"]
    none = [zero.alias(name) for name in ("children", "leaves", "saved")]
    shards = nodes.count() // SHARD_NODES + 1
    lower = kept(
        nodes.where("subtree is not null")
        .select(*columns, *none, F.pmod("subtree", F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(lambda t: _added_up(t), f"{NODE}, parent long, {SUMS}")
    )
    carried = lower.where("parent is null").groupBy("up_a", "up_b").agg(
        F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    ).withColumnsRenamed({"up_a": "a", "up_b": "b"})
    upper = kept(
        nodes.where("subtree is null").select(*columns)
        .join(carried, ["a", "b"], "left").na.fill(0, ["children", "leaves", "saved"])
        .groupBy(F.lit(0).alias("shard"))
        .applyInArrow(lambda t: _added_up(t), f"{NODE}, parent long, {SUMS}")
    )
    above = upper.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("above"))
    lower = lower.join(F.broadcast(above), ["up_a", "up_b"], "left").withColumn("parent", F.coalesce("parent", "above"))
    ends = _end_digests(steps.where("ends").select("a", "b", "conv_id"))
    return (
        lower.drop("above").unionByName(upper)
        .join(ends, ["a", "b"], "left")
        .select(
            "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
        )
    )


def _added_up(table: pa.Table) -> pa.Table:
    """Children, leaves and saved words of each node, summed over its subtree in this table.

    The table's own sums are those of subtrees that hang on its nodes.
    """
    column = {name: table.column(name).to_numpy() for name in table.column_names if not name.startswith("up_")}
    keys = np.column_stack([column["a"], column["b"]]).view(np.uint64)
    table_of = PerfectHash(keys)
    slot = table_of.find(keys)
    row = np.empty(len(slot), np.int64)
    row[slot] = np.arange(len(slot))
    by_slot = {name: values[row] for name, values in column.items()}
    ups = np.column_stack([table.column(n).combine_chunks().fill_null(0).to_numpy() for n in ("up_a", "up_b")])
    parent = table_of.find(ups.view(np.uint64)[row])
    parent[by_slot["depth"] == 0] = -1
    inner = np.flatnonzero(parent >= 0)
    children = by_slot["children"] + np.bincount(parent[inner], minlength=len(row))
    leaves = by_slot["leaves"] + (children == 0)
    saved = by_slot["saved"] + (by_slot["n_convs"] - 1) * by_slot["words"]
    deepest = inner[np.argsort(-by_slot["depth"][inner], kind="stable")]
    levels = np.flatnonzero(np.diff(by_slot["depth"][deepest])) + 1
    for level in np.split(deepest, levels):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(by_slot["conv_id"][parent], mask=parent < 0)
    out = {name.split()[0]: table.column(name.split()[0]).take(pa.array(row)) for name in NODE.split(", ")}
    return pa.table(out | {"parent": above, "children": children, "leaves": leaves, "saved": saved})


def _end_digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the digest of each node's conversations in order.

    Their numbers are written out in ranges, so that a node where very many
    conversations end comes as few long pieces to the task that reads them all.
    """
    order = ["a", "b", "conv_id"]
    listed = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _listed, "a long, b long, conv_id long, ids binary"
    )
    return listed.repartition("a", "b").sortWithinPartitions(*order).mapInArrow(
        _hashed, "a long, b long, ends_sha256 string"
    )


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Each node of a sorted batch, with its first row and the one after its last."""
    a, b = (batch.column(name).to_numpy() for name in ("a", "b"))
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
    yield from zip(zip(a[first].tolist(), b[first].tolist()), first.tolist(), [*first[1:].tolist(), len(a)])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        rows = [(*node, ids[lo], ",".join(map(str, ids[lo:hi])).encode()) for node, lo, hi in _runs(batch)]
        yield _batch(rows, {"a": pa.int64(), "b": pa.int64(), "conv_id": pa.int64(), "ids": pa.binary()})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    open_node, digest = None, None
    for batch in batches:
        pieces, done = batch.column("ids"), []
        for node, lo, hi in _runs(batch):
            if node != open_node:
                if open_node:
                    done.append((*open_node, digest.hexdigest()))
                open_node, digest, comma = node, hashlib.sha256(), b""
            for piece in range(lo, hi):
                digest.update(comma + pieces[piece].as_py())
                comma = b","
        yield _batch(done, kinds)
    if open_node:
        yield _batch([(*open_node, digest.hexdigest())], kinds)


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
