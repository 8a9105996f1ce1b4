"""Token ids of documents packed into the rows of matrices for training.

Documents longer than a row are cut into pieces that together hold all ids.
Pieces are packed largest first, each into the row that it fills best; a segment
tree over free room finds that row.  Packing happens within a task, on a bounded
number of ids at a time, so the ids never move between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.tables import pieces
from posttone.llm.tokens import token_ids

# Ids packed together, and rows of one matrix.
TASK_IDS = 4_000_000
MATRIX_ROWS = 128


class RoomTree:
    """Rows by free room; finds the least room that is enough."""

    def __init__(self, width: int):
        self.size = 1 << width.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.size
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, room: int) -> tuple[int, int] | None:
        """Removes and returns a row with the least free room of ``room`` or more."""
        at = room + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at + (not self.count[2 * at])
        found = at - self.size
        while at:
            self.count[at] -= 1
            at >>= 1
        return found, self.rows[found].pop()


def pack_rows(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Best-fit decreasing: the items of each row."""
    tree, rows = RoomTree(width), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        room, row = tree.take(length) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > length:
            tree.put(room - length, row)
    return rows


def token_matrices(
    docs: DataFrame,
    ranks_path: str,
    width: int = 2048,
    end_id: int = 50256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per matrix of up to 128 packed rows.

    ``matrix``: its number; ``rows``; ``ids``: rows x ``width`` little-endian ids
    of 16 bits, padded with ``end_id``; ``lengths``: cumulative segment lengths,
    from 0; ``resets``: the cell of the matrix at which each segment starts and
    positions count from 0 again; ``doc_ids`` and ``doc_starts``: each segment's
    document and how many of its ids come before.  A document's ids are those of
    its text (null: none) and ``end_id``.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(
        lambda b: _matrices(b, ranks_path, width, end_id),
        "matrix long, rows int, ids binary, lengths array<int>, resets array<int>,"
        " doc_ids array<long>, doc_starts array<long>",
    )


def documents_of(matrices: DataFrame, width: int = 2048) -> DataFrame:
    """``doc_id, start, ids``: the segments of the matrices, read back."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u2").astype(np.int32)
                sizes = np.diff(row["lengths"]).tolist()
                cut = [ids[at : at + size] for at, size in zip(row["resets"], sizes)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(row["doc_starts"], pa.int64()),
                        "ids": pa.array(cut, pa.list_(pa.int32())),
                    }
                )

    return matrices.mapInArrow(segments, "doc_id long, start long, ids array<int>")


def _matrices(
    batches: Iterator[pa.RecordBatch], ranks_path: str, width: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[int | None, int, np.ndarray]] = []
    size, number = 0, TaskContext.get().partitionId() << 32
    for batch in pieces(batches, "text"):
        for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), ranks_path, end_id)):
            waiting += [(doc, start, ids[start : start + width]) for start in range(0, len(ids), width)]
            size += len(ids)
        if size >= TASK_IDS:
            for out in _filled(waiting, width, end_id, number):
                yield out
                number += 1
            waiting, size = [], 0
    yield from _filled(waiting, width, end_id, number)


def _filled(waiting: list, width: int, end_id: int, number: int) -> Iterator[pa.RecordBatch]:
    rows = pack_rows(np.array([len(ids) for _, _, ids in waiting], np.int64), width)
    for first in range(0, len(rows), MATRIX_ROWS):
        own = rows[first : first + MATRIX_ROWS]
        matrix = np.full((len(own), width), end_id, "<u2")
        sizes, resets, docs, starts = [0], [], [], []
        for r, items in enumerate(own):
            at = 0
            for item in items:
                doc, start, ids = waiting[item]
                matrix[r, at : at + len(ids)] = ids
                sizes.append(len(ids))
                resets.append(r * width + at)
                docs.append(doc)
                starts.append(start)
                at += len(ids)
        cells = [number + first // MATRIX_ROWS, len(own), matrix.tobytes(), np.cumsum(sizes), resets, docs, starts]
        numbers = [pa.list_(pa.int32())] * 2 + [pa.list_(pa.int64())] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(cells, [pa.int64(), pa.int32(), pa.binary(), *numbers])],
            ["matrix", "rows", "ids", "lengths", "resets", "doc_ids", "doc_starts"],
        )
