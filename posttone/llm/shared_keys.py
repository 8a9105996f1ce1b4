"""Which 64-bit keys of a corpus occur more than once, as a filter that every task can hold."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from posttone.llm.tables import packed, unpacked

COUNTS = "task int, keys binary, uses binary"
# Bits for each shared key, and bytes of the whole filter at most.
KEY_BITS = 10
MOST_BYTES = 1 << 26


@dataclass
class SharedKeys:
    """``bits``: each task's part of the filter, from the bit ``starts`` on, ``sizes`` long;
    ``common``: the very common keys, sorted; ``uses``: how often shared keys occur in all."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    common: np.ndarray
    uses: int = 0

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that occur once."""
        task = _task_of(keys, len(self.sizes))
        place = self.starts[task] + _place(keys, self.sizes[task])
        return (self.bits[place >> 3] << (place & 7).astype(np.uint8)) & 128 > 0


def key_counts(keys: np.ndarray, uses: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Sorted distinct keys and how often they occur, dealt to the tasks that add them up."""
    names, first = np.unique(_task_of(keys, tasks), return_index=True)
    sizes = np.diff(np.append(first, len(keys)))
    uses = np.minimum(uses, 0xFFFF).astype(np.uint16)
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), packed(keys, sizes), packed(uses, sizes)], ["task", "keys", "uses"]
    )


def shared_keys(counts: DataFrame, tasks: int, common: int) -> SharedKeys:
    """The keys that occur more than once, from rows of ``key_counts``.

    ``common``: from how many uses on a key counts as very common.  The filter
    grows with the shared keys up to MOST_BYTES; from there on it lets more other
    keys pass.
    """
    rows = counts.groupBy("task").applyInArrow(
        lambda t: _task_filter(t, 8 * (MOST_BYTES // tasks), common), "task int, bits binary, common binary, uses long"
    ).collect()
    parts = {row.task: np.frombuffer(row.bits, np.uint8) for row in rows}
    bits = [parts.get(task, np.zeros(1, np.uint8)) for task in range(tasks)]
    sizes = np.array([8 * len(b) for b in bits])
    often = [np.frombuffer(row.common, np.uint64) for row in rows]
    often = np.sort(np.concatenate([np.empty(0, np.uint64), *often]))
    return SharedKeys(np.concatenate(bits), np.cumsum(sizes) - sizes, sizes, often, sum(row.uses for row in rows))


def _task_of(keys: np.ndarray, tasks: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)).astype(np.int64)


def _place(keys: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64) % sizes


def _task_filter(table: pa.Table, most: int, common: int) -> pa.Table:
    keys, _ = unpacked(table.column("keys"), "uint64")
    uses = unpacked(table.column("uses"), "uint16")[0].astype(np.int64)
    order = np.argsort(keys)
    keys, uses = keys[order], uses[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    total = np.add.reduceat(uses, first) if len(keys) else uses
    shared = keys[first[total > 1]]
    size = max(8, min(KEY_BITS * len(shared), most)) // 8 * 8
    bits = np.zeros(size, bool)
    bits[_place(shared, size)] = True
    return pa.table(
        {
            "task": pa.array([table.column("task")[0].as_py()], pa.int32()),
            "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
            "common": pa.array([keys[first[total >= common]].tobytes()], pa.binary()),
            "uses": pa.array([int(total[total > 1].sum())]),
        }
    )
