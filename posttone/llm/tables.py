"""What the operators share: reading tables, cutting lineage, packed columns."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttone.session import checkpoint_dir, run_id, work_dir, work_root

# Texts are worked on in pieces of about this many bytes, which bounds the
# temporary arrays of a task whatever the size of its partition.
PIECE_BYTES = 1 << 20
# Size of the largest filter of ids that is sent to every executor.
FILTER_BYTES = 1 << 26
# Rows that go to a Python worker at a time.
BATCH_ROWS = 500


def use_small_batches(spark: SparkSession) -> None:
    """Sends few rows at a time to Python workers, from now on in this session.

    Spark sends 10,000, which for whole texts takes hundreds of MB of an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Every executor can read the copy, so a lost executor costs no
    recomputation.  A session without a checkpoint folder gets one below
    its warehouse folder.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(work_root(spark))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a compressed table and read back.

    Takes less disk than ``kept`` where rows hold long binary values.
    """
    path = work_dir(df.sparkSession, "tables", run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, weight: str = "1", most: int = 1_000_000) -> DataFrame:
    """``df`` computed once, and marked for broadcast if the sum of ``weight``,
    its number of values, is at most ``most``.  A larger one joins by shuffle."""
    df = kept(df)
    total = df.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(df) if total <= most else df


def left_join_few(rows: DataFrame, few: DataFrame, key: str, few_key: str) -> DataFrame:
    """``rows`` left-joined with ``few``, which has partners for a part of them.

    Only rows that may have a partner are shuffled, by a filter of the ids in
    ``few``; the others pass straight through.  ``rows`` is read twice.  The filter
    takes 16 bits an id up to FILTER_BYTES, and lets more rows pass from there
    on.  ``few_key`` is dropped.
    """
    few = kept(few)
    size = 8 * min(max(2 * few.count(), 1 << 10), FILTER_BYTES)
    block = 1 << 20
    found = (
        few.select(_filter_place(few_key, size).alias("place"))
        .groupBy(F.expr(f"place div {block}").alias("block"))
        .applyInArrow(lambda t: _filter_block(t, block), "block long, bits binary")
        .collect()
    )
    bits = np.zeros(-(-size // block) * block // 8, np.uint8)
    for row in found:
        bits[row.block * block // 8 : (row.block + 1) * block // 8] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_match(places: pd.Series) -> pd.Series:
        places = places.to_numpy()
        return pd.Series((shared.value[places >> 3] << (places & 7).astype(np.uint8)) & 128 > 0)

    maybe = may_match(_filter_place(key, size))
    matched = rows.where(maybe).join(few, F.col(key) == F.col(few_key), "left").drop(few_key)
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != few_key]
    return matched.unionByName(rows.where(~maybe).select("*", *absent))


def _filter_place(key: str, size: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size))


def _filter_block(table: pa.Table, block: int) -> pa.Table:
    bits = np.zeros(block, bool)
    bits[table.column("place").to_numpy() % block] = True
    return pa.table({"block": [table.column("place")[0].as_py() // block], "bits": [np.packbits(bits).tobytes()]})


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total bytes of a text column, to choose numbers of groups by."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def filter_bytes(text_size: int) -> int:
    """Size of a filter of hashes that occur in so many bytes of text: one bit
    for each 50 bytes, 64 MB at most."""
    return int(min(max(text_size // 400, 1 << 17), 1 << 26))


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``size`` bytes of ``column``.

    A single longer text makes a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)
    release_memory()


def release_memory() -> None:
    """Gives free memory of this process back to the system.

    Python workers serve many tasks, and would keep what the largest one needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)


def packed(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of ``values`` as binary cells, one for each length."""
    width = values.dtype.itemsize
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * width
    data = pa.py_buffer(np.ascontiguousarray(values))
    offsets = pa.py_buffer(ends.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def unpacked(column: pa.Array | pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in row order, and each row's number of them."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values, lengths = [np.empty(0, dtype)], [np.empty(0, np.int64)]
    width = np.dtype(dtype).itemsize
    for chunk in chunks:
        wide = pa.types.is_large_binary(chunk.type)
        ends = np.frombuffer(chunk.buffers()[1], np.int64 if wide else np.int32)
        ends = ends[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        if len(chunk) and ends[-1] > ends[0]:
            part = np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0] : ends[-1]]
            values.append(part.view(dtype) if ends[0] % width == 0 else part.copy().view(dtype))
        lengths.append(np.diff(ends) // width)
    return np.concatenate(values), np.concatenate(lengths)


def firsts(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts, given their lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    start = firsts(lengths)
    return total[start + lengths] - total[start]


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after another."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - firsts(lengths), lengths)
