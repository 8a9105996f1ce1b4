"""Append-only parquet tables with a unique key: posts and quarantine.

Writes are idempotent: rows whose key is already stored are dropped with a
left anti-join against the stored keys before appending, so a rerun, a
replayed micro-batch or a batch that failed half-way through its commit
appends exactly the missing rows.  The stored keys are the only part of the
table read per write (column pruning keeps the scan to one column).

Writers take turns: a lock held by threads of the application, and a lock
file beside the table for other applications, cover both the check of the
stored keys and the write.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.schemas import POST_COLUMNS, POSTS_SCHEMA, QUARANTINE_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, length) of a file or folder, to notice changes."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hadoop_path)
    return int(fs.getFileStatus(hadoop_path).getModificationTime()), int(summary.getLength())


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()
# Writers renew their lock files this often.  One that stays unchanged for the
# second time was left by an application that died.
LOCK_RENEWAL_SECONDS = 20.0
LOCK_EXPIRY_SECONDS = 120.0


@contextmanager
def only_writer(spark: SparkSession, path: str) -> Iterator[None]:
    """Hold the right to write to ``path``, waiting for other writers.

    A writer has a numbered lock file beside the table and renews it while it
    works.  The file of an application that died is left alone; once it has
    expired, the next writer takes the next number.
    """
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(path, threading.Lock())
    with lock:
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{path}.lock.*")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        since: dict[str, tuple[int, float]] = {}
        while True:
            found = {str(f.getPath().getName()): f.getModificationTime() for f in fs.globStatus(pattern) or ()}
            since = {
                name: since[name] if since.get(name, (None,))[0] == changed else (changed, time.monotonic())
                for name, changed in found.items()
            }
            if all(time.monotonic() - seen > LOCK_EXPIRY_SECONDS for _, seen in since.values()):
                number = max((int(name.rsplit(".", 1)[1]) for name in found), default=0) + 1
                file = jvm.org.apache.hadoop.fs.Path(f"{path}.lock.{number}")
                if _created(fs, file):
                    break
            time.sleep(0.5)
        done = threading.Event()
        renewal = threading.Thread(target=_renew, args=(fs, file, done), daemon=True)
        renewal.start()
        try:
            yield
        finally:
            done.set()
            renewal.join()
            fs.delete(file, False)


def _created(fs, file) -> bool:
    try:
        return bool(fs.createNewFile(file))
    except Py4JJavaError:
        if fs.exists(file):  # another writer was faster
            return False
        raise


def _renew(fs, file, done: threading.Event) -> None:
    while not done.wait(LOCK_RENEWAL_SECONDS):
        fs.create(file, True).close()


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class KeyedTable:
    """A parquet table where ``key`` columns identify rows; first write wins.

    Rows lie in the folder ``path`` until :meth:`replace` writes a new version
    beside it.  The newest version that was written whole is the one in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: tuple[str, ...],
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.partition_by = partition_by

    def exists(self) -> bool:
        """True once the folder exists (a first write has started)."""
        return path_exists(self.spark, self.path)

    def complete(self) -> bool:
        """True when the last write committed (Spark's ``_SUCCESS`` marker).

        A write that died half-way leaves no marker; appending the same rows
        again then adds exactly the missing ones.
        """
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def _versions(self) -> tuple[str, str]:
        """The folder in use, and a free one for the next version."""
        current, number = self.path, 1
        while path_exists(self.spark, folder := f"{self.path}.v{number}"):
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                current = folder
            number += 1
        return current, folder

    def read(self) -> DataFrame:
        """The stored rows; an empty table when nothing was written yet."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._versions()[0])

    def replace(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change`` of the stored rows in their place.

        Readers see the old rows until the new ones are written whole.
        """
        with only_writer(self.spark, self.path):
            if self.exists():
                rows = change(self.read()).select(*self.schema.fieldNames())
                self._writer(rows).parquet(self._versions()[1])

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Rows whose key is neither stored nor closed."""
        rows = self.still_open(rows)
        if not self.exists():
            return rows
        return rows.join(self.read().select(*self.key), list(self.key), "left_anti")

    def closed(self) -> KeyedTable:
        """Keys of deleted rows, which stay closed to later appends."""
        keys = T.StructType([self.schema[name] for name in self.key])
        return KeyedTable(self.spark, f"{self.path}.closed", keys, self.key)

    def still_open(self, rows: DataFrame) -> DataFrame:
        """Rows whose key is not closed."""
        closed = self.closed()
        return rows.join(closed.read(), list(self.key), "left_anti") if closed.exists() else rows

    def append_unseen(self, rows: DataFrame) -> int:
        """Append rows with unseen keys; returns how many were appended."""
        with only_writer(self.spark, self.path):
            return self._append(rows)

    def _append(self, rows: DataFrame) -> int:
        new = self.unseen(rows).select(*self.schema.fieldNames())
        seen = Observation()
        observed = new.observe(seen, F.count(F.lit(1)).alias("rows"))
        self._writer(observed).mode("append").parquet(self._versions()[0])
        return int(seen.get.get("rows", 0) or 0)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(*self.partition_by) if self.partition_by else rows.write


class LayeredTable:
    """A keyed table read as ``base`` plus ``top``; appends go to ``top``.

    Keys already in either layer count as stored, so an upsert run can add
    its rows to a layer of its own while the large base table is written
    once and only read afterwards.
    """

    def __init__(self, base: KeyedTable, top: KeyedTable):
        self.base = base
        self.top = top
        self.spark = top.spark
        self.schema = top.schema
        self.key = top.key

    def exists(self) -> bool:
        return self.base.exists() or self.top.exists()

    def unseen(self, rows: DataFrame) -> DataFrame:
        return self.top.unseen(self.base.unseen(rows))

    def append_unseen(self, rows: DataFrame) -> int:
        return self.top.append_unseen(self.base.unseen(rows))

    def read(self) -> DataFrame:
        return self.base.read().unionByName(self.top.read())


def posts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, POSTS_SCHEMA, ("id",))


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, QUARANTINE_SCHEMA, ("kpartition", "koffset"))


def stamp_ingestion(posts: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Set ``ingested_at`` to one value for the whole write."""
    when = at or now_utc()
    return posts.withColumn("ingested_at", F.lit(when).cast("timestamp")).select(
        *POST_COLUMNS
    )
