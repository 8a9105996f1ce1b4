"""Session settings and the shared work folder.

Jobs that write tables (the stored posts, the quarantine, saved models,
exports) put them under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor sees the same files and a
lost executor never takes written data with it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for parsing and windows,
# adaptive execution for skew and partition sizing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (per-id state of the ingestion stream, open windows of
    # the dashboards) lives in RocksDB on executor disk, not in JVM memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "posttone",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the cluster, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """The folder jobs write under.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder
    of this application under the session's warehouse directory, so that
    separate applications never share (and race on) the same outputs.
    """
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/posttone-work/{spark.sparkContext.applicationId}"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_root(spark), "posttone", *parts])


def dataset_key(*paths: str) -> str:
    """A short stable name for a set of input paths, for output folders."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:16]


def run_id() -> str:
    """A fresh name for one run's output folder."""
    return uuid.uuid4().hex[:12]
