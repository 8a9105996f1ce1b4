"""Live views over the stored posts table, read as a stream.

* :func:`start_live_summary` keeps the per-label summary current: a
  complete-mode aggregation whose every micro-batch appends the full summary
  under its batch id to a versioned table (a replayed batch rewrites
  nothing), and readers take the latest version.
* :func:`start_windowed_summary` counts posts and sums polarity per hourly
  event-time window and label, with a watermark bounding late posts, and
  emits windows once the watermark closes them (append mode, file sink).
  :func:`windowed_result` reads the closed windows and, for a stream that
  has stopped, the windows still open in its state store.

Polarity is summed as integer 1e-4 units, so averages are exact and equal
the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posttone.functions.labels import scaled
from posttone.plans.reports import POLARITY_DECIMALS
from posttone.functions.labels import exact_mean
from posttone.schemas import POSTS_SCHEMA
from posttone.sources.store import KeyedTable, path_exists

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("pol_sum", T.LongType()),
    ]
)


def posts_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = POSTS_SCHEMA,
) -> DataFrame:
    """The stored posts folder read as a stream, in write order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _finish(total: F.Column, pol_sum: F.Column) -> F.Column:
    return exact_mean(pol_sum, total, POLARITY_DECIMALS, POLARITY_DECIMALS)


def start_live_summary(
    posts: DataFrame, summary: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    agg = posts.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(scaled(F.col("polarity"), POLARITY_DECIMALS)).alias("pol_sum"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
            "label",
            F.col("total").cast("bigint").alias("total"),
            F.col("pol_sum").cast("bigint").alias("pol_sum"),
        )
        summary.append_unseen(rows)

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .foreachBatch(write)
        .start()
    )


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SUMMARY_SCHEMA, ("batch_id", "label"))


def latest_summary(summary: KeyedTable) -> DataFrame:
    """The summary written by the most recent micro-batch."""
    versions = summary.read()
    latest = versions.agg(F.max("batch_id").alias("batch_id"))
    current = versions.join(latest, "batch_id")
    return current.select("label", "total", _finish(F.col("total"), F.col("pol_sum")).alias("avg_polarity"))


def start_windowed_summary(
    posts: DataFrame,
    output: str,
    checkpoint: str,
    width: str = "1 hour",
    delay: str = "7 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    timed = posts.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    agg = timed.groupBy(F.window("timestamp", width).alias("window"), "label").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(scaled(F.col("polarity"), POLARITY_DECIMALS)).alias("sum"),
    )
    return (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start(output)
    )


def _windows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "label",
        F.col("count").alias("total"),
        _finish(F.col("count"), F.col("sum")).alias("avg_polarity"),
    )


def windowed_result(spark: SparkSession, output: str, checkpoint: str, include_open: bool = True) -> DataFrame:
    """Closed windows from the sink, plus open ones from the state store.

    The state store holds each open window's running count and polarity sum;
    reading it after the stream stops gives the windows the watermark has not
    closed yet.  A window is in exactly one of the two places.
    """
    closed = _windows(spark.read.parquet(output)) if path_exists(spark, output) else None
    if not include_open:
        return closed
    state = spark.read.format("statestore").load(checkpoint)
    open_windows = _windows(state.select("key.window", "key.label", "value.count", "value.sum"))
    return open_windows if closed is None else closed.unionByName(open_windows)
