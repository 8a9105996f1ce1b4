"""Physical layouts and exports of the stored posts table.

:func:`write_layout` partitions files by ``event_date`` (the UTC date of the
post's own time; null times go to the null partition) and orders rows by
label, then time, within each file.  Readers filtering on time then touch
only matching date folders, and label filters skip row groups by their
min/max statistics.

Rows are range-partitioned on ``(event_date, label, timestamp)`` before
the write, so a day holding a large share of posts is split across several
tasks instead of landing in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.schemas import POSTS_SCHEMA

LAYOUT_SCHEMA = T.StructType(
    list(POSTS_SCHEMA.fields) + [T.StructField("event_date", T.DateType())]
)


def with_event_date(posts: DataFrame) -> DataFrame:
    return posts.withColumn("event_date", F.to_date(F.col("timestamp")))


def write_layout(posts: DataFrame, path: str, partitions: int | None = None) -> None:
    dated = with_event_date(posts)
    n = partitions or dated.sparkSession.sparkContext.defaultParallelism
    ordered = dated.repartitionByRange(n, "event_date", "label", "timestamp").sortWithinPartitions(
        "event_date", "label", "timestamp"
    )
    ordered.write.mode("errorifexists").partitionBy("event_date").parquet(path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path)


def time_range_on_layout(layout: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Posts with ``lo <= timestamp < hi``, pruning date partitions first."""
    lo_day = F.to_date(F.lit(lo).cast("timestamp"))
    hi_day = F.to_date(F.lit(hi).cast("timestamp"))
    ts = F.col("timestamp")
    return layout.where(
        (F.col("event_date") >= lo_day)
        & (F.col("event_date") <= hi_day)
        & (ts >= F.lit(lo))
        & (ts < F.lit(hi))
    )
