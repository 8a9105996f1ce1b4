"""Keep one post per id: the earliest to arrive.

Producers resend identical bytes, a capture may re-read records, and a
second producer run can reuse ids for different posts.  The stored table
keeps, for each id, the accepted record with the least
``(broker_time, kpartition, koffset)``.

The choice is a ``groupBy(id)`` with ``min`` over a struct whose leading
fields are the arrival order, so Spark combines map-side before the shuffle:
each input partition sends at most one row per id, and a hot id costs no
more than any other.  Identical re-read rows share the same arrival key and
so never change the winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("broker_time", "kpartition", "koffset")


def first_arrivals(
    records: DataFrame,
    key: str = "id",
    order: tuple[str, ...] = ARRIVAL_ORDER,
) -> DataFrame:
    """One row per ``key``: all columns of the record least by ``order``."""
    payload = [c for c in records.columns if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_first")
    return records.groupBy(key).agg(best).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *payload)]
    )


def dedupe_posts(accepted: DataFrame) -> DataFrame:
    """Earliest accepted record per id plus ``copies``, its distinct records.

    Copies are counted in two aggregation steps, first by
    ``(id, kpartition, koffset)`` and then by id, so that an id carried by a
    large share of all records is still spread over many tasks.
    """
    cols = accepted.select(
        "id", "kpartition", "koffset", "broker_time", "text", "username"
    )
    per_record = cols.groupBy("id", "kpartition", "koffset").agg(
        F.min(F.struct("broker_time", "text", "username")).alias("_r")
    )
    flat = per_record.select(
        "id",
        "kpartition",
        "koffset",
        F.col("_r.broker_time").alias("broker_time"),
        F.col("_r.text").alias("text"),
        F.col("_r.username").alias("username"),
    )
    best = F.min(
        F.struct("broker_time", "kpartition", "koffset", "text", "username")
    ).alias("_first")
    return flat.groupBy("id").agg(best, F.count(F.lit(1)).alias("copies")).select(
        "id",
        F.col("_first.kpartition").alias("kpartition"),
        F.col("_first.koffset").alias("koffset"),
        F.col("_first.broker_time").alias("broker_time"),
        F.col("_first.text").alias("text"),
        F.col("_first.username").alias("username"),
        "copies",
    )


def duplicate_post_ids(accepted: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct accepted records.

    ``distinct_values`` compares raw value bytes; ``conflicting`` is true when
    parsed text or username differ between any two records (nulls equal).
    The work is grouped first by ``(id, value)``, which spreads a hot id
    over tasks, then by id.
    """
    per_record = accepted.select(
        "id", "kpartition", "koffset", "broker_time", "value", "text", "username"
    ).dropDuplicates(["kpartition", "koffset"])
    content = F.struct("text", "username")
    by_value = per_record.groupBy("id", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(content).alias("lo"),
        F.max(content).alias("hi"),
        F.min("broker_time").alias("first_arrival"),
        F.max("broker_time").alias("last_arrival"),
    )
    per_id = by_value.groupBy("id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return per_id.where(F.col("copies") >= 2).select(
        "id",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"),
        "first_arrival",
        "last_arrival",
    )
