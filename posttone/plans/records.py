"""Per-record views of the topic: parsing, checks, timing and feed quality.

Records are identified by their topic position ``(kpartition, koffset)``;
a capture that read a record twice produces identical rows, counted once
wherever a view says "each distinct record".  Views first project the few
columns they need and only then drop copies, so the shuffle on topic
position moves small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttone.functions.time import format_event_time, parse_event_time
from posttone.operators.dedupe import first_arrivals
from posttone.operators.parse import ACCEPTED, checked_messages

POSITION = ["kpartition", "koffset"]


def checked(messages: DataFrame) -> DataFrame:
    return checked_messages(messages, keep=("broker_time",))


def parsed_view(messages: DataFrame) -> DataFrame:
    """Every record parsed into the flat wire fields, plus ``malformed``."""
    return checked(messages).select(
        *POSITION,
        "id",
        "text",
        "username",
        "timestamp",
        "like_count",
        "retweet_count",
        "malformed",
    )


def event_times(messages: DataFrame) -> DataFrame:
    """Every record's raw timestamp string and its parsed UTC instant."""
    return checked(messages).select(
        *POSITION,
        F.col("timestamp").alias("raw"),
        parse_event_time(F.col("timestamp")).alias("ts"),
    )


def reject_reasons(messages: DataFrame) -> DataFrame:
    return checked(messages).select(*POSITION, "id", "reject_reason")


def accepted_distinct(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted records, each topic position once, with ``columns``."""
    rows = checked(messages).where(F.col("reject_reason").isNull())
    return rows.select(*POSITION, *columns).dropDuplicates(POSITION)


def first_posts(messages: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the earliest-arriving accepted record per id."""
    rows = checked(messages).where(F.col("reject_reason").isNull())
    return first_arrivals(
        rows.select(
            *POSITION,
            "broker_time",
            "id",
            *columns,
        )
    )


def with_lateness(rows: DataFrame) -> DataFrame:
    """Add ``lateness_seconds`` = broker_time minus event time, microseconds kept."""
    micros = F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("ts"))
    return rows.withColumn("lateness_seconds", micros / 1_000_000.0)


def late_arrivals(messages: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Accepted records that reached the topic more than the threshold after
    their own event time."""
    rows = checked(messages).where(F.col("reject_reason").isNull()).select(
        *POSITION, "id", parse_event_time(F.col("timestamp")).alias("ts"), "broker_time"
    )
    # Copies of a record are equally late, so only late ones are deduplicated.
    late = with_lateness(rows.where(F.col("ts").isNotNull()))
    late = late.where(F.col("lateness_seconds") > threshold_seconds).dropDuplicates(POSITION)
    return late.select(
        *POSITION,
        "id",
        F.col("ts").alias("timestamp"),
        "broker_time",
        "lateness_seconds",
    )


def lateness_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Record count and approximate p50/p90/p99 of arrival delay, seconds."""
    rows = accepted_distinct(messages, ["broker_time", "timestamp"]).select(
        "broker_time", parse_event_time(F.col("timestamp")).alias("ts")
    )
    timed = with_lateness(rows.where(F.col("ts").isNotNull()))
    q = F.percentile_approx("lateness_seconds", [0.5, 0.9, 0.99], accuracy)
    return timed.agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "records",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def formatted_event_times(messages: DataFrame) -> DataFrame:
    """Accepted records with a valid event time, formatted for the wire."""
    rows = accepted_distinct(messages, ["timestamp"]).select(
        *POSITION, parse_event_time(F.col("timestamp")).alias("ts")
    )
    return rows.where(F.col("ts").isNotNull()).select(
        *POSITION, "ts", format_event_time(F.col("ts")).alias("formatted")
    )


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Distinct records per outcome, ``accepted`` or a reject reason."""
    outcomes = (
        checked(messages)
        .select(*POSITION, F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("outcome"))
        .dropDuplicates(POSITION)
    )
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    # A handful of outcome rows: the global window is a single tiny task.
    total = F.sum("records").over(Window.partitionBy())
    return counts.select("outcome", "records", (F.col("records") / total).alias("share"))


def post_texts(messages: DataFrame) -> DataFrame:
    """``id`` and ``text`` of each stored post (earliest accepted per id)."""
    return first_posts(messages, ["text"]).select("id", "text")


def reject_reasons_by_partition(messages: DataFrame) -> DataFrame:
    """Per topic partition and outcome: distinct records and their share of
    the partition, to find the producer or partition that sends bad input."""
    outcomes = (
        checked(messages)
        .select(*POSITION, F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("outcome"))
        .dropDuplicates(POSITION)
    )
    counts = outcomes.groupBy("kpartition", "outcome").agg(F.count(F.lit(1)).alias("records"))
    # At most a handful of outcomes per partition: a tiny window.
    total = F.sum("records").over(Window.partitionBy("kpartition"))
    return counts.select(
        "kpartition", "outcome", "records", (F.col("records") / total).alias("share")
    )


def ingest_throughput_by_hour(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per hour of broker time: distinct records read, accepted and rejected,
    and the stored posts whose first record arrived in that hour.

    ``stored`` holds the first-arrival hour of each stored post (see
    :func:`first_post_hours`).
    """
    hour = F.date_trunc("hour", F.col("broker_time"))
    outcomes = (
        checked(messages)
        .select(*POSITION, "broker_time", "reject_reason")
        .dropDuplicates(POSITION)
        .groupBy(hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        )
    )
    posts = stored.groupBy("hour").agg(F.count(F.lit(1)).alias("stored_posts"))
    return outcomes.join(posts, "hour", "left").select(
        "hour",
        "records",
        "accepted",
        "rejected",
        F.coalesce(F.col("stored_posts"), F.lit(0)).cast("bigint").alias("stored_posts"),
    )


def first_post_hours(messages: DataFrame) -> DataFrame:
    """``(id, hour)``: the broker hour of each stored post's first record."""
    firsts = first_posts(messages, []).select("id", "broker_time")
    return firsts.select("id", F.date_trunc("hour", F.col("broker_time")).alias("hour"))
