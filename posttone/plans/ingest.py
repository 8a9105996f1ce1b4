"""Ingestion: raw topic records to the stored posts table.

One function, :func:`ingest_messages`, serves the batch backfill, the
upsert of a new batch and every streaming micro-batch:

1. parse and check each record (narrow);
2. rejected records, one per topic position, go to the quarantine table;
3. accepted records collapse to the earliest arrival per id (one shuffle by
   id, combined map-side);
4. the surviving posts are cleaned, tokenized, scored and labelled; scoring
   reuses the id partitioning of step 3;
5. ids already stored are dropped (anti-join on stored ids) and the rest is
   appended with one ``ingested_at`` for the write.

Running it again on the same input appends nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from posttone.operators.dedupe import first_arrivals
from posttone.operators.enrich import enrich, prepare
from posttone.operators.parse import checked_messages, decode_value
from posttone.operators.scoring import Scorer
from posttone.sources.jdbc import PostsDatabase
from posttone.sources.store import KeyedTable, now_utc, stamp_ingestion

PARSED_FIELDS = ("id", "text", "username", "timestamp", "like_count", "retweet_count")


class RejectedRecord(Exception):
    """Raised in strict mode when a batch holds a rejected record."""


@dataclass
class IngestResult:
    read: int
    accepted: int
    rejected: int
    quarantined: int
    written: int


def checked_records(messages: DataFrame) -> DataFrame:
    """Parsed and checked records with arrival time and raw value kept."""
    return checked_messages(messages, keep=("broker_time", "value"))


def lean_checked(messages: DataFrame) -> DataFrame:
    """Checked records keeping raw bytes only where a reject needs them."""
    checked = checked_records(messages)
    keep_raw = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    return checked.withColumn("value", keep_raw)


def accepted_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNull())


def rejected_records(checked: DataFrame) -> DataFrame:
    """Rejected records, one row per topic position, with the raw value."""
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .select(
            "kpartition",
            "koffset",
            "broker_time",
            "reject_reason",
            decode_value(F.col("value")).alias("raw_value"),
        )
        .dropDuplicates(["kpartition", "koffset"])
    )


def first_posts(checked: DataFrame) -> DataFrame:
    """The earliest-arriving accepted record per id, parsed fields only."""
    accepted = accepted_records(checked).select(
        "kpartition", "koffset", "broker_time", *PARSED_FIELDS
    )
    return first_arrivals(accepted).drop("broker_time", "kpartition", "koffset")


def posts_to_store(checked: DataFrame, scorer: Scorer) -> DataFrame:
    """Enriched posts, one per id, chosen by earliest arrival."""
    return enrich(first_posts(checked), ["id"], scorer)


def ingest_messages(
    messages: DataFrame,
    scorer: Scorer,
    posts: KeyedTable | PostsDatabase,
    quarantine: KeyedTable,
    ingested_at: dt.datetime | None = None,
    strict: bool = False,
) -> IngestResult:
    """Quarantine rejects and append unseen posts; idempotent on rerun.

    An empty input writes nothing.
    """
    if messages.isEmpty():
        return IngestResult(0, 0, 0, 0, 0)
    # Parsed once, read by the quarantine write (which also counts every
    # record as it passes) and by the posts.
    checked = lean_checked(messages).persist(StorageLevel.MEMORY_AND_DISK)
    firsts = None
    try:
        if strict:
            first = checked.where(F.col("reject_reason").isNotNull()).select(
                "kpartition", "koffset", "reject_reason"
            ).first()
            if first is not None:
                raise RejectedRecord(
                    f"record {first['kpartition']}/{first['koffset']} rejected: "
                    f"{first['reject_reason']}"
                )
        seen = Observation()
        counted = checked.observe(
            seen,
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        )
        quarantined = quarantine.append_unseen(rejected_records(counted))
        counts = seen.get
        read, accepted = int(counts.get("read") or 0), int(counts.get("accepted") or 0)
        rejected = read - accepted
        written = 0
        if accepted:
            # The scorer and the posts it is joined back to both start from
            # the cleaned, deduplicated posts: keep them so the dedupe and
            # the cleaning run once.
            firsts = prepare(first_posts(checked)).persist(StorageLevel.MEMORY_AND_DISK)
            enriched = enrich(firsts, ["id"], scorer, prepared=True)
            written = posts.append_unseen(stamp_ingestion(enriched, ingested_at or now_utc()))
        return IngestResult(read, accepted, rejected, quarantined, written)
    finally:
        checked.unpersist()
        if firsts is not None:
            firsts.unpersist()


def new_posts(
    messages: DataFrame,
    scorer: Scorer,
    posts: KeyedTable,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """The rows an upsert of ``messages`` would append to ``posts``.

    Ids already stored are left out even when the new records carry a
    different post under them: the first write wins.
    """
    enriched = posts_to_store(checked_records(messages), scorer)
    return posts.unseen(stamp_ingestion(enriched, ingested_at or now_utc()))
