"""Capped streams: keep the first ``n`` posts by arrival, then stop.

Each micro-batch drops posts already kept (a reconnecting client redelivers
them), keeps each post's first delivery, and appends the earliest of the
rest up to the remaining quota; the quota is read from the kept table, so a
replayed batch or a restart keeps the count right.  :func:`run_until_full`
stops the query once the table holds ``n`` posts.

With micro-batches in arrival order, the kept posts are the same first
``n`` a batch cap over all posts would keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posttone.sources.store import KeyedTable


def kept_count(kept: KeyedTable) -> int:
    return kept.read().count() if kept.exists() else 0


def start_capped_stream(
    posts: DataFrame,
    kept: KeyedTable,
    n: int,
    checkpoint: str,
    order: tuple[str, ...] = ("received_at", "id"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the first ``n`` posts of a stream of ``(id, received_at, ...)``."""
    payload = [c for c in kept.schema.fieldNames() if c not in ("id",)]

    def write(batch: DataFrame, batch_id: int) -> None:
        room = n - kept_count(kept)
        if room <= 0:
            return
        first = F.min(F.struct(*[F.col(c) for c in payload])).alias("_f")
        firsts = kept.unseen(batch).groupBy("id").agg(first).select("id", "_f.*")
        kept.append_unseen(firsts.orderBy(*order).limit(room))

    return (
        posts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .foreachBatch(write)
        .start()
    )


def run_until_full(query: StreamingQuery, kept: KeyedTable, n: int, poll_seconds: float = 1.0) -> None:
    """Wait for the query; stop it as soon as ``n`` posts are kept."""
    while query.isActive:
        if kept_count(kept) >= n:
            query.stop()
            break
        query.awaitTermination(poll_seconds)
