"""Streaming ingestion in two steps: land the topic, then store first posts.

The anti-join used by :mod:`posttone.streaming.ingest` re-reads every stored
id on each micro-batch.  Here the "already stored?" question is answered by
streaming state of a few bytes per id, so a micro-batch costs what its own
records cost:

1. :func:`start_landing_stream` parses and checks every record and appends
   it to a landing table partitioned by arrival date (a parquet file sink,
   exactly once).  Rejected records keep their raw bytes there, which makes
   the landing table the quarantine as well (:func:`landed_quarantine`).
2. :func:`start_posts_stream` reads the landing table as a stream.  Accepted
   records are aggregated per id, in update mode, into the least arrival key
   ``(broker_time, kpartition, koffset)`` and the first and last micro-batch
   time the id was seen.  Each micro-batch's output holds every id it
   touched; those first seen in this micro-batch are exactly the new ids, and
   their arrival key is their earliest record in the micro-batch.  Their
   records are read back from the landing table, pruned to the arrival dates
   of those records, enriched and appended under the batch id.  A replayed
   micro-batch is checked against its own batch folder only.

The state holds one small row per id ever stored (use the RocksDB state
store provider for large id sets); no post text is kept in state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from posttone.operators.enrich import enrich, prepare
from posttone.operators.parse import decode_value
from posttone.operators.scoring import Scorer
from posttone.plans.ingest import PARSED_FIELDS, lean_checked
from posttone.schemas import POST_COLUMNS, POSTS_SCHEMA
from posttone.sources.store import KeyedTable, now_utc, only_writer, path_exists, stamp_ingestion

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("landing_date", T.DateType()),
    ]
)

BATCHED_POSTS_SCHEMA = T.StructType(
    list(POSTS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())]
)


def start_landing_stream(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every checked record to the landing table, once."""
    landed = lean_checked(messages).withColumn("landing_date", F.to_date("broker_time"))
    return (
        landed.select(*LANDING_SCHEMA.fieldNames())
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("landing_date")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start(path)
    )


def landing_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected records of the landing table, each topic position once."""
    landed = spark.read.schema(LANDING_SCHEMA).parquet(path)
    return (
        landed.where(F.col("reject_reason").isNotNull())
        .select(
            "kpartition",
            "koffset",
            "broker_time",
            "reject_reason",
            decode_value(F.col("value")).alias("raw_value"),
        )
        .dropDuplicates(["kpartition", "koffset"])
    )


def batched_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, BATCHED_POSTS_SCHEMA, ("id",), partition_by=("batch_id",))


def read_batched_posts(table: KeyedTable) -> DataFrame:
    return table.read().select(*POST_COLUMNS)


def first_seen_per_id(landed: DataFrame) -> DataFrame:
    """Streaming per-id state: least arrival key, first and last batch time."""
    # The micro-batch's timestamp, as a column the aggregation can use.
    accepted = landed.where(F.col("reject_reason").isNull()).withColumn(
        "seen_at", F.current_timestamp()
    )
    return accepted.groupBy("id").agg(
        F.min(F.struct("broker_time", "kpartition", "koffset")).alias("first"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


WRITTEN_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("written", T.LongType())]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("started_at", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)
OBSERVED = "landed"
# One record of an id.
ARRIVAL_KEY = ["id", "broker_time", "kpartition", "koffset"]


class BatchLog:
    """A row of counts for each micro-batch, in a folder of its own.

    Adding one reads none of the others, so it costs the same however long a stream
    runs.  The first row of a micro-batch stays.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def add(self, row: tuple) -> None:
        """``row`` starts with the micro-batch's id."""
        folder = f"{self.path}/batch_id={row[0]}"
        with only_writer(self.spark, self.path):
            if not path_exists(self.spark, f"{folder}/_SUCCESS"):
                counts = self.spark.createDataFrame([row], self.schema).drop("batch_id")
                counts.coalesce(1).write.mode("append").parquet(folder)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows.dropDuplicates(["batch_id"]).select(*self.schema.names)


def written_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, WRITTEN_SCHEMA)


def progress_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, PROGRESS_SCHEMA)


def records_of(landed: DataFrame, new: DataFrame) -> DataFrame:
    """The landed record of each new id, given the arrival key of one record per id.

    What is left of an id are copies of that record.  They are dropped by the whole
    key, which the join has shuffled the records by.  Scoring by that key then
    needn't shuffle them again either.
    """
    found = landed.join(new, ARRIVAL_KEY, "left_semi")
    return found.select(*ARRIVAL_KEY, *PARSED_FIELDS[1:]).dropDuplicates(ARRIVAL_KEY)


def start_posts_stream(
    landed: DataFrame,
    landing_path: str,
    scorer: Scorer,
    posts: KeyedTable,
    checkpoint: str,
    trigger: dict | None = None,
    written: BatchLog | None = None,
) -> StreamingQuery:
    """Store each new id's earliest record, enriched, under its batch id.

    The landed records of each micro-batch are counted (read, accepted,
    rejected) as observed metrics of the query's progress; with ``written``,
    the number of posts each micro-batch stored is recorded there.
    """
    spark = landed.sparkSession
    counted = landed.observe(
        OBSERVED,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per id the micro-batch touched, used by several actions:
        # checkpoint it (shared folder) so the stateful plan runs once.
        stored = store_new(batch.checkpoint(eager=True), batch_id)
        if written is not None:
            written.add((int(batch_id), int(stored)))

    def store_new(touched: DataFrame, batch_id: int) -> int:
        batch_time = touched.agg(F.max("last_seen")).first()[0]
        if batch_time is None:
            return 0
        new = touched.where(F.col("first_seen") == F.lit(batch_time)).select(
            "id", "first.broker_time", "first.kpartition", "first.koffset"
        )
        span = new.agg(
            F.min("broker_time").alias("lo"),
            F.max("broker_time").alias("hi"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        if span["lo"] is None:
            return 0
        landed_then = (
            spark.read.schema(LANDING_SCHEMA)
            .parquet(landing_path)
            .where(
                F.col("landing_date").between(F.to_date(F.lit(span["lo"])), F.to_date(F.lit(span["hi"])))
                & F.col("reject_reason").isNull()
            )
        )
        # Read by the scorer, and by the join of the scores to the posts.
        ready = prepare(records_of(landed_then, new)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store(enrich(ready, ARRIVAL_KEY, scorer, prepared=True), batch_id)
        finally:
            ready.unpersist()
        return int(span["n"])

    def store(enriched: DataFrame, batch_id: int) -> None:
        rows = stamp_ingestion(posts.still_open(enriched), now_utc()).withColumn("batch_id", F.lit(int(batch_id)))
        folder = f"{posts.path}/batch_id={int(batch_id)}"
        if path_exists(spark, folder):
            done = spark.read.schema(POSTS_SCHEMA).parquet(folder).select("id")
            rows = rows.join(done, "id", "left_anti")
        rows.select(*BATCHED_POSTS_SCHEMA.fieldNames()).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(posts.path)

    return (
        first_seen_per_id(counted)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .foreachBatch(write)
        .start()
    )


def awaited_progress(query: StreamingQuery, every_seconds: float = 0.5) -> list[tuple]:
    """Waits for the query to end; returns the counts of all its micro-batches.

    Spark keeps only the latest progress reports, so they are read while the
    query runs, much more often than it can fill that list.
    """
    found: dict[int, tuple] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(every_seconds)
        found.update({row[0]: row for row in progress_rows(query)})
    return [found[batch] for batch in sorted(found)]


def progress_rows(query: StreamingQuery) -> list[tuple]:
    """Per-batch counts of landed records from the query's recent progress."""
    return [row for row in map(_progress_row, query.recentProgress) if row]


def _progress_row(progress: StreamingQueryProgress) -> tuple | None:
    observed = (progress.observedMetrics or {}).get(OBSERVED)
    if observed is None:
        return None
    seconds = (progress.durationMs or {}).get("triggerExecution", 0) / 1000.0
    counts = (int(observed[name]) for name in ("rows_read", "accepted", "rejected"))
    return (int(progress.batchId), progress.timestamp, float(seconds), *counts)


class _ProgressKeeper(StreamingQueryListener):
    def __init__(self, query: StreamingQuery, log: BatchLog):
        self.query_id = str(query.id)
        self.log = log

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        row = _progress_row(event.progress) if str(event.progress.id) == self.query_id else None
        if row:
            self.log.add(row)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.log.spark.streams.removeListener(self)


def keep_progress(query: StreamingQuery, log: BatchLog) -> None:
    """Store the counts of each micro-batch as it ends, for as long as the query runs.

    Spark reports progress a moment after a micro-batch, and after the last one
    maybe only when the query has ended.
    """
    log.spark.streams.addListener(_ProgressKeeper(query, log))
    for row in progress_rows(query):
        log.add(row)


def batch_metrics(progress: BatchLog, written: BatchLog) -> DataFrame:
    """Rows read, accepted, rejected and written per micro-batch, and rate."""
    joined = progress.read().join(written.read(), "batch_id", "left")
    rate = F.when(F.col("seconds") > 0, F.col("rows_read") / F.col("seconds")).otherwise(F.lit(0.0))
    return joined.select(
        "batch_id",
        "started_at",
        "seconds",
        "rows_read",
        "accepted",
        "rejected",
        F.coalesce(F.col("written"), F.lit(0)).cast("bigint").alias("written"),
        rate.alias("rows_per_second"),
    )
