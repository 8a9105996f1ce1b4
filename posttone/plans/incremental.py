"""The stored posts of a topic that keeps growing.

A ledger holds, for each run and topic partition, how far the run has read.  The
next run reads only later records, so an update costs what has arrived.
The ledger is written last: a run that broke off is repeated from the same
positions, and appends only what is missing.  Stored posts never change.

Posts lie in folders by event date, so reports on a time range read only its
days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.operators.enrich import pack_tokens, unpack_tokens
from posttone.operators.scoring import Scorer
from posttone.plans.ingest import IngestResult, ingest_messages
from posttone.plans.layout import LAYOUT_SCHEMA, with_event_date
from posttone.schemas import POST_COLUMNS
from posttone.sources.store import KeyedTable, only_writer, quarantine_table

DATED_SCHEMA = T.StructType([*LAYOUT_SCHEMA.fields, T.StructField("run", T.IntegerType())])
LEDGER_SCHEMA = "run int, kpartition int, first_offset long, next_offset long"


class GrowingPosts:
    """Posts, quarantine and ledger of one topic, in folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = KeyedTable(spark, f"{path}/posts", DATED_SCHEMA, ("id",), ("event_date",))
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        schema = T.StructType.fromDDL(LEDGER_SCHEMA)
        self.ledger = KeyedTable(spark, f"{path}/ledger", schema, ("run", "kpartition"))

    def read(self) -> DataFrame:
        """The stored posts."""
        return self.table.read().select(*POST_COLUMNS)

    def ingest(self, messages: DataFrame, scorer: Scorer, at: dt.datetime | None = None) -> IngestResult:
        """Append the posts of records that no earlier run has read.

        A topic position never changes its record, so positions tell what is
        new.  Without new records nothing is written.
        """
        with only_writer(self.spark, self.path):
            ledger = self.ledger.read()
            run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
            known = ledger.groupBy("kpartition").agg(F.max("next_offset").alias("first_offset"))
            ends = messages.groupBy("kpartition").agg((F.max("koffset") + 1).alias("next_offset"))
            # One row for each topic partition.
            bounds = ends.join(known, "kpartition", "left").where("first_offset is null or next_offset > first_offset")
            rows = [(run, *r) for r in bounds.select("kpartition", "first_offset", "next_offset").collect()]
            if not rows:
                return IngestResult(0, 0, 0, 0, 0)
            bounds = self.spark.createDataFrame(rows, self.ledger.schema)
            new = messages.join(F.broadcast(bounds), "kpartition").where(
                (F.col("koffset") >= F.coalesce("first_offset", "koffset")) & (F.col("koffset") < F.col("next_offset"))
            )
            result = ingest_messages(new.select(*messages.columns), scorer, _Run(self.table, run), self.quarantine, at)
            self.ledger.append_unseen(bounds.coalesce(1))
            return result

    def merge_files(self) -> None:
        """Rewrite the small files of many runs as few large ones; rows stay as they are."""
        self.table.replace(_by_date)


class _Run:
    """Appends to the table with the run's number and the posts' event dates."""

    def __init__(self, table: KeyedTable, run: int):
        self.table = table
        self.run = run

    def append_unseen(self, posts: DataFrame) -> int:
        dated = with_event_date(self.table.unseen(posts)).withColumn("run", F.lit(self.run))
        return self.table.append_unseen(_by_date(dated))


def _by_date(posts: DataFrame) -> DataFrame:
    """Few files for each date, ordered for the reports; adaptive execution splits
    a day with very many posts."""
    packed = pack_tokens(posts).hint("rebalance", "event_date")
    return unpack_tokens(packed.sortWithinPartitions("event_date", "label", "timestamp"))


def before(messages: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """What a reader meets at ``cutoff``: in each topic partition, the records
    below the first one that arrived then or later."""
    later = messages.where(F.col("broker_time") >= F.lit(cutoff)).groupBy("kpartition").agg(F.min("koffset").alias("stop"))
    return messages.join(F.broadcast(later), "kpartition", "left").where("stop is null or koffset < stop").drop("stop")
