"""Incidents: runs of negative posts about a tracked topic, kept up to date live.

A complaint belongs to the incident of the one before it when it comes at most
``gap`` later.  Posts may be late by any time, and may join two incidents.

Time is cut into slots as long as the gap, so all complaints of a slot belong to one
incident.  Each micro-batch

1. stores its complaints, counted by rule, slot and author, in folders by day;
2. merges its slots with the known incidents to find those that grow;
3. counts only these again, from the days they cover, and stores them as new rows.

An incident only ever grows, so a row that lies within another one is out of date, and
readers skip it.  A repeated micro-batch writes the same rows again, which are
skipped as well.

No step needs more rows of a rule in one task than it has slots and stored
incidents: posts and authors are counted by slot and author first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posttone.functions.labels import NEGATIVE
from posttone.operators.tracking import rule_keywords, track_keywords
from posttone.plans.reports import avg_polarity, polarity_count, polarity_sum
from posttone.sources.store import KeyedTable

COMPLAINTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("ended", T.TimestampType()),
        T.StructField("posts", T.LongType()),
        T.StructField("_pol_sum", T.LongType()),
        T.StructField("_pol_n", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("ended", T.TimestampType()),
        T.StructField("posts", T.LongType()),
        T.StructField("authors", T.LongType()),
        T.StructField("_pol_sum", T.LongType()),
        T.StructField("_pol_n", T.LongType()),
    ]
)
HOUR = dt.timedelta(hours=1)


def complaints_table(spark: SparkSession, folder: str) -> KeyedTable:
    key = ("batch_id", "rule_id", "slot", "username")
    return KeyedTable(spark, f"{folder}/complaints", COMPLAINTS_SCHEMA, key, ("day",))


def incidents_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/incidents", INCIDENTS_SCHEMA, ("batch_id", "rule_id", "started"))


def start_incident_stream(
    posts: DataFrame, rules: DataFrame, folder: str, gap: dt.timedelta = HOUR, trigger: dict | None = None
) -> StreamingQuery:
    """Follow a stream of stored posts; ``folder`` keeps the tables and the checkpoint.

    The gap of a folder can't be changed later.
    """
    spark = posts.sparkSession
    complaints, incidents = complaints_table(spark, folder), incidents_table(spark, folder)
    micros = gap // dt.timedelta(microseconds=1)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _by_author(batch, rules, micros).withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint()
        _append(complaints, new)
        grown = _grown(_latest(incidents.read()), new, micros).checkpoint()
        _append(incidents, _counted(grown, complaints.read(), micros).withColumn("batch_id", F.lit(batch_id).cast("long")))

    return (
        posts.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .foreachBatch(write)
        .start()
    )


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident: its rule, times, posts, authors and mean polarity."""
    found = _latest(incidents_table(spark, folder).read())
    return found.select("rule_id", "tag", "started", "ended", "posts", "authors", avg_polarity())


def _append(table: KeyedTable, rows: DataFrame) -> None:
    writer = rows.select(*table.schema.names).write.mode("append")
    (writer.partitionBy(*table.partition_by) if table.partition_by else writer).parquet(table.path)


def _slot(time: str, micros: int) -> Column:
    at = F.unix_micros(time)
    return F.call_function("div", at - F.pmod(at, F.lit(micros)), F.lit(micros))


def _slot_day(slot: Column, micros: int) -> Column:
    return F.to_date(F.timestamp_micros(slot * micros))


def _by_author(posts: DataFrame, rules: DataFrame, micros: int) -> DataFrame:
    negative = posts.where((F.col("label") == NEGATIVE) & F.col("timestamp").isNotNull())
    tracked = track_keywords(negative, rule_keywords(rules), carry=("timestamp", "username", "polarity"))
    return (
        tracked.groupBy("rule_id", _slot("timestamp", micros).alias("slot"), "username")
        .agg(
            F.max("tag").alias("tag"), F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
            F.count("*").alias("posts"), polarity_sum(), polarity_count(),
        )
        .withColumn("day", _slot_day(F.col("slot"), micros))
    )


def _latest(incidents: DataFrame) -> DataFrame:
    """Incidents that lie within no other one."""
    before = Window.partitionBy("rule_id").orderBy("started", F.desc("ended"), F.desc("batch_id"))
    reached = F.max("ended").over(before.rowsBetween(Window.unboundedPreceding, -1))
    rows = incidents.withColumn("_reached", reached)
    return rows.where("_reached is null or _reached < started").drop("_reached")


def _grown(incidents: DataFrame, new: DataFrame, micros: int) -> DataFrame:
    """``rule_id, started, ended`` of incidents that have new complaints."""
    slots = new.groupBy("rule_id", "slot").agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
    runs = incidents.select("rule_id", "started", "ended", F.lit(False).alias("grown")).unionByName(
        slots.select("rule_id", "started", "ended", F.lit(True).alias("grown"))
    )
    in_order = Window.partitionBy("rule_id").orderBy("started")
    reached = F.max(F.unix_micros("ended")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("started") - reached > micros, F.lit(True)).cast("long")
    number = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        runs.withColumn("opens", opens)
        .withColumn("number", number)
        .groupBy("rule_id", "number")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.max("grown").alias("grown"))
        .where("grown")
        .drop("grown", "number")
    )


def _counted(spans: DataFrame, complaints: DataFrame, micros: int) -> DataFrame:
    """The incidents over ``spans``, counted from the stored complaints."""
    slots = spans.select(
        "rule_id",
        F.struct("started", "ended").alias("span"),
        F.explode(F.sequence(_slot("started", micros), _slot("ended", micros))).alias("slot"),
    )
    days = [row.day for row in slots.select(_slot_day(F.col("slot"), micros).alias("day")).distinct().collect()]
    once = complaints.where(F.col("day").isin(days)).join(slots, ["rule_id", "slot"])
    once = once.dropDuplicates(["batch_id", "rule_id", "slot", "username"])
    sums = [F.sum(name).alias(name) for name in ("posts", "_pol_sum", "_pol_n")]
    by_author = once.groupBy("rule_id", "span", "username").agg(F.max("tag").alias("tag"), *sums)
    incidents = by_author.groupBy("rule_id", "span").agg(
        F.max("tag").alias("tag"), F.count("username").alias("authors"), *sums
    )
    return incidents.select("*", "span.*").drop("span")
