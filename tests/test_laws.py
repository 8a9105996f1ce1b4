"""Jobs without a fixed answer, checked by their laws on real tables:
quantile ranks, estimate error, exact round trips and the merge law."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from posttone import jobs
from posttone.plans import records
from posttone.plans.context import Dataset
from posttone.plans.ingest import checked_records
from posttone.plans.sql import over_stored_posts

from .conftest import assert_same_rows, duck

DATASETS = ["sf0.01", "odd"]


def _rank_ok(values, q, got, slack):
    """``got`` is a value whose rank range in the sorted values is within
    ``slack`` of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("dataset", DATASETS)
def test_lateness_quantiles_ranks(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    ds = Dataset(spark, data)
    got = jobs.lateness_quantiles(spark, data).first()
    from posttone.functions.time import parse_event_time

    rows = records.accepted_distinct(ds.messages(), ["broker_time", "timestamp"]).select(
        "broker_time", parse_event_time(F.col("timestamp")).alias("ts")
    )
    timed = records.with_lateness(rows.where(F.col("ts").isNotNull()))
    values = sorted(r[0] for r in timed.select("lateness_seconds").collect())
    assert got["records"] == len(values)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok(values, q, got[name], 0.01 * len(values)), name


@pytest.mark.parametrize("dataset", DATASETS)
def test_polarity_quartile_ranks_and_author_estimates(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    posts = jobs.stored_posts(Dataset(spark, data))
    by_label: dict[str, list[float]] = {}
    for r in posts.select("label", "polarity").collect():
        by_label.setdefault(r["label"], []).append(r["polarity"])
    for r in jobs.polarity_quantiles_by_label(spark, data).collect():
        values = sorted(by_label[r["label"]])
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(values, q, r[name], 0.01 * len(values)), (r["label"], name)
    exact = {
        r["label"]: r["n"]
        for r in posts.groupBy("label").agg(F.countDistinct("username").alias("n")).collect()
    }
    for r in jobs.approx_distinct_authors_by_label(spark, data).collect():
        assert abs(r["authors"] - exact[r["label"]]) <= 0.05 * exact[r["label"]]


def _parsed_wire(spark, values):
    """Parse JSON message values the way ingestion does."""
    messages = values.select(
        F.lit(0).alias("kpartition"),
        F.lit(0).cast("bigint").alias("koffset"),
        F.current_timestamp().alias("broker_time"),
        F.col("value").cast("binary").alias("value"),
        "id",
    )
    return checked_records(messages.drop("id")).select(
        "id", "text", F.col("username").alias("user"), "timestamp", "like_count", "retweet_count", "malformed"
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_published_messages_parse_back(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    published = jobs.publish_labelled_posts(spark, data)
    back = _parsed_wire(spark, published)
    assert back.where("malformed").count() == 0
    labelled = spark.read.parquet(f"{data}/labelled_posts.parquet").select(
        F.col("post_id").alias("id"), "text", "user", "timestamp", "like_count", "retweet_count"
    )
    assert_same_rows(back.drop("malformed").toPandas(), labelled.toPandas())


@pytest.mark.parametrize("dataset", DATASETS)
def test_published_tweets_parse_back(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    out = jobs.ingest_tweets(spark, data)
    back = _parsed_wire(spark, out.select("id", "value"))
    wire = out.select("id", "text", "user", "timestamp", "like_count", "retweet_count")
    assert_same_rows(back.drop("malformed").toPandas(), wire.toPandas())
    assert out.count() <= 1000


@pytest.mark.parametrize("dataset", DATASETS)
def test_labelled_jsonl_round_trip(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    back = jobs.read_labelled_jsonl(spark, data)
    labelled = spark.read.parquet(f"{data}/labelled_posts.parquet").withColumnRenamed("post_id", "id")
    assert_same_rows(back.toPandas(), labelled.select(*back.columns).toPandas())


@pytest.mark.parametrize("dataset", DATASETS)
def test_backfill_matches_sql_and_reruns_add_nothing(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    first = jobs.batch_ingest_posts(spark, data)
    stamps = {r[0] for r in first.select("ingested_at").distinct().collect()}
    expected = duck(data).execute(over_stored_posts("SELECT * FROM stored_posts")).df()
    assert_same_rows(first.drop("ingested_at").toPandas(), expected)
    again = jobs.batch_ingest_posts(spark, data)
    assert again.count() == len(expected)
    assert {r[0] for r in again.select("ingested_at").distinct().collect()} == stamps


@pytest.mark.parametrize("dataset", DATASETS)
def test_merge_law(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    appended = jobs.merge_new_posts(spark, data).drop("ingested_at")
    cutoff = jobs.MERGE_CUTOFF
    ds = Dataset(spark, data)
    early = ds.messages().where(F.col("broker_time") < F.lit(cutoff))
    from posttone.plans.ingest import posts_to_store

    stored_before = posts_to_store(checked_records(early), ds.scorer())
    everything = jobs.stored_posts(ds).drop("ingested_at")
    combined = stored_before.unionByName(appended)
    assert combined.count() == everything.count()
    assert_same_rows(combined.toPandas(), everything.select(*combined.columns).toPandas())


def test_repeated_merge_appends_nothing(spark, data_root):
    from posttone.plans.ingest import ingest_messages
    from posttone.session import run_id, work_dir
    from posttone.sources.store import LayeredTable, posts_table, quarantine_table

    data = f"{data_root}/sf0.01"
    ds = Dataset(spark, data)
    base = work_dir(spark, "tests", "merge-" + run_id())
    before = F.col("broker_time") < F.lit(jobs.MERGE_CUTOFF)
    store = LayeredTable(posts_table(spark, f"{base}/base"), posts_table(spark, f"{base}/top"))
    quarantine = quarantine_table(spark, f"{base}/q")
    ingest_messages(ds.messages().where(before), ds.scorer(), store.base, quarantine)
    first = ingest_messages(ds.messages().where(~before), ds.scorer(), store, quarantine)
    again = ingest_messages(ds.messages().where(~before), ds.scorer(), store, quarantine)
    assert first.written > 0 and again.written == 0
    assert store.read().count() == jobs.stored_posts(ds).count()
