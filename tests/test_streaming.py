"""Streams: several micro-batches equal one batch; restarts add nothing.

Messages are made up for the tests and written as small parquet files,
one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from posttone.operators.lexicon import Lexicon
from posttone.schemas import LEXICON_SCHEMA
from posttone.session import run_id, work_dir
from posttone.streaming import landing

T0 = dt.datetime(2025, 3, 1)
NOW = {"availableNow": True}


def _value(i, text, hours):
    ts = (T0 + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps({"id": i, "text": text, "user": f"u{i % 3}", "timestamp": ts,
                       "like_count": i, "retweet_count": None}).encode()


def _chunks():
    texts = ["good stuff", "bad stuff", "plain stuff", "very good", "not good"]
    chunks, offset = [], 0
    for c in range(4):
        rows = []
        for j in range(6):
            i = c * 4 + j  # ids overlap between chunks: reused ids
            rows.append((j % 2, offset, T0 + dt.timedelta(minutes=offset), _value(i, texts[i % 5], i * 13)))
            offset += 1
        if c == 2:
            rows.append((0, offset, T0 + dt.timedelta(minutes=offset), b"{broken"))
            offset += 1
        chunks.append(rows)
    return chunks


SCHEMA = "kpartition int, koffset bigint, broker_time timestamp, value binary"


@pytest.fixture(scope="module")
def source(spark):
    folder = work_dir(spark, "tests", "stream-src-" + run_id())
    for n, rows in enumerate(_chunks()):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk={n}")
    return folder


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.7, 1.0, False), ("very", 0.2, 0.3, 1.3, True)]
    return Lexicon.prepare(spark.createDataFrame(rows, LEXICON_SCHEMA))


def test_capped_stream_keeps_first_posts(spark):
    from posttone.operators.tracking import normalize_tweets
    from posttone.plans.tweets import cap_posts, delivered_posts
    from posttone.sources.store import KeyedTable
    from posttone.streaming.capped import run_until_full, start_capped_stream

    # Tweets made up for the test, delivered in three files in arrival order;
    # tweet 3 is delivered again in the second file.
    rows = [
        (i, f"text {i}", i % 4 or None, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=1))
        for i in range(12)
    ]
    rows.append((3, "text 3", 3, T0 + dt.timedelta(minutes=3), T0 + dt.timedelta(minutes=5, seconds=30)))
    schema = "tweet_id bigint, text string, author_id bigint, created_at timestamp, received_at timestamp"
    src = work_dir(spark, "tests", "tweets-" + run_id())
    chunks = [rows[0:4], rows[4:8] + [rows[12]], rows[8:12]]
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{src}/chunk={n}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/chunk=*")
    # Row-wise normalization on the stream; the capped writer keeps each
    # post's first delivery per micro-batch and skips posts already kept.
    posts = normalize_tweets(stream)
    base = work_dir(spark, "tests", "capped-" + run_id())
    kept = KeyedTable(spark, f"{base}/kept", posts.schema, ("id",))
    query = start_capped_stream(posts.select(*posts.columns), kept, 6, f"{base}/ck", trigger=NOW)
    run_until_full(query, kept, 6)
    got = sorted(r["id"] for r in kept.read().collect())
    batch = spark.read.parquet(f"{src}/chunk=*").drop("chunk")
    expected = sorted(r["id"] for r in cap_posts(delivered_posts(batch), 6).collect())
    assert got == expected == [0, 1, 2, 3, 4, 5]


def test_counts_written_by_two_threads_at_once(spark):
    from posttone.streaming import landing

    log = landing.written_log(spark, work_dir(spark, "tests", "log-" + run_id()))
    with ThreadPoolExecutor(4) as threads:
        list(threads.map(log.add, [(n // 4, n // 4) for n in range(12)]))
    assert sorted(tuple(r) for r in log.read().collect()) == [(0, 0), (1, 1), (2, 2)]
    files = spark.read.parquet(log.path)
    assert files.count() == 3


def test_new_posts_are_shuffled_by_id_once_for_scoring(spark, sf001):
    # Made-up records: two copies of one, and a later post under its id.
    landed = spark.createDataFrame(
        [(0, 5, 1, "good", "a"), (0, 5, 1, "good", "a"), (0, 9, 1, "bad", "b"), (1, 5, 2, "bad", "b")],
        "kpartition int, koffset long, id long, text string, username string",
    ).selectExpr(
        "*", "TIMESTAMP'2025-03-01 00:00:00' AS broker_time", "'' AS timestamp", "1L AS like_count", "1L AS retweet_count"
    )
    new = landed.where("koffset = 5").select("id", "broker_time", "kpartition", "koffset").distinct()
    records = landing.records_of(landed, new)
    assert sorted((r["id"], r["text"]) for r in records.collect()) == [(1, "good"), (2, "bad")]
    plan = records.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" in plan
    assert "hashpartitioning(kpartition#" not in plan
