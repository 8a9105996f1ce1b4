"""Parsing, checks, deduplication and idempotent ingestion on small
records built here (all message contents are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from posttone.operators.dedupe import dedupe_posts, duplicate_post_ids
from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import lexicon_scorer
from posttone.plans import records
from posttone.plans.ingest import RejectedRecord, checked_records, ingest_messages
from posttone.schemas import LEXICON_SCHEMA
from posttone.session import run_id, work_dir
from posttone.sources.store import posts_table, quarantine_table

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
MSG_SCHEMA = "kpartition int, koffset bigint, broker_time timestamp, value binary"


def post(i, text="good day", user="ann", ts="2025-03-01T11:00:00Z", **extra):
    body = {"id": i, "text": text, "user": user, "timestamp": ts, "like_count": 1, "retweet_count": 2}
    body.update(extra)
    return json.dumps(body).encode("utf-8")


def msg(p, o, seconds, value):
    return (p, o, T0 + dt.timedelta(seconds=seconds), value)


MESSAGES = [
    msg(0, 0, 0, post(1)),
    msg(0, 1, 1, b'{"id":1750000000000000000,"text":"a","user":12345}'),
    msg(0, 2, 2, b'{"id":4,"text":"a","x":1}'),
    msg(0, 3, 3, b'{"id":2}'),
    msg(0, 4, 4, b'{"id":"7","text":"a"}'),
    msg(0, 5, 5, b"{bad"),
    msg(0, 6, 6, b'[{"id":3}]'),
    msg(0, 7, 7, b"null"),
    msg(0, 8, 8, b""),
    msg(0, 9, 9, None),
    msg(0, 10, 10, b"   "),
    msg(1, 0, 11, post(5, user="u" * 64)),
    msg(1, 1, 12, post(6, user="u" * 65)),
    msg(1, 2, 13, post(7, like_count="12")),
    msg(1, 3, 14, post(1, text="later copy under a reused id")),
    msg(1, 3, 14, post(1, text="later copy under a reused id")),
    msg(1, 4, -5, post(8, text="  ")),
]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(MESSAGES, MSG_SCHEMA)


def test_parse_and_check(messages):
    rows = {
        (r["kpartition"], r["koffset"]): r
        for r in checked_records(messages).collect()
    }
    reason = {k: r["reject_reason"] for k, r in rows.items()}
    assert reason[(0, 0)] is None
    assert rows[(0, 1)]["id"] == 1750000000000000000 and rows[(0, 1)]["username"] == "12345"
    assert reason[(0, 2)] is None
    assert reason[(0, 3)] == "missing_text"
    assert reason[(0, 4)] == "missing_id" and rows[(0, 4)]["malformed"]
    assert rows[(0, 4)]["text"] == "a"
    for k in [(0, 5), (0, 6), (0, 7), (0, 10)]:
        assert reason[k] == "malformed" and rows[k]["malformed"], k
    for k in [(0, 8), (0, 9)]:
        assert reason[k] == "empty" and not rows[k]["malformed"], k
    assert reason[(1, 0)] is None
    assert reason[(1, 1)] == "username_too_long"
    assert reason[(1, 2)] is None and rows[(1, 2)]["like_count"] is None and rows[(1, 2)]["malformed"]
    assert reason[(1, 4)] is None


def test_dedupe_first_arrival(messages):
    rows = checked_records(messages).where(F.col("reject_reason").isNull())
    got = {r["id"]: r for r in dedupe_posts(rows).collect()}
    assert got[1]["text"] == "good day" and got[1]["copies"] == 2
    assert got[8]["copies"] == 1
    dups = {r["id"]: r for r in duplicate_post_ids(rows).collect()}
    assert set(dups) == {1}
    assert dups[1]["copies"] == 2 and dups[1]["distinct_values"] == 2 and dups[1]["conflicting"]


def test_reject_reason_counts(messages):
    got = {r["outcome"]: (r["records"], r["share"]) for r in records.reject_reason_counts(messages).collect()}
    assert sum(v[0] for v in got.values()) == 16
    assert got["accepted"][0] == 7
    assert abs(sum(v[1] for v in got.values()) - 1.0) < 1e-12


def _lexicon(spark):
    rows = [("good", 0.7, 0.6, 1.0, False), ("copy", -0.5, 0.5, 1.0, False)]
    return Lexicon.prepare(spark.createDataFrame(rows, LEXICON_SCHEMA))


def test_ingest_is_idempotent(spark, messages):
    base = work_dir(spark, "tests", run_id())
    store = posts_table(spark, f"{base}/posts")
    quarantine = quarantine_table(spark, f"{base}/quarantine")
    scorer = lexicon_scorer(_lexicon(spark))
    first = ingest_messages(messages, scorer, store, quarantine)
    assert first.read == 17 and first.accepted == 8
    assert first.written == 6 and first.quarantined == 9
    again = ingest_messages(messages, scorer, store, quarantine)
    assert again.written == 0 and again.quarantined == 0
    posts = {r["id"]: r for r in store.read().collect()}
    assert sorted(posts) == [1, 4, 5, 7, 8, 1750000000000000000]
    assert posts[1]["text"] == "good day" and posts[1]["label"] == "positive"
    assert posts[8]["clean_text"] == "" and posts[8]["tokens"] == [] and posts[8]["label"] == "neutral"
    assert len({r["ingested_at"] for r in posts.values()}) == 1
    empty = ingest_messages(messages.limit(0), scorer, store, quarantine)
    assert empty.read == 0 and empty.written == 0


def test_strict_mode_fails_on_reject(spark, messages):
    base = work_dir(spark, "tests", run_id())
    with pytest.raises(RejectedRecord):
        ingest_messages(
            messages,
            lexicon_scorer(_lexicon(spark)),
            posts_table(spark, f"{base}/posts"),
            quarantine_table(spark, f"{base}/quarantine"),
            strict=True,
        )


def test_accuracy_gate_edges(spark):
    from posttone.plans.evaluation import AccuracyBelowTarget, accuracy_gate, label_accuracy, require_pass

    def gate(correct, total):
        rows = [("positive", "positive" if i < correct else "negative") for i in range(total)]
        df = spark.createDataFrame(rows, "expected_label string, label string")
        return accuracy_gate(label_accuracy(df)).first()

    assert gate(7, 10)["passed"] is True  # exactly 0.70 passes
    assert gate(6999, 10000)["passed"] is False
    empty = gate(0, 0)
    assert empty["accuracy"] == 0.0 and empty["passed"] is False
    df = spark.createDataFrame([("positive", "negative")], "expected_label string, label string")
    report = label_accuracy(df).withColumn("passed", F.lit(False))
    with pytest.raises(AccuracyBelowTarget):
        require_pass(report)
