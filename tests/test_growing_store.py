"""A store that grows with its topic, deletions, recovered records and audits.

All posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import lexicon_scorer
from posttone.plans.audit import audit_posts
from posttone.plans.incremental import GrowingPosts
from posttone.plans.ingest import ingest_messages
from posttone.plans.layout import time_range_on_layout
from posttone.schemas import LEXICON_SCHEMA
from posttone.session import run_id, work_dir
from posttone.sources import store as store_module
from posttone.sources.store import only_writer, posts_table, quarantine_table

SCHEMA = "kpartition int, koffset long, broker_time timestamp, msg_key binary, value binary"
T0 = dt.datetime(2025, 3, 1, 12)


@pytest.fixture(scope="module")
def scorer(spark):
    entries = spark.createDataFrame([("good", 0.7, 0.6, 1.0, False)], LEXICON_SCHEMA)
    return lexicon_scorer(Lexicon.prepare(entries))


def _record(partition, offset, id_, user="ann", text="good day", key=None, day=1):
    body = {"id": id_, "text": text, "user": user, "timestamp": f"2025-03-{day:02d}T11:00:00Z"}
    return (partition, offset, T0 + dt.timedelta(minutes=offset), key, json.dumps(body).encode())


def _messages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _folder(spark):
    return work_dir(spark, "tests", run_id())


def test_only_new_records_are_ingested(spark, scorer):
    store = GrowingPosts(spark, _folder(spark))
    rows = [_record(p, o, 10 * p + o, day=o + 1) for p in range(2) for o in range(4)]
    first = store.ingest(_messages(spark, rows), scorer, dt.datetime(2025, 4, 1))
    assert (first.read, first.written) == (8, 8)
    again = store.ingest(_messages(spark, rows), scorer)
    assert (again.read, again.written) == (0, 0)
    # A new record, one under a stored id, a rejected one and a new topic partition.
    rows += [_record(0, 4, 90), _record(1, 9, 0, text="bad day"), _record(1, 10, None), _record(7, 0, 91)]
    later = store.ingest(_messages(spark, rows), scorer, dt.datetime(2025, 4, 2))
    assert (later.read, later.rejected, later.written) == (4, 1, 2)
    found = {r["id"]: (r["run"], r["ingested_at"].day, r["text"]) for r in store.table.read().collect()}
    assert len(found) == 10 and found[0] == (1, 1, "good day") and found[90] == found[91] == (2, 2, "good day")
    before = sorted(map(str, store.table.read().collect()))
    store.merge_files()
    assert sorted(map(str, store.table.read().collect())) == before


def test_a_run_that_broke_off_is_repeated(spark, scorer, monkeypatch):
    store = GrowingPosts(spark, _folder(spark))
    messages = _messages(spark, [_record(0, o, o) for o in range(5)])
    with monkeypatch.context() as broken:
        broken.setattr(store.ledger, "append_unseen", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.ingest(messages, scorer)
    assert store.table.read().count() == 5
    assert store.ingest(messages, scorer).written == 0
    assert store.table.read().count() == 5 and store.ingest(messages, scorer).read == 0


def test_a_time_range_reads_only_its_days(spark, scorer):
    store = GrowingPosts(spark, _folder(spark))
    store.ingest(_messages(spark, [_record(0, o, o, day=o + 1) for o in range(6)]), scorer)
    found = time_range_on_layout(store.table.read(), dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 4))
    assert sorted(r["id"] for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def _stored(spark, scorer, rows):
    folder = _folder(spark)
    posts, quarantine = posts_table(spark, f"{folder}/posts"), quarantine_table(spark, f"{folder}/quarantine")
    ingest_messages(_messages(spark, rows), scorer, posts, quarantine)
    return posts, quarantine


def test_audit_names_every_kind_of_damage(spark, scorer):
    posts, _ = _stored(spark, scorer, [_record(0, i, i) for i in range(1, 8)])
    expected = posts.read()
    assert audit_posts(expected.withColumn("ingested_at", F.lit(None).cast("timestamp")), expected).collect() == []
    damaged = expected.where("id > 1").unionByName(expected.where("id = 2")).withColumns(
        {"text": F.when(F.col("id") == 3, "x").otherwise(F.col("text")), "label": F.when(F.col("id") > 3, F.col("label"))}
    )
    found = {r["id"]: tuple(r)[1:] for r in audit_posts(damaged, expected.where("id != 4")).collect()}
    assert found == {
        1: ("missing", 0, []),
        2: ("repeated", 2, []),
        3: ("changed", 1, ["text", "label"]),
        4: ("unexpected", 1, []),
    }


def test_a_lock_left_behind_expires(spark, monkeypatch):
    """The file of an application that died stays, and the next writer goes on."""
    monkeypatch.setattr(store_module, "LOCK_EXPIRY_SECONDS", 1.0)
    path = _folder(spark)
    spark.range(1).write.parquet(f"{path}/table.lock.1")
    with only_writer(spark, f"{path}/table"):
        assert store_module.path_exists(spark, f"{path}/table.lock.2")
    assert not store_module.path_exists(spark, f"{path}/table.lock.2")
