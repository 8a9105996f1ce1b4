"""Message formats, weekly tone changes and incidents, against results worked out by hand.

All messages and posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from posttone.operators.lexicon import Lexicon
from posttone.plans.formats import message_formats
from posttone.plans.tone import tone_changes
from posttone.schemas import LEXICON_SCHEMA, POSTS_SCHEMA
from posttone.session import run_id, work_dir
from posttone.streaming.dashboards import posts_stream
from posttone.streaming.incidents import complaints_table, read_incidents, start_incident_stream

START = dt.datetime(2025, 3, 3)  # a Monday


def test_formats_of_odd_messages(spark):
    values = [
        r'{"id": 1, "text": "say \"5\": {x", "user": "a\\", "timestamp": "t", "like_count": 1.0, "retweet_count": 1e2}',
        '{"id": "7", "text": "' + "long " * 100_000 + '", "user": null, " User": true, "Text": [1, "a"], "big": 123456789012345678901234567890}',
        '{"id": 1, "id": "again", "text": {"id": "x", "id": 2}}',
        "{}", "[1]", '{"id": 1', None,
    ]
    rows = [(0, i, START + dt.timedelta(hours=i), v and v.encode()) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows + rows[:1], "kpartition int, koffset long, broker_time timestamp, value binary")
    found = {(r["field"], r["type"]): r for r in message_formats(messages).collect()}
    assert {key: r["records"] for key, r in found.items()} == {
        ("id", "integer"): 2, ("id", "string"): 1, ("id", "missing"): 1,
        ("text", "string"): 2, ("text", "object"): 1, ("text", "missing"): 1,
        ("user", "string"): 1, ("user", "null"): 1, ("user", "missing"): 2,
        ("timestamp", "string"): 1, ("timestamp", "missing"): 3,
        ("like_count", "number"): 1, ("like_count", "missing"): 3,
        ("retweet_count", "number"): 1, ("retweet_count", "missing"): 3,
        (" User", "boolean"): 1, ("Text", "array"): 1, ("big", "integer"): 1,
    }
    assert {key for key, r in found.items() if r["expected"]} == {
        ("id", "integer"), ("text", "string"), ("user", "string"), ("user", "null"), ("timestamp", "string")
    }
    ids = found["id", "integer"]
    assert (ids["first_seen"], ids["last_seen"]) == (START, START + dt.timedelta(hours=2))


def test_tone_changes_add_up(spark):
    entries = [("good", 0.6, 0.5, 1.0, False), ("bad", -0.4, 0.5, 1.0, False)]
    lexicon = Lexicon.prepare(spark.createDataFrame(entries, LEXICON_SCHEMA))
    rows = [(1, 0, "good bad"), (2, 6, "plain"), (3, 7, "good good bad bad"), (4, 8, "good"), (5, 21, "bad"), (6, None, "bad")]
    posts = spark.createDataFrame(
        [(i, day if day is None else START + dt.timedelta(days=day), text.split()) for i, day, text in rows],
        "id long, timestamp timestamp, tokens array<string>",
    )
    found = {(r["week"], r["word"]): tuple(r)[2:] for r in tone_changes(posts, lexicon).collect()}
    week = (START + dt.timedelta(days=7)).date()
    assert found == {
        (week, "good"): pytest.approx((2, 0.45, 0.15, 0.3)),
        (week, "bad"): pytest.approx((1, -0.1, -0.1, 0.0)),
    }


def test_late_complaints_join_incidents(spark):
    rules = spark.createDataFrame([(1, "app", "app", True), (2, "old", "app", False)], "rule_id long, tag string, rule_text string, is_active boolean")
    # Minutes, author, label: the third file is late and joins the first two incidents.
    files = [
        [(0, "ann", "negative"), (60, "bob", "negative"), (61, "bob", "positive")],
        [(150, "ann", "negative"), (400, None, "negative"), (-100_000_000, "eve", "negative")],
        [(105, "cat", "negative")],
        [(400, None, "negative"), (None, "ann", "negative")],
    ]
    folder = work_dir(spark, "tests", "incidents-" + run_id())
    target = f"{folder}/found"
    seen = []
    for n, rows in enumerate(files):
        posts = [
            (10 * n + i, "", "", ["app"], user, at if at is None else START + dt.timedelta(minutes=at), 0, 0, -0.5, 0.0, label, START)
            for i, (at, user, label) in enumerate(rows)
        ]
        spark.createDataFrame(posts, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/posts")
        stream = posts_stream(spark, f"{folder}/posts", max_files_per_trigger=1)
        start_incident_stream(stream, rules, target, trigger={"availableNow": True}).awaitTermination()
        seen.append(sorted((r["started"], r["ended"], r["posts"], r["authors"]) for r in read_incidents(spark, target).collect()))

    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    early = (at(-100_000_000), at(-100_000_000), 1, 1)
    assert seen == [
        [(at(0), at(60), 2, 2)],
        [early, (at(0), at(60), 2, 2), (at(150), at(150), 1, 1), (at(400), at(400), 1, 0)],
        [early, (at(0), at(150), 4, 3), (at(400), at(400), 1, 0)],
        [early, (at(0), at(150), 4, 3), (at(400), at(400), 2, 0)],
    ]
    # Rows that a broken-off micro-batch had written already count once.
    complaints = complaints_table(spark, target)
    complaints.read().checkpoint().write.mode("append").partitionBy("day").parquet(complaints.path)
    row = (90, "", "", ["app"], "ann", at(155), 0, 0, -0.5, 0.0, "negative", START)
    spark.createDataFrame([row], POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/posts")
    start_incident_stream(stream, rules, target, trigger={"availableNow": True}).awaitTermination()
    assert (at(0), at(155), 5, 3) in [tuple(r)[2:6] for r in read_incidents(spark, target).collect()]
