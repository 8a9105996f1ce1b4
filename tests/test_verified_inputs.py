"""Values that are not one JSON object, parallel writers, changing inputs,
missing labels, and scorers and metrics without size limits."""

from __future__ import annotations

import json
import threading

from pyspark.sql import functions as F

from posttone import jobs
from posttone.functions.json import is_one_object
from posttone.ml import features, model
from posttone.operators.custom import word_balance_scorer
from posttone.operators.lexicon import Lexicon
from posttone.operators.parse import parse_messages
from posttone.session import run_id, work_dir
from posttone.streaming import landing

# Made-up posts, some deliberately malformed.
GOOD = ['{"id":1,"text":"a"}', ' {"id":2,"text":"a } b"}\n', '{"id":3,"text":"x","more":{"k":"}"}}']
BAD = ['{"id":1,"text":"a"} trailing', '{"id":1,"text":"a"}{"id":2}', '{"id":1},{"id":2}', "{'id':1,'text':'a'}", "[1]", "null"]
BAD += ['{"id":1,"text":"a"}] junk {"x":1}', '{"id":1,"text":"a"}} junk {"x":1}', '{"id":1,"text":"a"},"w":{"x":1}']


def _messages(spark, values):
    rows = [(i, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "koffset long, value binary").select(
        F.lit(0).alias("kpartition"), "koffset", "value"
    )


def test_only_single_objects_are_posts(spark):
    rows = parse_messages(_messages(spark, GOOD + BAD)).orderBy("koffset").collect()
    assert [r["is_object"] for r in rows] == [True] * 3 + [False] * 9
    assert [r["malformed"] for r in rows] == [False] * 3 + [True] * 9
    assert [r["id"] for r in rows] == [1, 2, 3] + [None] * 9


def test_one_object_check_of_null(spark):
    assert spark.range(1).select(is_one_object(F.lit(None).cast("string")).alias("x")).first()["x"] is False


def _topic(spark, folder, first, count):
    values = [json.dumps({"id": i, "text": "good day"}) for i in range(first, first + count)]
    rows = _messages(spark, values).withColumn("koffset", F.col("koffset") + first)
    rows = rows.withColumns({"topic": F.lit("post-feed"), "broker_time": F.lit("2025-03-01").cast("timestamp")})
    rows.withColumn("msg_key", F.lit(None).cast("binary")).write.mode("append").parquet(f"{folder}/post_messages.parquet")


def _small_tables(spark):
    folder = work_dir(spark, "tests", run_id())
    _topic(spark, folder, 0, 20)
    lexicon = [("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.6, 1.0, False)]
    schema = "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
    spark.createDataFrame(lexicon, schema).write.parquet(f"{folder}/lexicon.parquet")
    return folder


def test_parallel_jobs_store_each_post_once_and_follow_the_input(spark):
    folder = _small_tables(spark)
    found = []
    work = [jobs.batch_ingest_posts, jobs.label_summary, jobs.quarantine_messages]
    threads = [threading.Thread(target=lambda f=f: found.append(f(spark, folder).count())) for f in work]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(found) == 3
    assert jobs.post_count(spark, folder).first()[0] == 20
    _topic(spark, folder, 20, 5)
    assert jobs.post_count(spark, folder).first()[0] == 25
    assert jobs.label_summary(spark, folder).first()["label"] == "positive"


def test_missing_label_keeps_names(spark):
    texts = [" ".join(f"{word}{i}" for i in range(1000)) for word in ("good", "table")]
    rows = [(i, texts[i % 2], ("positive", "neutral")[i % 2]) for i in range(20)]
    labelled = spark.createDataFrame(rows, "post_id long, text string, expected_label string")
    predicted = model.predict(model.fit(labelled, num_trees=15), labelled, "post_id")
    got = {(r["post_id"] % 2, r["predicted_label"]) for r in predicted.collect()}
    assert got == {(0, "positive"), (1, "neutral")}


def test_hashed_counts_have_numbers(spark):
    words = spark.createDataFrame([(1, ["a", "b", "a"]), (2, [])], "post_id long, words array<string>")
    got = features.hashed_counts(words).collect()
    assert sorted(r["count"] for r in got) == [1, 2]


def test_word_balance_with_and_without_broadcast(spark):
    entries = [("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.6, 1.0, False), ("nice", 0.5, 0.6, 1.0, False)]
    schema = "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
    table = spark.createDataFrame(entries, schema)
    posts = spark.createDataFrame(
        [(1, ["good", "nice", "bad", "day"]), (2, ["day"]), (3, [])], "id long, tokens array<string>"
    )
    for limit in (0, 100):
        scores = word_balance_scorer(Lexicon.prepare(table, limit))(posts, ["id"]).collect()
        assert [tuple(r) for r in scores] == [(1, 0.3333, 0.75)]


class _Query:
    """A stand-in for a query that reports ten micro-batches, two kept at a time."""

    def __init__(self):
        self.at = 0

    def awaitTermination(self, seconds):
        self.at += 1
        return self.at == 10


def test_progress_of_every_micro_batch_is_kept(monkeypatch):
    monkeypatch.setattr(landing, "progress_rows", lambda q: [(b,) for b in (q.at - 1, q.at)])
    assert landing.awaited_progress(_Query()) == [(b,) for b in range(11)]
