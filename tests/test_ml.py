"""The learned classifier and its feature tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from posttone.ml import features, forest, model
from posttone.session import run_id, work_dir


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(f"{sf001}/labelled_posts.parquet")


def test_tokenizer_rules(spark):
    rows = [(1, "A  b\\tC "), (2, ""), (3, "   "), (4, " x")]
    df = spark.createDataFrame([(i, t.replace("\\t", "\t")) for i, t in rows], "post_id bigint, text string")
    got = {r["post_id"]: r["words"] for r in features.ml_words(df).collect()}
    assert got == {1: ["a", "", "b", "c"], 2: [""], 3: [], 4: ["", "x"]}


def test_hashing_counts_sum_to_words(labelled):
    words = features.ml_words(labelled)
    counts = features.hashed_counts(words)
    per_post = counts.groupBy("post_id").agg(F.sum("count").alias("n"))
    joined = words.select("post_id", F.size("words").alias("w")).join(per_post, "post_id", "left")
    bad = joined.where(F.coalesce(F.col("n"), F.lit(0)) != F.col("w")).count()
    assert bad == 0
    assert counts.where((F.col("bucket") < 0) | (F.col("bucket") >= model.NUM_FEATURES)).count() == 0


def test_idf_formula(labelled):
    words = features.ml_words(labelled)
    counts = features.hashed_counts(words)
    m = labelled.where(F.col("text").isNotNull()).count()
    weights = features.idf_weights(counts, m)
    df = {r["bucket"]: r["df"] for r in counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df")).collect()}
    for r in weights.limit(200).collect():
        expected = math.log((m + 1) / (df[r["bucket"]] + 1))
        assert abs(r["idf"] - expected) < 1e-12


@pytest.fixture(scope="module")
def fitted(labelled):
    return model.fit(labelled)


def test_train_save_reload(spark, labelled, fitted):
    path = work_dir(spark, "tests", "model-" + run_id())
    model.save(fitted, path)
    again = model.load(path)
    first = model.predict(fitted, labelled, "post_id")
    second = model.predict(again, labelled, "post_id")
    a = {r["post_id"]: r["predicted_label"] for r in first.collect()}
    b = {r["post_id"]: r["predicted_label"] for r in second.collect()}
    assert a == b
    assert set(a.values()) <= {"positive", "neutral", "negative"}
    assert len(a) == labelled.where(F.col("text").isNotNull()).count()
    train = model.training_rows(labelled).select("post_id", "expected_label").collect()
    correct = sum(1 for r in train if a[r["post_id"]] == r["expected_label"])
    assert correct / len(train) >= 0.70


def test_stream_prediction_equals_batch(spark, labelled, fitted):
    from posttone.streaming.predict import start_stored_posts_prediction

    base = work_dir(spark, "tests", "predict-" + run_id())
    posts = labelled.select(F.col("post_id").alias("id"), "text")
    for n in range(3):
        posts.where(F.col("id") % 3 == n).write.parquet(f"{base}/posts/part={n}")
    stream = spark.readStream.schema("id bigint, text string").option("maxFilesPerTrigger", 1).parquet(
        f"{base}/posts/part=*"
    )
    for _ in range(2):  # the second run restarts from the checkpoint
        start_stored_posts_prediction(
            stream, fitted, f"{base}/out", f"{base}/ck", {"availableNow": True}
        ).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").collect())
    batch = sorted(tuple(r) for r in model.predict(fitted, posts, "id").collect())
    assert streamed == batch


def test_training_tasks_hold_a_bounded_number_of_posts(spark, monkeypatch):
    monkeypatch.setattr(model, "TASK_POSTS", 100)
    # Made-up posts, all in one partition.
    posts = spark.range(950).selectExpr("id AS post_id", "concat('word ', id) AS text").coalesce(1)
    sizes = model.dealt(posts).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 950
    assert max(sizes) <= 110
    assert model.dealt(posts.limit(0)).count() == 0


def test_forest_keeps_only_the_features_that_rows_have(spark):
    # Made-up rows: each class has 200 features of its own among 10,000, in other parts for each row.
    rows = [(i % 2, [i % 2 * 5000 + f for f in range(200) if f % 7 != i % 7]) for i in range(300)]
    known = spark.createDataFrame(rows, "class int, features array<int>").selectExpr(
        "features", "transform(features, f -> 1D) AS values", "class"
    )
    grown = [forest.grow(known.repartition(n), 2, 10_000, trees=10, max_depth=6, seed=1) for n in (1, 5)]
    for name in ("feature", "threshold", "low", "counts"):
        assert np.array_equal(getattr(grown[0], name), getattr(grown[1], name))
    found = forest.SparseRows(pa.array([f for _, f in rows], pa.list_(pa.int32())), pa.array([[1.0] * len(f) for _, f in rows]), 10_000)
    assert grown[0].classes(found).tolist() == [c for c, _ in rows]
    assert found.dense(0, 300)[0].shape == (300, 401)
    # Splits of one row against another, counted by hand: the value 2 of feature 3 parts the classes.
    small = spark.createDataFrame([(0, 3, 1.0, c, 2, 2) for c in (0, 0)] + [(0, 3, 2.0, 1, 2, 2)] * 2,
                                  "node int, feature int, value double, class int, all0 long, all1 long")
    assert [tuple(r) for r in forest.best_splits(small, 2).collect()] == [(0, 2.0, 3, 2.0, 0, 2)]
