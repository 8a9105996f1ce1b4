"""Sinks and layouts: JSON Lines, date-partitioned parquet, JDBC.

Rows are made up for the tests and include odd text (newlines, tabs,
non-ASCII, quotes) and nulls.
"""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from posttone.operators.lexicon import Lexicon
from posttone.plans import layout
from posttone.plans.reports import filter_time_range
from posttone.plans.rescore import rescore_store
from posttone.schemas import POSTS_SCHEMA
from posttone.session import run_id, work_dir
from posttone.sources import jdbc
from posttone.sources.store import posts_table

NOW = dt.datetime(2025, 6, 2, 8, 30, 0, 123456)


def _posts(spark):
    rows = [
        (1, 'He said "hi"\nthen left\t!', "he said hi then left", ["he", "said", "hi", "then", "left"],
         "ann", dt.datetime(2025, 4, 1, 0, 0, 0), 3, None, 0.5, 0.25, "positive", NOW),
        (2, "café — 中文 😀", "caf", ["caf"], None, None, None, 7, 0.0, 0.0, "neutral", NOW),
        (3, "", "", [], "bob", dt.datetime(2025, 4, 7, 23, 59, 59, 999999), 0, 0, -0.3, 0.4, "negative", NOW),
        (4, "late", "late", ["late"], "bob", dt.datetime(2025, 4, 8, 0, 0, 0), 1, 1, -0.2, 0.1, "negative", NOW),
    ]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_layout_prunes_dates(spark):
    path = work_dir(spark, "tests", "layout-" + run_id())
    layout.write_layout(_posts(spark), path)
    table = layout.read_layout(spark, path)
    assert _sorted(table.drop("event_date")) == _sorted(_posts(spark))
    lo, hi = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 8)
    pruned = layout.time_range_on_layout(table, lo, hi)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    expected = filter_time_range(_posts(spark), lo, hi)
    assert _sorted(pruned.select(*expected.columns)) == _sorted(expected)
    assert sorted(r["id"] for r in expected.collect()) == [1, 3]


def _database(spark):
    folder = work_dir(spark, "tests", "jdbc-" + run_id()).removeprefix("file:")
    return jdbc.JdbcTarget(url=f"jdbc:derby:{folder}/db;create=true", driver="org.apache.derby.jdbc.EmbeddedDriver")


def test_jdbc_append_is_idempotent(spark):
    target = _database(spark)
    posts = _posts(spark)
    assert jdbc.append_posts(posts.where("id < 3"), target) == 2
    assert jdbc.append_posts(posts, target) == 2
    assert jdbc.append_posts(posts, target) == 0
    back = jdbc.read_posts(spark, target)
    assert _sorted(back) == _sorted(posts)
    split = jdbc.read_posts(spark, target, partitions=3)
    assert split.rdd.getNumPartitions() == 3
    assert _sorted(split) == _sorted(posts)


def test_relational_table_keeps_its_constraints(spark):
    target = _database(spark)
    posts = _posts(spark).where("id = 1")
    store = jdbc.PostsDatabase(spark, target)
    store.append_unseen(posts)
    wrong = {
        "the same id": posts,
        "no text": posts.withColumn("id", F.lit(9)).withColumn("text", F.lit(None).cast("string")),
        "a long user name": posts.withColumn("id", F.lit(9)).withColumn("username", F.repeat(F.lit("a"), 65)),
        "a long label": posts.withColumn("id", F.lit(9)).withColumn("label", F.repeat(F.lit("a"), 17)),
    }
    for what, rows in wrong.items():
        with pytest.raises(Py4JJavaError):
            store._insert(rows)
        assert store.read().count() == 1, what
    assert _sorted(store.read()) == _sorted(posts)


def test_keyed_table_appends_unseen_only(spark):
    store = posts_table(spark, work_dir(spark, "tests", "store-" + run_id()))
    assert store.read().count() == 0
    assert store.append_unseen(_posts(spark)) == 4
    assert store.append_unseen(_posts(spark).withColumn("text", F.lit("other"))) == 0
    assert sorted(r["text"] for r in store.read().collect())[0] == ""


def test_rescoring_changes_the_stored_table(spark):
    # A made-up lexicon that scores one word.
    words = spark.createDataFrame(
        [("late", 0.8, 0.6, 1.0, False)],
        "word string, polarity double, subjectivity double, intensity double, is_modifier boolean",
    )
    path = work_dir(spark, "tests", "rescore-" + run_id())
    store = posts_table(spark, path)
    store.append_unseen(_posts(spark))
    rescore_store(store, Lexicon.prepare(words))
    for handle in (store, posts_table(spark, path)):
        found = {r["id"]: (r["polarity"], r["subjectivity"], r["label"]) for r in handle.read().collect()}
        assert found == {i: (0.0, 0.0, "neutral") for i in (1, 2, 3)} | {4: (0.8, 0.6, "positive")}
    scores = ("polarity", "subjectivity", "label")
    assert _sorted(store.read().drop(*scores)) == _sorted(_posts(spark).drop(*scores))
    assert store.append_unseen(_posts(spark)) == 0
    assert store.append_unseen(_posts(spark).where("id = 1").withColumn("id", F.lit(5))) == 1
    assert store.read().count() == 5


def test_layout_orders_rows_within_files(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from posttone import jobs
    from posttone.plans.context import Dataset

    posts = jobs.stored_posts(Dataset(spark, sf001))
    path = work_dir(spark, "tests", "layout-order-" + run_id())
    layout.write_layout(posts, path)
    files = glob.glob(f"{path.removeprefix('file:')}/event_date=*/*.parquet")
    assert len({f.split("/")[-2] for f in files}) > 20
    for f in files:
        t = pq.ParquetFile(f).read(columns=["label", "timestamp"]).to_pylist()
        keys = [(r["label"], r["timestamp"] is not None, r["timestamp"]) for r in t]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0)), f
    assert layout.read_layout(spark, path).count() == posts.count()
