"""Physical plans: shuffles, pushdown, pruning and no Python on the hot path."""

from __future__ import annotations

import datetime as dt
import re

from posttone import jobs
from posttone.plans.context import Dataset
from posttone.operators.enrich import enrich, label_text, pack_tokens, prepare, unpack_tokens
from posttone.plans.incremental import _by_date
from posttone.plans.ingest import lean_checked
from posttone.plans.reports import filter_time_range, top_negative_authors
from posttone.plans.rescore import rescore
from posttone.streaming.landing import ARRIVAL_KEY, records_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_reuses_the_id_partitioning(spark, sf001):
    ds = Dataset(spark, sf001)
    ds.lexicon().entries.count()
    # Posts hash-partitioned by id, as the first-arrival dedupe leaves them.
    posts = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["very good", "not bad at all", "", "plain words"])],
        "id bigint, text string",
    ).repartition(8, "id")
    plan = _plan(label_text(posts, ["id"], ds.scorer()))
    on_id = re.findall(r"Exchange hashpartitioning\(id#\d+L, \d+\), (\w+)", plan)
    # only the input's own repartitioning; the per-post aggregate and the
    # join back add no exchange of their own
    assert on_id and set(on_id) == {"REPARTITION_BY_NUM"}, on_id
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_parse_runs_once_per_record(spark, sf001):
    ds = Dataset(spark, sf001)
    accepted = lean_checked(ds.messages()).where("reject_reason IS NULL").select("id", "text")
    assert _plan(accepted).count("from_json(") == 1


def test_report_filters_reach_the_scan(spark, sf001):
    posts = jobs.stored_posts(Dataset(spark, sf001))
    lo, hi = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 8)
    plan = _plan(filter_time_range(posts, lo, hi))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(f.split(":")[0] for f in read_schema.split(",")) == {"id", "timestamp", "polarity", "label"}


def test_top_k_does_not_sort_everything(spark, sf001):
    posts = jobs.stored_posts(Dataset(spark, sf001))
    plan = _plan(top_negative_authors(posts, 10))
    assert "TakeOrderedAndProject" in plan


def test_tokens_come_back_after_a_shuffle(spark):
    rows = [(1, "very good", ["very", "good"]), (2, "", []), (3, "one two", ["one two"]), (4, "a", None), (5, None, [])]
    posts = spark.createDataFrame(rows, "id bigint, clean_text string, tokens array<string>")
    packed = pack_tokens(posts)
    assert {r["id"] for r in packed.where("tokens IS NOT NULL").collect()} == {3}
    found = unpack_tokens(packed.repartition(3, "id"))
    assert found.columns == posts.columns
    assert sorted(map(tuple, found.collect())) == rows


def test_posts_are_stored_by_date_without_shuffling_tokens(spark, sf001):
    stored = jobs.up_to_date(Dataset(spark, sf001)).table.read()
    above, below = _plan(_by_date(stored)).split("Exchange", 1)
    assert "array_remove(split(" in above and "<=> tokens#" in below


def test_rescoring_shuffles_no_tokens(spark, sf001):
    ds = Dataset(spark, sf001)
    above, below = _plan(rescore(jobs.stored_posts(ds), ds.lexicon())).split("Join", 1)
    assert "array_remove(split(" in above and "<=> tokens#" in below


def test_new_posts_of_a_stream_are_shuffled_once(spark, sf001):
    key = "id bigint, broker_time timestamp, kpartition int, koffset bigint"
    fields = "text string, username string, timestamp string, like_count bigint, retweet_count bigint"
    at = dt.datetime(2025, 3, 1)
    record = (1, at, 0, 5, "good", "ann", None, 1, 1)
    landed = spark.createDataFrame([record, record, (1, at, 0, 6, "bad", "ann", None, 1, 1)], f"{key}, {fields}")
    records = records_of(landed, spark.createDataFrame([record[:4]], key).hint("merge"))
    posts = enrich(prepare(records), ARRIVAL_KEY, Dataset(spark, sf001).scorer(), prepared=True)
    assert [(r["id"], r["text"]) for r in posts.collect()] == [(1, "good")]
    # The join shuffles the records; dropping copies needs nothing more.
    assert "Exchange" not in _plan(records).split("SortMergeJoin", 1)[0]
