"""Reports over a few posts made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from posttone.plans import evaluation, reports

FIRST, SECOND = dt.date(2025, 4, 1), dt.date(2025, 4, 2)


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (1, "ann", dt.datetime(2025, 4, 1, 10), 4, 2, 0.5, "positive"),
        (2, "ann", dt.datetime(2025, 4, 1, 11), None, None, -0.5, "negative"),
        (3, "bob", dt.datetime(2025, 4, 1, 12), 2, 0, 0.0, "neutral"),
        (4, "bob", dt.datetime(2025, 4, 1, 23, 59), 0, 1, 0.25, "positive"),
        (5, "ann", dt.datetime(2025, 4, 2), 10, 1, -0.2, "negative"),
        (6, None, None, 6, None, -0.4, "negative"),
    ]
    return spark.createDataFrame(
        rows,
        "id long, username string, timestamp timestamp, like_count long, retweet_count long, polarity double, label string",
    )


@pytest.fixture(scope="module")
def predicted(spark):
    rows = [
        (1, "a", "positive", "positive"),
        (2, "b", "positive", "negative"),
        (3, "c", "neutral", "neutral"),
        (4, "d", "neutral", "positive"),
        (5, "e", None, "neutral"),
        (6, "f", " Positive", "positive"),
    ]
    return spark.createDataFrame(rows, "post_id long, text string, expected_label string, label string")


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_engagement_by_label(posts):
    assert _rows(reports.engagement_by_label(posts)) == {
        ("positive", 2, 2, 2.0, 1.5),
        ("neutral", 1, 1, 2.0, 0.0),
        ("negative", 3, 2, 8.0, 1.0),
    }


def test_author_label_summary(posts):
    assert _rows(reports.author_label_summary(posts)) == {
        ("ann", 3, 1, 0, 2, -0.0667),
        ("bob", 2, 1, 1, 0, 0.125),
        (None, 1, 0, 0, 1, -0.4),
    }


def test_top_negative_authors(posts):
    assert _rows(reports.top_negative_authors(posts)) == {(1, "ann", 2, 3)}


def test_daily_label_share(posts):
    assert _rows(reports.daily_label_share(posts)) == {
        (FIRST, "positive", 2, 0.5, 0.375),
        (FIRST, "neutral", 1, 0.25, 0.0),
        (FIRST, "negative", 1, 0.25, -0.5),
        (SECOND, "negative", 1, 1.0, -0.2),
    }


def test_label_drift(posts):
    assert _rows(reports.label_drift(posts)) == {
        (FIRST, "positive", 0.5, None, None),
        (FIRST, "neutral", 0.25, None, None),
        (FIRST, "negative", 0.25, None, None),
        (SECOND, "positive", 0.0, 0.5, -0.5),
        (SECOND, "neutral", 0.0, 0.25, -0.25),
        (SECOND, "negative", 1.0, 0.25, 0.75),
    }


def test_author_daily_activity(posts):
    assert _rows(reports.author_daily_activity(posts)) == {
        ("ann", FIRST, 2, 1, 0, 1, 0.5),
        ("bob", FIRST, 2, 1, 1, 0, 0.5),
        ("ann", SECOND, 1, 0, 0, 1, 1.0),
    }


def test_errors_of_predicted_labels(predicted):
    wrong = evaluation.misclassified(predicted)
    assert {r["post_id"] for r in wrong.collect()} == {2, 4, 5, 6}
    assert [r["post_id"] for r in evaluation.error_examples(predicted, 2).collect()] == [2, 4]
    assert _rows(evaluation.label_accuracy(predicted)) == {(6, 2, 2 / 6)}


def test_label_confusion(predicted):
    assert _rows(evaluation.label_confusion(predicted)) == {
        ("positive", "positive", 1),
        ("positive", "negative", 1),
        ("neutral", "neutral", 1),
        ("neutral", "positive", 1),
        (None, "neutral", 1),
        (" Positive", "positive", 1),
    }


def test_label_precision_recall(predicted):
    found = {r["label"]: tuple(r)[1:] for r in evaluation.label_precision_recall(predicted).collect()}
    assert found["positive"] == pytest.approx((3, 2, 1, 1 / 3, 1 / 2, 0.4))
    assert found["neutral"] == (2, 2, 1, 0.5, 0.5, 0.5)
    assert found["negative"] == (1, 0, 0, 0.0, None, None)
