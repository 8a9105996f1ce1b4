"""Hashtag trends, the lexicon review, the comparison of scorers and the database
stream, against results worked out by hand.

All posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from posttone.functions.labels import LABELS
from posttone.ml.comparison import better_scorer, compare_scorers, unseen_predictions
from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import lexicon_scorer
from posttone.plans.discovery import hashtag_trends, lexicon_review, repeated_texts
from posttone.plans.reports import label_summary
from posttone.plans.thresholds import best_thresholds, rate_thresholds
from posttone.schemas import LEXICON_SCHEMA
from posttone.sources.jdbc import PostsDatabase, embedded

ENTRIES = [("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.6, 1.0, False), ("odd", 0.5, 0.6, 1.0, False)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.prepare(spark.createDataFrame(ENTRIES, LEXICON_SCHEMA))


def test_hashtag_trends_over_gaps_and_letter_case(spark):
    rows = [
        (1, "#Été #été x", "ann", 0.5), (1, "#ÉTÉ", "ann", 0.0), (1, "a#Data_1 www.x.y/#no", None, 0.1),
        (2, "#été", "bob", -0.3), (2, "#été", "ann", -0.3), (4, "#été", None, 0.0), (None, "#été", "ann", 1.0),
        (4, "# none", "ann", 0.0), (5, "##data_1", "ann", 0.0),
    ]
    times = [(d and dt.datetime(2025, 3, d, 23, 59), *rest) for d, *rest in rows]
    posts = spark.createDataFrame(times, "timestamp timestamp, text string, username string, polarity double")
    rules = spark.createDataFrame([(1, "t", "Data, x", True), (2, "u", "t", False)], "rule_id long, tag string, rule_text string, is_active boolean")
    found = {(r["day"].day, r["hashtag"]): tuple(r)[2:] for r in hashtag_trends(posts, rules).collect()}
    assert found == {
        (1, "été"): (2, 1, 0.25, 0, False),
        (1, "data_1"): (1, 0, 0.1, 0, True),
        (2, "été"): (2, 2, -0.3, 2, False),
        (4, "été"): (1, 0, 0.0, 0, False),
        (5, "data_1"): (1, 1, 0.0, 0, True),
    }


def test_repeated_texts_but_for_numbers(spark):
    rows = [
        ("now 23 off hurry", "bob", 1, 0.5), ("now 5 off hurry", "ann", None, 0.1), ("now 0 off hurry", None, 3, 0.0),
        ("now off hurry", "ann", 4, -0.2), ("", "ann", 5, 0.6), ("", "ann", 5, 0.6), ("7a", None, 2, 0.0), ("8a", None, 1, 0.0),
    ]
    times = [(t, u, d and dt.datetime(2025, 3, d), p) for t, u, d, p in rows]
    posts = spark.createDataFrame(times, "clean_text string, username string, timestamp timestamp, polarity double")
    found = {r["pattern"]: r for r in repeated_texts(posts).collect()}
    assert set(found) == {"now 0 off hurry", "0a"}
    row, unnamed = found["now 0 off hurry"], found["0a"]
    assert tuple(row)[1:7] == (3, 2, "ann", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3), 0.2)
    assert row["shift"] == pytest.approx(1.6 / 8 - 1.0 / 5)
    assert (unnamed["authors"], unnamed["top_author"]) == (0, None)
    assert unnamed["shift"] == pytest.approx(1.6 / 8 - 1.6 / 6)
    only = repeated_texts(posts.where("clean_text like '%a'")).first()
    assert (only["posts"], only["shift"]) == (2, None)
    assert repeated_texts(posts.limit(0)).count() == 0


def test_thresholds_against_every_pair_counted(spark):
    draw = random.Random(4)
    rows = [(draw.choice(LABELS), draw.choice((-1.0, -0.1, -0.0999, 0.0, 0.1, 0.1001, 0.57, 1.0))) for _ in range(60)]
    found = rate_thresholds(spark.createDataFrame(rows, "expected_label string, polarity double")).collect()
    assert len(found) == 101 * 101 and sum(r["best"] for r in found) == 1
    correct = {}
    for r in found:
        low, high = float(r["lower"]), float(r["upper"])
        given = [(e, "positive" if p > high else "negative" if p < low else "neutral") for e, p in rows]
        counts = tuple(sum(e == g == name for e, g in given) for name in ("positive", "neutral", "negative"))
        assert (r["positive_correct"], r["neutral_correct"], r["negative_correct"]) == counts, (low, high)
        assert r["accuracy"] == sum(counts) / len(rows)
        away = round(100 * abs(low + 0.1)) + round(100 * abs(high - 0.1))
        correct[-sum(counts), away, -low, high] = r["best"]
    assert correct[min(correct)]
    none = rate_thresholds(spark.createDataFrame([], "expected_label string, polarity double"))
    best = best_thresholds(none).first()
    assert (float(best["lower"]), float(best["upper"]), best["accuracy"], best["passed"]) == (-0.1, 0.1, 0.0, False)


def test_lexicon_review_finds_missing_and_opposed_words(spark, lexicon):
    rows = [("good day good", "positive"), ("Day odd", "negative"), ("odd", "negative"), ("good", "negative")]
    rows += [("table bad", "neutral"), (None, "positive"), ("good", " Positive"), ("good", None)]
    labelled = spark.createDataFrame(rows, "text string, expected_label string")
    found = {r["word"]: tuple(r)[1:] for r in lexicon_review(labelled, lexicon.entries).collect()}
    tone = (1 / 2 - 1 / 3) / (1 / 2 + 1 / 3)
    assert found == {
        "good": (1, 0, 1, tone, 0.7, None),
        "day": (1, 0, 1, tone, None, "missing"),
        "odd": (0, 0, 2, -1.0, 0.5, "opposed"),
        "table": (0, 1, 0, None, None, "missing"),
        "bad": (0, 1, 0, None, -0.7, None),
    }


def _labelled(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "post_id long, text string, expected_label string")


def test_the_model_labels_only_unseen_texts(spark, lexicon):
    """Texts are unique to their label, so only a model that saw them could know it."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(60)]
    rows = [(w, draw.choice(("positive", "neutral", "neutral", "negative"))) for w in words for _ in range(1)] * 3
    labelled = _labelled(spark, rows)
    found = unseen_predictions(labelled, num_trees=5, max_depth=5).collect()
    assert sorted(r["post_id"] for r in found) == list(range(len(rows)))
    right = sum(rows[r["post_id"]][1] == r["predicted_label"] for r in found)
    commonest = max(sum(r[1] == name for r in rows) for name in ("positive", "neutral", "negative"))
    assert right <= commonest + 0.1 * len(rows)


def test_comparison_counts_every_labelled_post(spark, lexicon):
    rows = [(f"good w{i}", "positive") for i in range(12)] + [(f"bad w{i}", "negative") for i in range(12)]
    rows += [("good", "negative"), (None, "positive"), ("good", "POSITIVE")]
    found = compare_scorers(_labelled(spark, rows), lexicon_scorer(lexicon), num_trees=10, max_depth=5).cache()
    by_label = {r["label"]: r for r in found.collect()}
    assert {k: (r["posts"], r["lexicon_correct"]) for k, r in by_label.items()} == {"positive": (12, 12), "negative": (13, 12)}
    assert by_label["negative"]["lexicon_accuracy"] == 12 / 13
    assert better_scorer(found) == "lexicon"
    assert better_scorer(found.limit(0)) is None


def test_one_text_leaves_nothing_to_fit_on(spark, lexicon):
    labelled = _labelled(spark, [("good", "positive")] * 3)
    assert [r["predicted_label"] for r in unseen_predictions(labelled).collect()] == [None] * 3
    assert compare_scorers(labelled, lexicon_scorer(lexicon)).first()["model_correct"] == 0
