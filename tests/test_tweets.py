"""Tweets: normalization, first delivery, rule keywords, tracking, cap.

Tweets and rules are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from posttone.operators.enrich import add_text_features
from posttone.operators.tracking import first_deliveries, normalize_tweets, rule_keywords, track_keywords
from posttone.plans.tweets import cap_posts, delivered_posts, ingest_tweets

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)
TWEETS = "tweet_id bigint, text string, author_id bigint, created_at timestamp, received_at timestamp"
RULES = "rule_id bigint, tag string, rule_text string, is_active boolean, created_at timestamp"


def _tweets(spark):
    rows = [
        (10, "New #Deal on the BATTERY", 7, T0, T0 + dt.timedelta(seconds=1)),
        (10, "New #Deal on the BATTERY", 7, T0, T0 + dt.timedelta(minutes=5)),  # redelivery
        (11, "my café and coffee", None, None, T0 + dt.timedelta(seconds=2)),
        (12, "nothing tracked here, batteryless", 8, T0, T0 + dt.timedelta(seconds=3)),
        (13, "login password reset", 9, T0, T0 + dt.timedelta(seconds=2)),
    ]
    return spark.createDataFrame(rows, TWEETS)


def _rules(spark):
    rows = [
        (1, "devices", "Battery, charger ,USB", True, T0),
        (2, "promo", "#Deal,sale", True, T0),
        (3, "cafe", "café", True, T0),
        (4, "accounts", "login password account", True, T0),
        (5, "archived", "coffee", False, T0),
        (6, "empty", "", True, T0),
        (7, "unset", None, True, T0),
        (8, "food", "coffee,,pizza,", True, T0),
    ]
    return spark.createDataFrame(rows, RULES)


def test_rule_keywords(spark):
    got = {(r["rule_id"], r["keyword"]) for r in rule_keywords(_rules(spark)).collect()}
    assert got == {
        (1, "battery"), (1, "charger"), (1, "usb"), (2, "deal"), (2, "sale"), (3, "caf"),
        (4, "login"), (4, "password"), (4, "account"), (8, "coffee"), (8, "pizza"),
    }


def test_normalize_and_first_delivery(spark):
    rows = {r["id"]: r for r in normalize_tweets(first_deliveries(_tweets(spark))).collect()}
    assert rows[11]["user"] == "unknown"
    assert rows[11]["timestamp"] == "2025-03-01T10:00:02.000000Z"
    assert rows[10]["timestamp"] == "2025-03-01T10:00:00.000000Z"
    assert rows[10]["received_at"] == T0 + dt.timedelta(seconds=1)
    assert rows[10]["like_count"] is None and rows[10]["retweet_count"] is None
    assert normalize_tweets(_tweets(spark)).count() == 5


def test_track_keywords_whole_tokens(spark):
    posts = add_text_features(delivered_posts(_tweets(spark)).select("id", "text"))
    got = sorted((r["id"], r["rule_id"]) for r in track_keywords(posts, rule_keywords(_rules(spark))).collect())
    assert got == [(10, 1), (10, 2), (11, 3), (11, 8), (13, 4)]


def test_cap_and_ingest(spark):
    posts = delivered_posts(_tweets(spark))
    assert [r["id"] for r in cap_posts(posts, 2).collect()] == [10, 11]
    assert cap_posts(posts, 0).count() == 4
    published = ingest_tweets(_tweets(spark), _rules(spark), max_posts=2).collect()
    assert [r["id"] for r in published] == [10, 11]
    assert '"like_count":null' in published[0]["value"]
