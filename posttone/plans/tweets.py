"""The live-client path: tweets to tracked, capped wire posts.

Tweets a reconnecting client delivered twice count once (first delivery).
They are normalized to wire posts, matched against the active tracking
rules on their cleaned tokens, capped to the first posts by arrival when a
cap is set, and serialized as JSON messages for the post topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from posttone.operators.encode import wire_json
from posttone.operators.enrich import add_text_features, label_text
from posttone.operators.scoring import Scorer
from posttone.operators.tracking import (
    first_deliveries,
    normalize_tweets,
    rule_keywords,
    track_keywords,
)
from posttone.plans.reports import label_summary

WIRE_COLUMNS = ["id", "text", "user", "timestamp", "like_count", "retweet_count"]


def delivered_posts(tweets: DataFrame) -> DataFrame:
    """Each tweet once, as a wire post with its receipt time."""
    return normalize_tweets(first_deliveries(tweets))


def cap_posts(posts: DataFrame, n: int = 1000, order: tuple[str, ...] = ("received_at", "id")) -> DataFrame:
    """The first ``n`` posts by arrival; 0 keeps all.

    The cap is the feature: a per-partition top-n merged in one task holding
    at most ``n`` rows.
    """
    if n <= 0:
        return posts
    return posts.orderBy(*order).limit(n)


def tracked_pairs(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(id, rule_id, tag)`` for wire posts matching active rules."""
    featured = add_text_features(posts.select("id", "text"))
    return track_keywords(featured, rule_keywords(rules))


def tracked_posts(tweets: DataFrame, rules: DataFrame) -> DataFrame:
    """Delivered posts that match at least one active rule."""
    return tracked_delivered(delivered_posts(tweets), rules)


def tracked_delivered(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Wire posts (from :func:`delivered_posts`) matching an active rule."""
    matched = tracked_pairs(posts, rules).select("id").distinct()
    return posts.join(matched, "id", "left_semi")


def publishable(posts: DataFrame, rules: DataFrame, max_posts: int = 1000) -> DataFrame:
    """Tracked, capped delivered posts with their JSON ``value``."""
    kept = cap_posts(tracked_delivered(posts, rules), max_posts)
    return kept.select(*WIRE_COLUMNS, wire_json(*WIRE_COLUMNS).alias("value"))


def ingest_tweets(tweets: DataFrame, rules: DataFrame, max_posts: int = 1000) -> DataFrame:
    """Tracked, capped wire posts with their JSON ``value``."""
    return publishable(delivered_posts(tweets), rules, max_posts)


def tracked_tweet_sentiment(tweets: DataFrame, rules: DataFrame, scorer: Scorer) -> DataFrame:
    """Label summary of delivered tweets per (rule, label); no cap."""
    return tracked_post_sentiment(delivered_posts(tweets).select("id", "text"), rules, scorer)


def tracked_post_sentiment(posts: DataFrame, rules: DataFrame, scorer: Scorer) -> DataFrame:
    """Label summary per (rule, label) of wire posts ``(id, text)``."""
    labelled = label_text(posts, ["id"], scorer)
    pairs = track_keywords(labelled, rule_keywords(rules), carry=("polarity", "label"))
    return label_summary(pairs, by=("rule_id", "tag"))


def keyword_sentiment_summary(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Label summary of stored posts per tracking rule, on stored tokens."""
    pairs = track_keywords(
        posts.select("id", "tokens", "polarity", "label"),
        rule_keywords(rules),
        carry=("polarity", "label"),
    )
    return label_summary(pairs, by=("rule_id", "tag"))


def capped_ids(posts: DataFrame, n: int) -> DataFrame:
    return cap_posts(posts, n).select("id", "received_at", "text")

