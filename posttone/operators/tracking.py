"""Keyword tracking rules and tweet normalization.

A rule's ``rule_text`` is a comma-separated keyword list typed by hand.
Each piece is cleaned and tokenized exactly like post text, so case, ``#``,
stray spaces and punctuation do not matter, and one piece may yield several
keyword tokens.  A post matches a rule when one of its tokens equals one of
the rule's keywords: whole tokens only, never part of a word.

Matching explodes each post's distinct tokens and joins them with the
keyword table, broadcast when its size is proven small; there is no cross
product of posts and rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.functions.text import clean_text, tokenize
from posttone.functions.time import format_event_time

# Keyword tables above this many rows are joined with a shuffle instead of
# being broadcast.
MAX_BROADCAST_KEYWORDS = 500_000


def rule_keywords(rules: DataFrame) -> DataFrame:
    """``(rule_id, tag, keyword)`` for every active rule, each keyword once."""
    active = rules.where(F.col("is_active") & F.col("rule_text").isNotNull())
    pieces = active.select(
        "rule_id", "tag", F.explode(F.split(F.col("rule_text"), ",")).alias("piece")
    )
    words = pieces.select(
        "rule_id", "tag", F.explode(tokenize(clean_text(F.col("piece")))).alias("keyword")
    )
    return words.dropDuplicates(["rule_id", "keyword"])


def _keyword_side(keywords: DataFrame) -> DataFrame:
    size = keywords.count()
    return F.broadcast(keywords) if size <= MAX_BROADCAST_KEYWORDS else keywords


def track_keywords(
    posts: DataFrame, keywords: DataFrame, key: str = "id", carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(key, rule_id, tag, *carry)`` for each post and each rule it matches.

    ``carry`` names post columns (such as polarity and label) to keep on the
    pairs, so a per-rule report needs no join back to the posts.
    """
    toks = posts.select(
        key, *carry, F.explode(F.array_distinct(F.col("tokens"))).alias("keyword")
    )
    pairs = toks.join(_keyword_side(keywords), "keyword", "inner")
    # A rule may match a post through several keywords; keep the pair once.
    return pairs.select(key, "rule_id", "tag", *carry).distinct()


def first_deliveries(tweets: DataFrame) -> DataFrame:
    """Each tweet once: the delivery with least received_at, then least text."""
    pick = F.min(F.struct("received_at", "text", "author_id", "created_at")).alias("_d")
    return tweets.groupBy("tweet_id").agg(pick).select(
        "tweet_id",
        F.col("_d.received_at").alias("received_at"),
        F.col("_d.text").alias("text"),
        F.col("_d.author_id").alias("author_id"),
        F.col("_d.created_at").alias("created_at"),
    )


def normalize_tweets(tweets: DataFrame) -> DataFrame:
    """Tweets as six-field wire posts (plus ``received_at``).

    A missing author becomes ``unknown``, a missing creation time becomes
    the receipt time; a live client reports no counts.
    """
    return tweets.select(
        F.col("tweet_id").alias("id"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        "text",
        F.coalesce(F.col("author_id").cast("string"), F.lit("unknown")).alias("user"),
        format_event_time(
            F.coalesce(F.col("created_at"), F.col("received_at")).cast("timestamp")
        ).alias("timestamp"),
        F.lit(None).cast("bigint").alias("like_count"),
        F.lit(None).cast("bigint").alias("retweet_count"),
    )
