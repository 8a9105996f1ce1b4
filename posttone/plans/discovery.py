"""What the tracking rules and the lexicon miss: hashtags on the rise, texts posted
again and again, and words whose use differs from their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posttone.functions.labels import LABELS, NEGATIVE, POSITIVE
from posttone.functions.text import clean_text, strip_urls, tokenize
from posttone.operators.tracking import rule_keywords
from posttone.plans.reports import POLARITY_DECIMALS, avg_polarity, polarity_count, polarity_sum

HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def hashtags(text: str) -> Column:
    """The distinct hashtags of a text outside its links, in lower case."""
    tags = F.regexp_extract_all(strip_urls(text), F.lit(HASHTAG_PATTERN), F.lit(1))
    return F.array_distinct(F.transform(tags, F.lower))


def hashtag_trends(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Posts, authors and tone of each hashtag and UTC day.

    ``previous_posts`` is the hashtag's number of posts on the calendar day
    before, and ``tracked`` tells whether an active rule has one of its words.
    Posts without a time are left out.

    Authors are counted exactly in two steps, by author first, so a
    hashtag with a large share of all posts is spread over many tasks.
    """
    tagged = posts.where("timestamp is not null").select(
        F.to_date("timestamp").alias("day"), F.explode(hashtags("text")).alias("hashtag"), "username", "polarity"
    )
    by_author = tagged.groupBy("day", "hashtag", "username").agg(
        F.count("*").alias("posts"), polarity_sum(), polarity_count()
    )
    daily = by_author.groupBy("day", "hashtag").agg(
        F.sum("posts").alias("posts"),
        F.count("username").alias("authors"),
        F.sum("_pol_sum").alias("_pol_sum"),
        F.sum("_pol_n").alias("_pol_n"),
    )
    keywords = rule_keywords(rules).select("keyword").distinct()
    tracked = (
        daily.select("hashtag").distinct()
        .select("hashtag", F.explode(tokenize(clean_text("hashtag"))).alias("keyword"))
        .join(keywords, "keyword", "left_semi")
        .select("hashtag", F.lit(True).alias("tracked"))
        .distinct()
    )
    # A hashtag has one row for each day here.
    before = Window.partitionBy("hashtag").orderBy("day")
    follows = F.lag("day").over(before) == F.date_sub("day", 1)
    return (
        daily.withColumn("previous_posts", F.when(follows, F.lag("posts").over(before)).otherwise(0))
        .join(tracked, "hashtag", "left")
        .select(
            "day", "hashtag", "posts", "authors", avg_polarity(), "previous_posts",
            F.coalesce("tracked", F.lit(False)).alias("tracked"),
        )
    )


def repeated_texts(posts: DataFrame) -> DataFrame:
    """Texts that two or more posts share but for numbers, links and mentions.

    ``pattern`` is the clean text with each run of digits as one 0.
    ``top_author`` has the most of its posts, and ``shift`` tells how far they
    move the mean polarity of all posts (null if there are no others).  Posts
    whose clean text is empty count in the means only.

    Posts are counted by author first, so that a text with a large share of all
    posts is spread over many tasks.
    """
    pattern = F.regexp_replace("clean_text", "[0-9]+", "0").alias("pattern")
    by_author = posts.groupBy(pattern, "username").agg(
        F.count("*").alias("posts"), polarity_sum(), polarity_count(),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
    )
    least_first = F.when(F.col("username").isNotNull(), F.struct(-F.col("posts"), "username"))
    shared = by_author.where("pattern != ''").groupBy("pattern").agg(
        F.sum("posts").alias("posts"),
        F.count("username").alias("authors"),
        F.min(least_first)["username"].alias("top_author"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("_pol_sum").alias("_pol_sum"),
        F.sum("_pol_n").alias("_pol_n"),
    )
    total, count = posts.agg(polarity_sum(), polarity_count()).first()
    total, count = F.lit(int(total or 0)), F.lit(count)
    others = F.try_divide((total - F.col("_pol_sum")).cast("double"), count - F.col("_pol_n"))
    return shared.where("posts > 1").select(
        "pattern", "posts", "authors", "top_author", "first_time", "last_time", avg_polarity(),
        ((total.cast("double") / count - others) / 10**POLARITY_DECIMALS).alias("shift"),
    )


def lexicon_review(labelled: DataFrame, entries: DataFrame) -> DataFrame:
    """How each word is used in hand-labelled posts, against its lexicon entry.

    ``tone`` compares the shares of positive and of negative posts that hold the
    word, from -1 to 1.  ``finding`` is ``missing`` for a word without an
    entry, and ``opposed`` where tone and polarity have opposite signs.
    """
    known = labelled.where(F.col("expected_label").isin(*LABELS))
    sizes = {r["expected_label"]: r["count"] for r in known.groupBy("expected_label").count().collect()}
    words = known.select("expected_label", F.explode(F.array_distinct(tokenize(clean_text("text")))).alias("word"))
    uses = words.groupBy("word").agg(*[F.count_if(F.col("expected_label") == name).alias(name) for name in LABELS])
    p, n = (
        F.col(name) / F.lit(float(sizes[name])) if name in sizes else F.lit(0.0) for name in (POSITIVE, NEGATIVE)
    )
    finding = F.when(F.col("entry").isNull(), "missing").when(F.col("tone") * F.col("polarity") < 0, "opposed")
    return (
        uses.withColumn("tone", F.try_divide(p - n, p + n))
        .join(entries.select("word", "polarity", F.lit(True).alias("entry")), "word", "left")
        .select("word", *LABELS, "tone", "polarity", finding.alias("finding"))
    )
