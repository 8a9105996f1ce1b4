"""Why the tone of posts changed from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import TERM_DECIMALS, term_values


def tone_changes(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """What each word adds to a week's mean polarity, and to its change.

    A post's polarity is the mean of its terms, so each term has its share in it.
    ``contribution`` is the sum of a word's shares, divided by all posts of the week;
    the changes of a week add up to the change of its mean polarity.  Weeks start on
    Monday; those without posts in the week before are left out, as are posts
    without a time.

    Only terms are shuffled, once by post.  Shares with the same number of terms are
    summed as integers before they are divided.
    """
    timed = posts.where("timestamp is not null").select(
        "id", F.to_date(F.date_trunc("week", "timestamp")).alias("week"), "tokens"
    )
    sizes = timed.groupBy("week").agg(F.count("*").alias("size"))
    in_post = (
        term_values(timed, ["id", "week"], lexicon)
        .repartition("id")
        .groupBy("id", "week", "word")
        .agg(F.sum("pol6").alias("polarity"), F.count("*").alias("uses"))
        .withColumn("terms", F.sum("uses").over(Window.partitionBy("id")))
    )
    words = (
        in_post.groupBy("week", "word", "terms")
        .agg(F.sum("polarity").alias("polarity"), F.count("*").alias("posts"))
        .groupBy("week", "word")
        .agg(F.sum(F.col("polarity") / F.col("terms")).alias("shares"), F.sum("posts").alias("posts"))
        .join(sizes, "week")
        .withColumn("contribution", F.col("shares") / 10**TERM_DECIMALS / F.col("size"))
    )
    none = F.lit(0.0)
    now = F.struct("week", "posts", "contribution", none.alias("previous"))
    later = F.struct(
        F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("posts"),
        none.alias("contribution"), F.col("contribution").alias("previous"),
    )
    follows = sizes.join(sizes.select(F.date_add("week", 7).alias("week")), "week", "left_semi")
    return (
        words.select("word", F.inline(F.array(now, later)))
        .groupBy("week", "word")
        .agg(*[F.sum(name).alias(name) for name in ("posts", "contribution", "previous")])
        .join(follows, "week", "left_semi")
        .withColumn("change", F.col("contribution") - F.col("previous"))
    )
