"""Reports over the stored posts table.

Every report is one aggregation whose partial step runs map-side, so a
label, day or author holding a large share of posts never concentrates raw
rows in one task.  Average polarity is computed exactly: polarity has four
decimals, so it is summed as an integer count of 1e-4 units and rounded
half away from zero at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posttone.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, exact_mean, scaled

POLARITY_DECIMALS = 4


def polarity_sum() -> Column:
    return F.sum(scaled(F.col("polarity"), POLARITY_DECIMALS)).alias("_pol_sum")


def polarity_count() -> Column:
    return F.count("polarity").alias("_pol_n")


def avg_polarity() -> Column:
    """Final exact mean, from the two partial columns above."""
    return exact_mean(
        F.col("_pol_sum"), F.col("_pol_n"), POLARITY_DECIMALS, POLARITY_DECIMALS
    ).alias("avg_polarity")


def post_count(posts: DataFrame) -> DataFrame:
    return posts.agg(F.count(F.lit(1)).alias("posts"))


def label_summary(posts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per label (and optional extra keys): total posts and avg polarity."""
    keys = [*by, "label"]
    agg = posts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), polarity_sum(), polarity_count()
    )
    return agg.select(*keys, "total", avg_polarity())


def register_summary_view(posts: DataFrame, name: str = "post_summary") -> DataFrame:
    """Publish the label summary as a temporary view for SQL users."""
    label_summary(posts).createOrReplaceTempView(name)
    return posts.sparkSession.table(name)


def sentiment_by_window(posts: DataFrame, width: str = "1 hour") -> DataFrame:
    """Label summary per tumbling event-time window aligned to the epoch."""
    timed = posts.where(F.col("timestamp").isNotNull())
    agg = timed.groupBy(F.window("timestamp", width).alias("w"), "label").agg(
        F.count(F.lit(1)).alias("total"), polarity_sum(), polarity_count()
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "label",
        "total",
        avg_polarity(),
    )


def daily_label_share(posts: DataFrame) -> DataFrame:
    """Per UTC day and label: total, share of the day's posts, avg polarity."""
    timed = posts.where(F.col("timestamp").isNotNull()).withColumn(
        "day", F.to_date(F.col("timestamp"))
    )
    summary = label_summary(timed, by=("day",))
    # At most three labels per day, so the per-day window is tiny.
    day_total = F.sum("total").over(Window.partitionBy("day"))
    return summary.select(
        "day",
        "label",
        "total",
        (F.col("total") / day_total).alias("share"),
        "avg_polarity",
    )


def engagement_by_label(posts: DataFrame) -> DataFrame:
    return posts.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("like_count").alias("counted"),
        F.avg("like_count").alias("avg_like_count"),
        F.avg("retweet_count").alias("avg_retweet_count"),
    )


def _label_count(label: str) -> Column:
    return F.count_if(F.col("label") == label).alias(label)


def author_label_summary(posts: DataFrame) -> DataFrame:
    agg = posts.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        _label_count(POSITIVE),
        _label_count(NEUTRAL),
        _label_count(NEGATIVE),
        polarity_sum(),
        polarity_count(),
    )
    return agg.select(
        "username", "posts", POSITIVE, NEUTRAL, NEGATIVE, avg_polarity()
    )


def top_negative_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` usernames with most negative posts; ties by username."""
    per_author = (
        posts.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(_label_count(NEGATIVE), F.count(F.lit(1)).alias("posts"))
        .where(F.col(NEGATIVE) > 0)
    )
    order = [F.col(NEGATIVE).desc(), F.col("username").asc()]
    top = per_author.orderBy(*order).limit(k)
    # k rows only: ranking them in one partition is free.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "username", NEGATIVE, "posts")


def approx_distinct_authors_by_label(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null usernames per label."""
    return posts.groupBy("label").agg(
        F.approx_count_distinct("username", rsd).cast("bigint").alias("authors")
    )


def polarity_quantiles_by_label(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of polarity per label (rank error <= n/accuracy)."""
    q = F.percentile_approx("polarity", [0.25, 0.5, 0.75], accuracy)
    return posts.groupBy("label").agg(q.alias("q")).select(
        "label",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def filter_time_range(posts: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Posts with ``lo <= timestamp < hi``; null times never match."""
    ts = F.col("timestamp")
    return posts.where((ts >= F.lit(lo)) & (ts < F.lit(hi))).select(
        "id", "timestamp", "label", "polarity"
    )


def filter_label(posts: DataFrame, labels: tuple[str, ...] = (NEGATIVE,)) -> DataFrame:
    """Posts whose label is one of ``labels`` (exact names)."""
    if not labels:
        return posts.where(F.lit(False)).select("id", "label", "polarity", "timestamp")
    return posts.where(F.col("label").isin(*labels)).select(
        "id", "label", "polarity", "timestamp"
    )


def preview_posts(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` posts with least id (a top-n, not a full sort)."""
    return posts.select("id", "clean_text", "tokens", "label").orderBy("id").limit(n)


def label_drift(posts: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC day and label: the label's share of the day's posts, its mean
    share over the previous ``days`` days that had posts, and the difference.

    Works on the per-day summary (at most three rows a day), so the windows
    over days are small whatever the number of posts.
    """
    daily = daily_label_share(posts)
    # Every label on every day with posts, so a label missing on a day
    # counts as a share of 0 in later trailing means.
    all_labels = F.array(*[F.lit(x) for x in (POSITIVE, NEUTRAL, NEGATIVE)])
    grid = daily.select("day").distinct().select("day", F.explode(all_labels).alias("label"))
    full = grid.join(daily.select("day", "label", "share"), ["day", "label"], "left").fillna(
        0.0, subset=["share"]
    )
    trailing = Window.partitionBy("label").orderBy("day").rowsBetween(-days, -1)
    return full.select(
        "day",
        "label",
        "share",
        F.avg("share").over(trailing).alias("trailing_share"),
    ).withColumn("drift", F.col("share") - F.col("trailing_share"))


def author_daily_activity(posts: DataFrame) -> DataFrame:
    """Per username and UTC day: posts, label counts and the author's share
    of the day's posts, to spot bursts from single accounts.

    One map-side-combined aggregation by (username, day); the day totals are
    a second aggregation with one row per day, which is broadcast.
    """
    timed = posts.where(F.col("timestamp").isNotNull()).withColumn(
        "day", F.to_date(F.col("timestamp"))
    )
    per_author = timed.groupBy("username", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        _label_count(POSITIVE),
        _label_count(NEUTRAL),
        _label_count(NEGATIVE),
    )
    per_day = timed.groupBy("day").agg(F.count(F.lit(1)).alias("day_posts"))
    return per_author.join(F.broadcast(per_day), "day").select(
        "username",
        "day",
        "posts",
        POSITIVE,
        NEUTRAL,
        NEGATIVE,
        (F.col("posts") / F.col("day_posts")).alias("share_of_day"),
    )
