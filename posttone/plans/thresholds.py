"""Polarity thresholds tuned to hand labels.

For feeds on which the standard thresholds label too few posts right.  Posts are
counted once, by the steps of 0.01 between which their polarity lies; every pair
of thresholds is then rated from sums of these counts, so the work on pairs
doesn't grow with the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posttone.functions.labels import LABELS, NEGATIVE, NEGATIVE_BELOW, NEUTRAL, POSITIVE, POSITIVE_ABOVE, scaled
from posttone.operators.enrich import label_text
from posttone.operators.scoring import Scorer
from posttone.plans.evaluation import ACCURACY_TARGET

STEPS = 100  # thresholds between 0 and 1, and between -1 and 0


def threshold_grid(labelled: DataFrame, scorer: Scorer) -> DataFrame:
    """How many posts each pair of thresholds labels right, and the best pair.

    Posts above ``upper`` are positive and those below ``lower`` negative.  Of
    equally accurate pairs, the best is the nearest to the standard one, then
    that with the greatest ``lower``, then that with the least ``upper``.  Posts
    without one of the three hand labels are left out; repeated texts each count.
    """
    known = labelled.where(F.col("expected_label").isin(*LABELS)).select("post_id", "text", "expected_label")
    return rate_thresholds(label_text(known, ["post_id"], scorer))


def rate_thresholds(scored: DataFrame) -> DataFrame:
    """``threshold_grid`` of rows of ``expected_label, polarity``."""
    # A polarity is less than the steps from the first place on, and at most
    # those from the second place on.
    units = scaled("polarity", 4) / F.lit(10_000 // STEPS)
    places = F.array(
        F.struct((F.floor(units) + 1).cast("int").alias("step"), F.lit("below").alias("side")),
        F.struct(F.ceil(units).cast("int").alias("step"), F.lit("upto").alias("side")),
    )
    counted = scored.groupBy("expected_label", places.alias("places"))
    counted = counted.agg(F.count("*").alias("n")).select("expected_label", "n", F.inline("places"))

    def count(label: str, side: str) -> Column:
        return F.sum(F.when((F.col("expected_label") == label) & (F.col("side") == side), F.col("n")).otherwise(0))

    steps = scored.sparkSession.range(-STEPS, STEPS + 2).select(F.col("id").cast("int").alias("step"))
    sums = steps.join(
        counted.groupBy("step").agg(
            count(NEGATIVE, "below").alias("negative_below"),
            count(NEUTRAL, "below").alias("neutral_below"),
            count(NEUTRAL, "upto").alias("neutral_upto"),
            count(POSITIVE, "upto").alias("positive_upto"),
            F.sum(F.when(F.col("side") == "upto", F.col("n"))).alias("rows"),
        ),
        "step",
        "left",
    ).na.fill(0)
    # One row per step from here on, whatever the number of posts.
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [c for c in sums.columns if c != "step"]
    running = sums.select("step", *[F.sum(c).over(so_far).alias(c) for c in names])
    at = running.agg(F.map_from_entries(F.collect_list(F.struct("step", F.struct(*names)))).alias("at"))
    pairs = at.withColumn("low", F.explode(F.sequence(F.lit(-STEPS), F.lit(0))))
    pairs = pairs.withColumn("high", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))
    low, high, last = F.col("at")[F.col("low")], F.col("at")[F.col("high")], F.col("at")[F.lit(STEPS + 1)]
    rated = pairs.select(
        "low",
        "high",
        (last["positive_upto"] - high["positive_upto"]).alias("positive_correct"),
        (high["neutral_upto"] - low["neutral_below"]).alias("neutral_correct"),
        low["negative_below"].alias("negative_correct"),
        last["rows"].alias("rows"),
    ).withColumn("correct", F.expr("positive_correct + neutral_correct + negative_correct"))
    away = F.abs(F.col("low") - round(NEGATIVE_BELOW * STEPS)) + F.abs(F.col("high") - round(POSITIVE_ABOVE * STEPS))
    order = Window.orderBy(F.desc("correct"), away, F.desc("low"), "high")
    return rated.select(
        (F.col("low").cast("decimal(5,0)") / STEPS).cast("decimal(3,2)").alias("lower"),
        (F.col("high").cast("decimal(5,0)") / STEPS).cast("decimal(3,2)").alias("upper"),
        "positive_correct",
        "neutral_correct",
        "negative_correct",
        F.coalesce(F.try_divide("correct", "rows"), F.lit(0.0)).alias("accuracy"),
        (F.row_number().over(order) == 1).alias("best"),
    )


def best_thresholds(rated: DataFrame, target: float = ACCURACY_TARGET) -> DataFrame:
    """The best pair, and whether it meets the target accuracy (inclusive)."""
    return rated.where("best").select("lower", "upper", "accuracy", (F.col("accuracy") >= target).alias("passed"))
