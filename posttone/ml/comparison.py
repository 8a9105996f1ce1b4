"""The learned classifier against the lexicon scorer, on posts it has not seen."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.ml.model import ACCURACY_TARGET, fit, predict, training_rows
from posttone.operators.scoring import Scorer
from posttone.plans.evaluation import predict_labels

LOG = logging.getLogger(__name__)
FOLDS = 5


def unseen_predictions(labelled: DataFrame, folds: int = FOLDS, **params) -> DataFrame:
    """``post_id, predicted_label``, each by a model fitted on the other folds.

    Posts are dealt to folds by their text, so equal texts share one: no model
    has seen a text that it labels.  A fold that leaves nothing to fit on
    gets null labels.
    """
    rows = training_rows(labelled).withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds)))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    parts = []
    for fold in sorted(sizes):
        own = rows.where(F.col("fold") == fold)
        if len(sizes) == 1:
            parts.append(own.select("post_id", F.lit(None).cast("string").alias("predicted_label")))
        else:
            parts.append(predict(fit(rows.where(F.col("fold") != fold), **params), own, "post_id"))
    if not parts:
        return rows.select("post_id", F.lit(None).cast("string").alias("predicted_label"))
    return reduce(DataFrame.unionByName, parts)


def compare_scorers(labelled: DataFrame, scorer: Scorer, **params) -> DataFrame:
    """Posts, correct labels and accuracy of both scorers, for each hand label."""
    by_lexicon = predict_labels(training_rows(labelled), scorer)
    both = by_lexicon.join(unseen_predictions(labelled, **params), "post_id")
    right = {
        "lexicon_correct": F.col("label") == F.col("expected_label"),
        "model_correct": F.coalesce(F.col("predicted_label") == F.col("expected_label"), F.lit(False)),
    }
    counts = both.groupBy(F.col("expected_label").alias("hand_label")).agg(
        F.count("*").alias("posts"), *[F.count_if(test).alias(name) for name, test in right.items()]
    )
    return counts.select(
        F.col("hand_label").alias("label"), "posts", *right,
        *[(F.col(name) / F.col("posts")).alias(name.replace("correct", "accuracy")) for name in right],
    )


def better_scorer(comparison: DataFrame) -> str | None:
    """``model`` or ``lexicon``, whichever is right more often; None without posts.

    Logs both accuracies with the target.  The lexicon wins a tie.
    """
    total = comparison.agg(F.sum("posts"), F.sum("lexicon_correct"), F.sum("model_correct")).first()
    if not total[0]:
        return None
    for name, correct in zip(("lexicon", "model"), total[1:]):
        met = "met" if correct / total[0] >= ACCURACY_TARGET else "NOT met"
        LOG.info("%s accuracy %.4f (target %.2f): %s", name, correct / total[0], ACCURACY_TARGET, met)
    return "model" if total[2] > total[1] else "lexicon"
