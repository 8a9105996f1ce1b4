"""Accuracy of the lexicon pipeline against hand-labelled posts.

Labelled posts go through the real enrichment (clean, tokenize, score,
classify), so the evaluation measures what the stream stores.  A row is
correct when its hand label equals the predicted label exactly: odd case,
stray spaces and null hand labels never match.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.functions.labels import LABELS
from posttone.operators.enrich import label_text
from posttone.operators.scoring import Scorer

LOG = logging.getLogger(__name__)

ACCURACY_TARGET = 0.70
EXAMPLES = 10
DEFAULT_SAMPLE = 5000


def evaluation_sample(labelled: DataFrame, n: int = DEFAULT_SAMPLE) -> DataFrame:
    """The ``n`` labelled posts with least post_id; 0 means all of them.

    ``n`` bounds the single task that merges the per-partition top-n.
    """
    if n <= 0:
        return labelled
    return labelled.orderBy("post_id").limit(n)


def predict_labels(labelled: DataFrame, scorer: Scorer) -> DataFrame:
    """Labelled posts with the pipeline's ``label``; null text is neutral."""
    rows = labelled.select("post_id", "text", "expected_label")
    return label_text(rows, ["post_id"], scorer).select(
        "post_id", "text", "expected_label", "label"
    )


def _correct():
    return F.coalesce(F.col("expected_label") == F.col("label"), F.lit(False))


def label_accuracy(predicted: DataFrame) -> DataFrame:
    """One row: total, correct and accuracy (0.0 with no rows)."""
    agg = predicted.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_correct()).alias("correct")
    )
    accuracy = F.coalesce(F.try_divide(F.col("correct"), F.col("total")), F.lit(0.0))
    return agg.select("total", "correct", accuracy.cast("double").alias("accuracy"))


def accuracy_gate(accuracy: DataFrame, target: float = ACCURACY_TARGET) -> DataFrame:
    """Add ``target`` and ``passed`` (accuracy at least target, inclusive)."""
    return accuracy.select(
        "accuracy",
        F.lit(float(target)).alias("target"),
        (F.col("accuracy") >= F.lit(float(target))).alias("passed"),
    )


def misclassified(predicted: DataFrame) -> DataFrame:
    """Rows whose hand label differs from the predicted one."""
    return predicted.where(~_correct()).select(
        "post_id", "text", "expected_label", "label"
    )


def error_examples(predicted: DataFrame, n: int = EXAMPLES) -> DataFrame:
    return misclassified(predicted).orderBy("post_id").limit(n)


def label_confusion(predicted: DataFrame) -> DataFrame:
    return predicted.groupBy("expected_label", "label").agg(
        F.count(F.lit(1)).alias("posts")
    )


def label_precision_recall(predicted: DataFrame) -> DataFrame:
    """Precision, recall and F1 per sentiment label, from one pass of counts."""
    counts = []
    for lab in LABELS:
        pred = F.col("label") == lab
        act = F.coalesce(F.col("expected_label") == lab, F.lit(False))
        counts += [
            F.count_if(pred).alias(f"{lab}_predicted"),
            F.count_if(act).alias(f"{lab}_actual"),
            F.count_if(pred & act).alias(f"{lab}_hits"),
        ]
    wide = predicted.agg(*counts)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(lab).alias("label"),
                    F.col(f"{lab}_predicted").alias("predicted"),
                    F.col(f"{lab}_actual").alias("actual"),
                    F.col(f"{lab}_hits").alias("hits"),
                )
                for lab in LABELS
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.*")
    precision = F.try_divide(F.col("hits"), F.col("predicted")).cast("double")
    recall = F.try_divide(F.col("hits"), F.col("actual")).cast("double")
    with_pr = long.withColumns({"precision": precision, "recall": recall})
    p, r = F.col("precision"), F.col("recall")
    f1 = (
        F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
        .when((p + r) == 0, F.lit(0.0))
        .otherwise(2 * p * r / (p + r))
    )
    return with_pr.withColumn("f1", f1)


@dataclass
class Validation:
    """Outcome of a validation run: the report row and error examples."""

    report: DataFrame
    examples: DataFrame


def gate_report(predicted: DataFrame, target: float = ACCURACY_TARGET) -> DataFrame:
    """One row: total, correct, accuracy and whether it meets ``target``."""
    return label_accuracy(predicted).select(
        "total",
        "correct",
        "accuracy",
        (F.col("accuracy") >= F.lit(float(target))).alias("passed"),
    )


def validate(labelled: DataFrame, scorer: Scorer, sample: int = DEFAULT_SAMPLE,
             target: float = ACCURACY_TARGET) -> Validation:
    """Score the first ``sample`` labelled posts and check the target."""
    predicted = predict_labels(evaluation_sample(labelled, sample), scorer)
    return Validation(gate_report(predicted, target), error_examples(predicted))


class AccuracyBelowTarget(Exception):
    """Raised by :func:`require_pass` when a gate did not pass."""


def require_pass(report: DataFrame) -> None:
    """Fail the run when the one-row gate report did not pass."""
    row = report.select("accuracy", "passed").first()
    if row is None or not row["passed"]:
        accuracy = None if row is None else row["accuracy"]
        raise AccuracyBelowTarget(f"accuracy {accuracy} is below the target")


def log_examples(examples: DataFrame) -> None:
    """Log the (at most ten) misclassified examples for a human to read."""
    for row in examples.collect():
        LOG.info(
            "misclassified post %s: expected %r, got %r: %r",
            row["post_id"],
            row["expected_label"],
            row["label"],
            row["text"],
        )
