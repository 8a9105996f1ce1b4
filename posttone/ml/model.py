"""A learned sentiment classifier as an alternative to the lexicon.

Features: the raw text lower-cased and split at single white-space
characters (``Tokenizer``), hashed term counts in 10,000 buckets
(``HashingTF``, MurmurHash3 x86 32-bit, seed 42) and inverse document
frequency weights (``IDF``).  Classifier: a seeded random forest
(:mod:`posttone.ml.forest`).  The string label is indexed for training and
mapped back to its name on prediction, so predictions are always one of the
three label names.

Training uses only rows with text and an exact label; prediction covers
every row with text.  The fitted model is saved and reloaded by path.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StringIndexerModel, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttone.functions.labels import LABELS
from posttone.ml.forest import Forest, SparseRows, grow

LOG = logging.getLogger(__name__)

NUM_FEATURES = 10_000
ACCURACY_TARGET = 0.70
SEED = 42
# Index of each label, whichever labels the training rows have.
INDEXED_LABELS = sorted(LABELS)
# Posts that one training task works on; each takes 12 bytes a word.
TASK_POSTS = 100_000


@dataclass
class SentimentModel:
    features: PipelineModel
    forest: Forest


def training_rows(labelled: DataFrame) -> DataFrame:
    """Rows with text and a label that is exactly one of the three names."""
    return labelled.where(
        F.col("text").isNotNull() & F.col("expected_label").isin(*LABELS)
    )


def feature_pipeline(text_col: str = "text") -> Pipeline:
    indexer = StringIndexerModel.from_labels(
        INDEXED_LABELS, inputCol="expected_label", outputCol="label_index"
    )
    tokenizer = Tokenizer(inputCol=text_col, outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="raw_features", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="raw_features", outputCol="features")
    return Pipeline(stages=[indexer, tokenizer, tf, idf])


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` over so many partitions that none has many more than TASK_POSTS."""
    partitions = -(-rows.count() // TASK_POSTS)
    return rows.repartition(partitions) if rows.rdd.getNumPartitions() < partitions else rows


def _sparse(features: PipelineModel, rows: DataFrame, *keep) -> DataFrame:
    """``keep``, and the weighted features that each row has."""
    weighted = features.transform(rows).withColumn("_v", F.unwrap_udt("features"))
    return weighted.select(*keep, F.col("_v.indices").alias("features"), F.col("_v.values").alias("values"))


def fit(
    labelled: DataFrame, num_trees: int = 30, max_depth: int = 20, seed: int = SEED
) -> SentimentModel:
    rows = dealt(training_rows(labelled).select("text", "expected_label"))
    features = feature_pipeline().fit(rows)
    known = _sparse(features, rows, F.col("label_index").cast("int").alias("class"))
    known.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = grow(known, len(INDEXED_LABELS), NUM_FEATURES, num_trees, max_depth, seed)
    finally:
        known.unpersist()
    return SentimentModel(features, forest)


def save(model: SentimentModel, path: str) -> None:
    """The feature stages, and a table of the forest's nodes."""
    forest = model.forest
    model.features.write().save(f"{path}/features")
    nodes = pa.table({
        "node": np.arange(len(forest.feature)), "trees": np.full(len(forest.feature), forest.trees),
        "feature": forest.feature, "threshold": forest.threshold, "low": forest.low,
        **{label: forest.counts[:, c] for c, label in enumerate(INDEXED_LABELS)},
    })
    SparkSession.active().createDataFrame(nodes).write.parquet(f"{path}/forest")


def load(path: str) -> SentimentModel:
    nodes = SparkSession.active().read.parquet(f"{path}/forest").toArrow().sort_by("node")
    feature, threshold, low = (nodes[name].to_numpy() for name in ("feature", "threshold", "low"))
    counts = np.array([nodes[label].to_numpy() for label in INDEXED_LABELS]).T
    forest = Forest(nodes["trees"][0].as_py(), NUM_FEATURES, feature, threshold, low, counts)
    return SentimentModel(PipelineModel.load(f"{path}/features"), forest)


def predict(model: SentimentModel, rows: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``(key, predicted_label)`` for rows with non-null text.

    The indexer stage is only used in training; a prediction input needs no
    label column, so it is given a placeholder that the indexer accepts.
    """
    with_text = rows.where(F.col(text_col).isNotNull()).select(
        key, F.col(text_col).alias("text"), F.lit(LABELS[0]).alias("expected_label")
    )
    sent = rows.sparkSession.sparkContext.broadcast(model.forest)

    @F.arrow_udf("string")
    def label(features: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(INDEXED_LABELS).take(pa.array(sent.value.classes(SparseRows(features, values, NUM_FEATURES))))

    return _sparse(model.features, with_text, key).select(key, label("features", "values").alias("predicted_label"))


def training_accuracy(predicted: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row: training rows, correct predictions and their share."""
    rows = training_rows(labelled).select("post_id", "expected_label")
    joined = rows.join(predicted, "post_id")
    agg = joined.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("predicted_label") == F.col("expected_label")).alias("correct"),
    )
    accuracy = F.coalesce(F.try_divide(F.col("correct"), F.col("total")), F.lit(0.0))
    return agg.withColumn("accuracy", accuracy.cast("double"))


def log_training_accuracy(predicted: DataFrame, labelled: DataFrame) -> None:
    """Log training accuracy against the target (one small aggregate)."""
    row = training_accuracy(predicted, labelled).first()
    LOG.info(
        "training accuracy %.4f over %d rows (target %.2f): %s",
        row["accuracy"],
        row["total"],
        ACCURACY_TARGET,
        "met" if row["accuracy"] >= ACCURACY_TARGET else "NOT met",
    )
