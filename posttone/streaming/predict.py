"""Label the post stream with the saved classifier, one prediction per id.

The model is loaded once when the query starts.  Two ways to feed it:

* :func:`start_stored_posts_prediction` reads the stream's stored posts
  table as a stream (each id is stored exactly once there) and writes
  predictions to a parquet file sink, exactly once; its cost per micro-batch
  is the batch's own posts;
* :func:`start_prediction_stream` works from raw topic records: each
  micro-batch is checked like ingestion, reduced to the earliest accepted
  record per id, stripped of ids that already have a prediction (anti-join)
  and labelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posttone.ml.model import SentimentModel, predict
from posttone.operators.dedupe import first_arrivals
from posttone.plans.ingest import accepted_records, checked_records
from posttone.sources.store import KeyedTable

PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("predicted_label", T.StringType())]
)


def predictions_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, PREDICTIONS_SCHEMA, ("id",))


def start_prediction_stream(
    messages: DataFrame,
    model: SentimentModel,
    predictions: KeyedTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = accepted_records(checked_records(batch)).select(
            "kpartition", "koffset", "broker_time", "id", "text"
        )
        posts = first_arrivals(accepted)
        labelled = predict(model, predictions.unseen(posts), "id")
        predictions.append_unseen(labelled.select("id", F.col("predicted_label")))

    return (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .foreachBatch(write)
        .start()
    )


def start_stored_posts_prediction(
    posts: DataFrame,
    model: SentimentModel,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Predict each stored post of a posts stream; file sink, exactly once."""
    labelled = predict(model, posts.select("id", "text"), "id")
    return (
        labelled.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start(output)
    )
