"""The classifier's features as tables, for inspection and reports.

``words`` come from the same ``Tokenizer`` the model uses.  Bucket counts
come from the model's own ``HashingTF``, so a report row is exactly what the
classifier sees.  Inverse document frequency is computed in Spark SQL from
those rows: ``idf(b) = ln((m + 1) / (df(b) + 1))`` with ``m`` the number of
posts and ``df(b)`` the posts using bucket ``b``, as ``IDF`` defines it.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.ml.model import NUM_FEATURES

def ml_words(labelled: DataFrame, key: str = "post_id") -> DataFrame:
    rows = labelled.where(F.col("text").isNotNull()).select(key, "text")
    return Tokenizer(inputCol="text", outputCol="words").transform(rows).select(key, "words")


def hashed_counts(words: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per post and bucket its words fall in, with the word count."""
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES)
    vectors = tf.transform(words).select(key, F.unwrap_udt("tf").alias("tf"))
    entries = F.arrays_zip(F.col("tf.indices").alias("bucket"), F.col("tf.values").alias("count"))
    return vectors.select(key, F.inline(entries).alias("bucket", "count")).select(
        key, "bucket", F.col("count").cast("bigint").alias("count")
    )


def idf_weights(counts: DataFrame, posts: int, key: str = "post_id") -> DataFrame:
    """Add ``idf`` of each bucket and ``weight = count * idf``.

    The bucket table has at most 10,000 rows, so it is broadcast.
    """
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select(
        "bucket", F.log((F.lit(posts) + 1.0) / (F.col("df") + 1.0)).alias("idf")
    )
    joined = counts.join(F.broadcast(idf), "bucket")
    return joined.select(key, "bucket", "idf", (F.col("count") * F.col("idf")).alias("weight"))
