"""Readers for the input tables, one parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_MESSAGES = "post_messages"
LABELLED_POSTS = "labelled_posts"
TWEETS = "tweets"
LEXICON = "lexicon"
TRACK_RULES = "track_rules"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records with the columns jobs use (topic and key pruned)."""
    return read_table(spark, data_dir, POST_MESSAGES).select(
        "kpartition",
        "koffset",
        F.col("broker_time").cast("timestamp").alias("broker_time"),
        "value",
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when an input has fewer partitions than cores.

    Large inputs arrive in many file splits and are left alone; a small
    input stored as a single row group would otherwise parse on one core.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
