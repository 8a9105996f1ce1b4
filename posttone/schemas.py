"""Schemas shared by batch jobs, streams and sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# The six-field wire post, as producers serialize it.  Ids and counts are
# 64-bit: live post ids do not fit in 32 bits.
WIRE_FIELDS = ("id", "text", "user", "timestamp", "like_count", "retweet_count")

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
    ]
)

# Raw topic records: what a Kafka source yields, plus the topic position.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A labelled post as evaluation input arrives in JSON Lines.
LABELLED_JSONL_SCHEMA = T.StructType(
    list(WIRE_SCHEMA.fields) + [T.StructField("expected_label", T.StringType())]
)

# The stored posts table.
POST_COLUMNS = (
    "id",
    "text",
    "clean_text",
    "tokens",
    "username",
    "timestamp",
    "like_count",
    "retweet_count",
    "polarity",
    "subjectivity",
    "label",
    "ingested_at",
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("clean_text", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("username", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("is_modifier", T.BooleanType()),
    ]
)

# Store constraints of the posts table.
MAX_USERNAME_CHARS = 64
MAX_LABEL_CHARS = 16
