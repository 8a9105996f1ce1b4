"""Decode, parse and check raw topic records.

All steps are narrow projections over the message DataFrame, so they run in
the scan stage with no shuffle, identically on a batch table and on a
stream.

Malformed input never fails a job: a value that is not a JSON object, or a
field of the wrong type, turns into nulls plus a flag, and :func:`check_posts`
assigns each record at most one reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.functions.json import is_one_object
from posttone.schemas import MAX_USERNAME_CHARS, WIRE_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

_PARSE_SCHEMA = T.StructType(
    list(WIRE_SCHEMA.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())]
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
}

# Reject reasons, in the order they are tested.
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_ID = "missing_id"
MISSING_TEXT = "missing_text"
USERNAME_TOO_LONG = "username_too_long"
REJECT_REASONS = (EMPTY, MALFORMED, MISSING_ID, MISSING_TEXT, USERNAME_TOO_LONG)
ACCEPTED = "accepted"


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as a UTF-8 string; invalid sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Keep the topic position and the decoded value of each record."""
    return messages.select(
        "kpartition", "koffset", "broker_time", decode_value().alias("json_str")
    )


def parse_json_post(json_str: Column) -> Column:
    """Parse a JSON string against the wire schema (null unless it is one object).

    Wrongly typed fields come back null with the struct's corrupt-record
    field set.
    """
    return F.when(is_one_object(json_str), F.from_json(json_str, _PARSE_SCHEMA, _PARSE_OPTIONS))


def is_json_object(post: Column, json_str: Column) -> Column:
    """Whether the value was one JSON object.

    Only records flagged corrupt are parsed a second time,
    so clean records are parsed once.
    """
    return (
        F.when(post.isNull(), F.lit(False))
        .when(post[CORRUPT_FIELD].isNull(), F.lit(True))
        .otherwise(F.from_json(json_str, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull())
    )


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each record into the flat wire fields, ``user`` as ``username``.

    Output columns: kpartition, koffset, the parsed fields, ``malformed``
    (true for any non-empty value that is not a clean wire object),
    ``is_object`` and ``has_bytes``; plus any extra message columns named in
    ``keep``.

    The parsed struct is produced by a generator (``inline`` of a one-element
    array).  Filters on parsed fields then stay above it instead of being
    pushed down with a copy of ``from_json`` per referenced field, so each
    value is parsed once, after any repartitioning of the input.
    """
    decoded = messages.select(
        "kpartition",
        "koffset",
        *keep,
        F.length(F.col("value")).alias("_value_bytes"),
        decode_value().alias("_json"),
    )
    staged = decoded.select(
        "*", F.inline(F.array(F.struct(parse_json_post(F.col("_json")).alias("_post"))))
    )
    has_bytes = F.coalesce(F.col("_value_bytes") > 0, F.lit(False))
    malformed = has_bytes & (
        F.col("_post").isNull() | F.col(f"_post.{CORRUPT_FIELD}").isNotNull()
    )
    return staged.select(
        "kpartition",
        "koffset",
        *keep,
        F.col("_post.id").alias("id"),
        F.col("_post.text").alias("text"),
        F.col("_post.user").alias("username"),
        F.col("_post.timestamp").alias("timestamp"),
        F.col("_post.like_count").alias("like_count"),
        F.col("_post.retweet_count").alias("retweet_count"),
        malformed.alias("malformed"),
        is_json_object(F.col("_post"), F.col("_json")).alias("is_object"),
        has_bytes.alias("has_bytes"),
    )


def reject_reason(
    has_bytes: Column, is_object: Column, id_: Column, text: Column, username: Column
) -> Column:
    """The first store constraint a parsed record breaks, or null.

    Only an object has fields, so a record with both id and text needs no test of
    ``is_object``, and accepted records are parsed once.
    """
    incomplete = (
        F.when(~is_object, F.lit(MALFORMED))
        .when(id_.isNull(), F.lit(MISSING_ID))
        .otherwise(F.lit(MISSING_TEXT))
    )
    return (
        F.when(~has_bytes, F.lit(EMPTY))
        .when(id_.isNull() | text.isNull(), incomplete)
        .when(
            F.coalesce(F.char_length(username) > MAX_USERNAME_CHARS, F.lit(False)),
            F.lit(USERNAME_TOO_LONG),
        )
    )


def check_posts(parsed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to parsed records; null means accepted."""
    return parsed.withColumn(
        "reject_reason",
        reject_reason(
            F.col("has_bytes"),
            F.col("is_object"),
            F.col("id"),
            F.col("text"),
            F.col("username"),
        ),
    )


def checked_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse and check in one projection."""
    return check_posts(parse_messages(messages, keep))
