"""The fields and types that a topic's messages have, to notice when a producer
changes them.

The wire schema turns a renamed field or a number sent as text into a null
without a word.  Here every top-level field is reported as it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.operators.parse import decode_value, parse_messages
from posttone.schemas import WIRE_SCHEMA

TYPE_NAMES = {T.LongType(): "integer", T.StringType(): "string"}
# A JSON string.  Possessive, so that long ones need no stack.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def field_types(json: Column) -> Column:
    """``(field, type)`` of each top-level field of a JSON object.

    Types are ``string``, ``integer`` (no fraction or exponent), ``number``,
    ``boolean``, ``null``, ``object`` and ``array``.  Of fields with the same name,
    the first counts.

    Spark reads any JSON value as text, but then a string can't be told from the rest.
    So each string, names included, first gets the letter s in front.
    """
    fields = F.from_json(F.regexp_replace(json, _STRING, '"s$1"'), "map<string,string>", {"allowSingleQuotes": "false"})
    names = F.map_keys(fields)
    every = F.transform(
        F.map_entries(fields),
        lambda e: F.struct(F.substring(e["key"], 2, 2**31 - 1).alias("field"), _type(e["value"]).alias("type")),
    )
    first = F.filter(F.arrays_zip(names.alias("name"), every.alias("entry"), F.sequence(F.lit(1), F.size(names)).alias("at")),
                     lambda e: F.array_position(names, e["name"]) == e["at"])
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(repeated, F.transform(first, lambda e: e["entry"])).otherwise(every)


def _type(value: Column) -> Column:
    first = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first == "s", "string")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("number")
    )


def message_formats(messages: DataFrame) -> DataFrame:
    """How many records have each field and type, and when the first and last came.

    Records that aren't one JSON object are left out; each topic position counts
    once.  A wire field that an object lacks has the type ``missing``.
    ``expected`` is true for wire fields that are null or have their own type.

    Most records share a few formats, so whole formats are counted first and
    taken apart afterwards.
    """
    objects = parse_messages(messages, keep=("broker_time", "value")).where("is_object")
    found = field_types(decode_value())
    wire = F.array(*[F.lit(name) for name in WIRE_SCHEMA.names])
    missing = F.transform(
        F.array_except(wire, F.transform(F.col("found"), lambda e: e["field"])),
        lambda name: F.struct(name.alias("field"), F.lit("missing").alias("type")),
    )
    formats = (
        objects.select("kpartition", "koffset", "broker_time", found.alias("found"))
        .select("kpartition", "koffset", "broker_time", F.array_sort(F.concat("found", missing)).alias("format"))
        .dropDuplicates(["kpartition", "koffset"])
        .groupBy("format")
        .agg(F.count("*").alias("records"), F.min("broker_time").alias("first"), F.max("broker_time").alias("last"))
    )
    expected = F.lit(False)
    for field in WIRE_SCHEMA:
        expected |= (F.col("field") == field.name) & F.col("type").isin("null", TYPE_NAMES[field.dataType])
    return (
        formats.select(F.inline("format"), "records", "first", "last")
        .groupBy("field", "type")
        .agg(F.sum("records").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
        .withColumn("expected", expected)
    )
