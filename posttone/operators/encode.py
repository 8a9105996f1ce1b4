"""Serialize posts as wire JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttone.schemas import WIRE_FIELDS


def wire_json(*fields: str) -> Column:
    """UTF-8 JSON of one object with the wire fields; nulls kept as null."""
    names = fields or WIRE_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def encode_posts(posts: DataFrame, key: Column | None = None) -> DataFrame:
    """Messages ``(key, value)`` from rows holding the six wire fields.

    ``value`` is the JSON text; a Kafka sink takes it as a string or binary.
    """
    k = key if key is not None else F.lit(None).cast("string")
    return posts.select(k.alias("key"), wire_json().alias("value"))
