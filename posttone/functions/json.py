"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_object(text: Column) -> Column:
    """Whether the text is a single ``{...}``, with nothing but white space around it.

    Spark's JSON parser ignores whatever follows the first value.  Text with one
    closing brace, at its end, can hold no second value; only text with more of
    them is read for this check: as the one element of an array, and as the one field of an
    object.  Text that closes the array itself would break the object.
    """
    bare = F.btrim(text, F.lit(" \t\r\n"))
    outside = F.startswith(bare, F.lit("{")) & F.endswith(bare, F.lit("}"))
    braces = F.length(bare) - F.length(F.replace(bare, F.lit("}"), F.lit("")))
    alone = F.json_array_length(F.concat(F.lit("["), bare, F.lit("]"))) == 1
    alone &= F.json_object_keys(F.concat(F.lit('{"v":'), bare, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(F.when(outside, F.when(braces == 1, True).otherwise(alone)), F.lit(False))
