"""Comparison of a stored posts table with what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.schemas import POST_COLUMNS

COMPARED = tuple(name for name in POST_COLUMNS if name not in ("id", "ingested_at"))


def audit_posts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Every id whose stored rows differ from the expected post.

    ``expected`` has one row for each id; ``stored`` may have any.  ``problem``
    is ``missing``, ``unexpected``, ``repeated`` or ``changed``, the first that
    applies; for the last one, ``changed`` names the columns that differ.  Nulls
    equal nulls, and the time of ingestion doesn't count.

    Stored rows are reduced to one for each id before the join, so an id
    written very often costs no more than others.
    """
    content = F.struct(*COMPARED)
    found = stored.groupBy("id").agg(F.count("*").alias("stored_rows"), F.min(content).alias("stored"))
    both = found.join(expected.select("id", content.alias("expected")), "id", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"expected.{c}")), F.lit(c)) for c in COMPARED]),
        lambda name: name.isNotNull(),
    )
    problem = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(F.size(differing) > 0, "changed")
    )
    names = F.when(F.col("problem") == "changed", differing).otherwise(F.array().cast("array<string>"))
    return (
        both.withColumn("problem", problem)
        .where("problem is not null")
        .select("id", "problem", F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"), names.alias("changed"))
    )
