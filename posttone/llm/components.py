"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.tables import kept


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link to another node.

    ``component`` is the smallest node reachable.  Alternates two steps until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows (large-star and small-star).  The
    number of rounds grows with the logarithm of the longest path; each round
    only joins and groups, so a node with very many links is pre-aggregated
    and its join is split by adaptive execution.  Links with a null end are
    ignored; an empty table gives an empty result.
    """
    hi, lo = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = links.where(F.col(a) != F.col(b)).select(hi, lo).distinct()
    edges = kept(edges)
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = kept(_small_star(_large_star(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = both.where("v > u").join(least, "u")
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
