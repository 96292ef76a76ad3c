"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component`` for every node that has a link to another one (null nodes and
    links of a node to itself are ignored, an empty table gives no rows).

    Alternates the large-star and small-star steps: each node points its larger
    neighbours, then its smaller ones, at the smallest it knows, until every
    node points at its component's minimum. Minima are partially aggregated
    before their shuffle, so a node with very many links is no bottleneck.
    Every round is checkpointed, so lineage stays short, and so is the result, which callers join more than once.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Most groups are stars around their smallest node already, so one round often changes nothing.
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()).checkpoint()
