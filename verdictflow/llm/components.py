"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours v of each u, and u itself, to the least of them."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    linked = pairs.join(least, "u")
    if only_larger:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", "least"))
    return linked.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of edges (a, b); component is the least node it reaches.

    Large-star and small-star steps alternate until every node points at the
    least of its component. Each step is checkpointed, so that a lost executor
    costs one step. Edges from a node to itself, and repeated ones, change
    nothing; a node with no other edges has no row.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both, only_larger=True)
        pairs = _towards_least(large, only_larger=False).checkpoint()
        # the sums only fall while anything changes
        now = pairs.agg(F.count("*"), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
