"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star steps: a large-star step links every larger neighbour of a
node to the smallest one, a small-star step does the same for the smaller
neighbours.  Both keep the components, and their number grows with the
logarithm of a component's size, not with its longest chain.  The steps go on
until the edges no longer change, so every component is complete.  Edges are
checkpointed after each pair of steps to keep the plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) of every node with an edge to a smaller one; roots themselves are left out."""
    stars = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, component_size); component is the smallest node id of
    the node's connected component.  Only nodes with an edge appear."""
    nodes = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.explode(F.array(src, dst)).alias("node")).distinct()
    labels = nodes.join(component_roots(edges, src, dst), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
