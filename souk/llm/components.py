"""Connected components of a large, sparse graph, by alternating stars.

Each round hangs every node's neighbours on the least node it knows, first the
larger neighbours, then the smaller ones, until only stars are left. Rounds grow
with the logarithm of the longest path. Edges stay distributed, and every round
is cut off by a checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import ensure_checkpoint_dir


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace edges (a, b), a > b, so that neighbours hang on their least node."""
    if larger:  # each node with its larger neighbours, and the least node near it
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        near = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
        return near.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    near = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return near.unionAll(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``edges`` (a, b); component is the least node reachable.

    Edges need no order; those to itself or to null are dropped, and so are nodes
    without any other edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _hang(_hang(edges, larger=True), larger=False).checkpoint()
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionAll(edges.select("b", "b").distinct())
