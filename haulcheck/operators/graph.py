"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import StoredTable, store


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root is a node itself."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("up")), F.struct(F.col("root").alias("end"), F.lit(0).alias("up"))
    )).alias("e")).select("e.*")
    mixed = ends.groupBy("end").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups > least")
    return mixed.count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
        edges.select(F.col("root").alias("u"), F.col("node").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(
        F.col("v").alias("node"), F.col("m").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("m"))
    return edges.join(smallest, "node").where(F.col("root") != F.col("m")).select(
        F.col("root").alias("node"), F.col("m").alias("root")
    ).unionByName(smallest.select("node", F.col("m").alias("root"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> StoredTable:
    """Label the nodes of an undirected graph with the smallest node of their component.

    Large-star and small-star steps alternate until the edges form stars, one
    per component. The neighbourhood of a node is never gathered: each step is
    a partial minimum and a join, so a hub with most of the nodes is split like
    any skewed join. A path of n nodes halves with every pair of steps, so long
    chains take a logarithmic number of rounds and there is no round limit.
    Self-loops and null ends are ignored. The stored table has ``node, root``
    for every node but the roots themselves; the caller may discard it.
    """
    a, b = F.col(left), F.col(right)
    current = store(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "edges"
    )
    while not _all_stars(current.frame):
        half = store(_large_star(current.frame), "large-star")
        current.discard()
        current = store(_small_star(half.frame), "small-star")
        half.discard()
    return current


def shared_key_components(links: DataFrame, key: str, node: str) -> DataFrame:
    """Label nodes that are connected through shared keys, such as loads that share orders.

    Each key links its nodes to the smallest of them, so a key with many nodes
    adds one edge per node. Rows without key or node are ignored. Returns
    ``node`` under its own name and ``label``, the smallest connected node.
    """
    known = links.select(key, node).where(F.col(key).isNotNull() & F.col(node).isNotNull()).distinct()
    first = known.groupBy(key).agg(F.min(node).alias("first"))
    stars = connected_components(known.join(first, key), node, "first").frame
    return known.select(node).distinct().join(
        stars.select(F.col("node").alias(node), "root"), node, "left"
    ).select(node, F.coalesce("root", node).alias("label"))
