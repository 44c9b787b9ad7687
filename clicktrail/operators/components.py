"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each round every node points to its smallest neighbour, pointers are followed to their roots by
    jumping (each jump doubles the distance), and every tree shrinks to its root.  At least half
    of the nodes that still have an edge go in a round, so both loops take a number of steps that
    grows with the logarithm of the graph, however long its chains are.  Neighbour minima are
    partially aggregated before the shuffle, so a hub is no hot group.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _follow(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                        .select("node", F.least("node", "to").alias("to")).checkpoint())
        if labels is None:
            labels = roots.withColumnRenamed("to", "component")
        else:
            moved = roots.select(F.col("node").alias("component"), "to")
            labels = (labels.join(moved, "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")).checkpoint())
        start, end = (roots.select(F.col("node").alias(c), F.col("to").alias(f"{c}_root")) for c in ("a", "b"))
        edges = (edges.join(start, "a").join(end, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _follow(pointers: DataFrame) -> DataFrame:
    """Every node with the root that its pointers lead to."""
    while True:
        ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        jumped = pointers.join(ahead, "to").select("node", F.col("next").alias("to"), (F.col("to") != F.col("next")).alias("moved")).checkpoint()
        pointers = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return pointers
