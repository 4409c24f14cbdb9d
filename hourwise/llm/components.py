"""Connected components of a graph of links, by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at the smallest node it
knows, until each component is a star around its smallest node.  Links stay distributed: a round is
two groupings and two joins, whose result is stored before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour, itself included."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _settled(edges: DataFrame) -> DataFrame:
    """Point the smaller neighbours of each node, and the node, at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links of a node to itself don't
    matter.  Nodes are of any ordered type.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Done when every node has one link and the nodes linked to have none themselves.
        shape = edges.agg(F.count("a"), F.count_distinct("a")).first()
        if shape[0] == shape[1] and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = stored(_settled(_stars(edges)), "links")
