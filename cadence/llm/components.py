"""Connected components of links between rows, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle


def _is_settled(edges: DataFrame) -> bool:
    """Every node hangs on one root, and no root hangs on another node."""
    doubled = edges.groupBy("node").count().where("count > 1").select("node")
    chained = edges.join(edges.select(F.col("root").alias("node")), "node", "left_semi").select("node")
    return doubled.union(chained).isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is its component's smallest node.

    Nodes are hung on the smallest neighbour of their neighbours, from above and from below
    in turn, until only stars remain. A node's neighbours are never gathered: each step is
    a minimum and a join, which adaptive execution splits for nodes with very many links.
    Links with a null end and links of a node to itself are ignored.
    """
    links = links.where(F.col(a) != F.col(b))
    edges = settle(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    while not _is_settled(edges):
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = settle(large.distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = settle(small.union(low.toDF("node", "root")).distinct())
    return edges
