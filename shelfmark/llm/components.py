"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``; a component is named by its
    smallest node.

    Each step links the neighbours of a node, and the node itself, to the smallest of them:
    first the larger neighbours, then the smaller ones. The links become stars in a number
    of steps that grows with the logarithm of the number of nodes. Each step is written to
    the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        # every node points to the least of itself and its neighbours
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        larger = edges.select(F.col("b").alias("of"), F.col("a").alias("node")).join(
            least.withColumnRenamed("a", "of"), "of").select("node", "to")
        smaller = larger.groupBy("node").agg(F.min("to").alias("least"))
        edges = larger.join(smaller, "node").select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("a"),
            F.col("least").alias("b")).where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, without smaller ones of its own, or none."""
    ends = edges.union(edges.select("b", "b")).groupBy("a").agg(
        F.min("b").alias("least"), F.max("b").alias("most"))
    return ends.where("least < most").count() == 0
