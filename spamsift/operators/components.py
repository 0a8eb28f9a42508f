"""Connected components of a graph given as a table of ties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edge_print(edges: DataFrame) -> tuple:
    """Tells whether a round changed any edge, without comparing tables."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def components(ties: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``ties (node, other)``; a component
    is named by its smallest node.

    Each round hangs the larger neighbours of a node, then the smaller ones, on
    the smallest neighbour, until every component is a star.  Rounds grow with
    the logarithm of the longest chain, and no node's neighbours are collected.
    """
    edges = (ties.where("node <> other")
                 .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                 .distinct().checkpoint())
    before, now = None, _edge_print(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(least, "node").where("other > node")
                      .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
                      .distinct().checkpoint())
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = smaller.unionByName(least.withColumnRenamed("least", "other")).distinct().checkpoint()
        before, now = now, _edge_print(edges)
    roots = edges.select(F.col("other").alias("node")).distinct()
    return (edges.withColumnRenamed("other", "component")
                 .unionByName(roots.withColumn("component", F.col("node"))))
