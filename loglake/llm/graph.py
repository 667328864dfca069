"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.scratch import stored


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself."""
    if larger_only:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = both.join(least, "a")
    if larger_only:
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return near.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge ``(a, b)``; a component is named by its least node.

    Alternates two steps that replace edges by links to smaller nodes, until
    every node is linked to the least one of its component alone.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        edges = stored(_towards_least(_towards_least(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    least = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(least.select("node", "node"))
