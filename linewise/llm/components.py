"""Connected components of a large edge table, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import RunFolder


def connected_components(edges: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component = smallest reachable node.

    Alternates large-star and small-star steps until the edges stop changing:
    every node points to the smallest node it can reach.  The number of steps
    grows with the logarithm of the graph, and each is a grouped minimum and
    a join, so a node with very many neighbours is never gathered in one place.
    """
    current = folder.keep(f"{name}-0", edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, step = None, 0
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before, step = mark, step + 1
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = folder.keep(f"{name}-{step}-large", large.where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = folder.keep(f"{name}-{step}", small.select("e.*").where("a <> b").distinct())
        folder.drop(f"{name}-{step}-large")
        folder.drop(f"{name}-{step - 1}")
        current = after
    found = current.groupBy("a").agg(F.min("b").alias("component"))
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.select(F.col("a").alias("node"), "component").union(roots)
