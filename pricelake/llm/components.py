"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.workspace import stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours (`b`) on the smallest of them and the node (`a`).

    With `larger_only`, neighbours above the node move; otherwise the node itself and
    those below it.
    """
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    if larger_only:
        return links.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest.select("a", F.col("root").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Per linked node its `component`, the smallest node that it can reach.

    `links` has two long columns.  Two steps alternate until nothing changes: first
    each node hands its larger neighbours to its smallest one, then its smaller ones.
    The number of rounds grows with the logarithm of the longest path.
    """
    edges = links.toDF("a", "b").filter("a != b")
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).filter("a != b").distinct()
        small = stage(_to_smallest(large, larger_only=False).filter("a != b").distinct(), "links")
        moved = small.join(edges, ["a", "b"], "left_anti").limit(1).count() + edges.join(small, ["a", "b"], "left_anti").limit(1).count()
        edges = small
        if not moved:
            roots = edges.select(F.col("b").alias("a"), "b").distinct()
            return edges.union(roots).toDF("id", "component")
