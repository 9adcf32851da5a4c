"""Connected components of a graph given as a table of edges.

Alternates two steps that keep components and shrink distances: every node
points its larger neighbours at the least node it knows, then its smaller
ones. Long chains fold up, so the number of rounds grows with the logarithm
of the longest one. Neighbour minima are combined before the shuffle and
written to the checkpoint folder before they are joined back, which lets
adaptive execution split the edges of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.session import checkpoint_root


def _star(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Connect nodes to the least node of a neighbourhood. ``edges`` has a > b."""
    if to_larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).checkpoint()
    joined = edges.join(least, "a")
    if to_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.distinct().checkpoint()


def _summary(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(edges: DataFrame, a_col: str, b_col: str) -> DataFrame:
    """(node, component) for every node of an edge between two different nodes.

    A component is named by its least node. Edges may repeat and point either
    way; loops and edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where(F.col(a_col) != F.col(b_col))
             .select(F.greatest(a_col, b_col).alias("a"), F.least(a_col, b_col).alias("b"))
             .distinct().checkpoint())
    before = _summary(edges)
    while True:
        edges = _star(_star(edges, to_larger=True), to_larger=False)
        after = _summary(edges)
        if after == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"),
                                F.col("b").alias("component")).unionByName(roots)
        before = after
