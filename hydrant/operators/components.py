"""Connected components of a graph given as a table of edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.session import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node, root``; ``edges`` has the columns ``a`` and ``b`` of one type.

    Every round first ties the larger neighbours of each node to the smallest
    one, then the smaller ones.  The edges so become stars around the roots,
    in a number of rounds that grows with the logarithm of the longest path.
    Roots themselves and nodes without an edge to another node are not listed.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        # Written down, so that the join below may split a node with very many neighbours over several tasks.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "least")
        larger = both.join(least, "a").where("b > a and b > root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.a", "e.b").where("a > b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
