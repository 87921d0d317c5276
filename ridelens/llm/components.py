"""Connected components of a graph of links, by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node it knows, so paths
shrink until every node points at the smallest node of its component. Links stay
distributed and are written to the shared checkpoint folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour m of u, u itself included."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The nodes that have links, each with the smallest node it reaches.

    Returns (node, component). Links may repeat, run either way or join a node to
    itself; null ends are ignored. Without links the result is empty.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    edges = materialize(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(edges.where("u = v")).distinct()
        found = _to_smallest(large)
        small = found.select(F.col("v").alias("u"), F.col("m").alias("v")).union(found.select("u", F.col("m").alias("v")))
        edges = materialize(small.distinct())
        state = edges.where("u != v").agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
