"""Connected components of a graph of any size and shape.

Alternates the large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each step ties a node's neighbours to the least of them, so
chains shorten geometrically and the number of rounds grows with the logarithm of a
component's length. It goes on until no edge changes. Every step is a grouped minimum,
combined on the map side, and a join whose large keys Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").where("b != least").select(
        F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    tied = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(least).toDF("a", "b").distinct()


def connected_components(edges: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row (node, component) per node that has an edge; component is its least node.

    ``edges`` has two columns of node ids of one type; an edge from a node to itself or with
    a null end is left out. ``save`` stores a DataFrame and returns a fresh read of it; each
    round's edges go through it, which cuts lineage."""
    edges = save(edges.toDF("a", "b").where("a != b").distinct())
    state = None
    while True:
        edges = save(_small_star(_large_star(edges)))
        row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(row) == state or not row[0]:
            break
        state = tuple(row)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
