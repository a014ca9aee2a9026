"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two star operations: each node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones.  The number of rounds grows with the
    logarithm of the number of nodes.  Every round is checkpointed.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(larger.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                                            .alias("a"), F.col("m").alias("b")).distinct())
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = tuple(row)
