"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.sinks import Scratch


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges`` (a, b); the component is its smallest node.

    Alternates large-star and small-star steps: neighbours of a node are linked to the
    smallest of them, until every node hangs directly on its component's smallest node.
    Minima are combined before they are shuffled, so a node may have any number of neighbours.
    """
    scratch = Scratch()
    edges = scratch.store(edges.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = scratch.store(large.filter(F.col("u") != F.col("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))))
        before, edges = edges, scratch.store(small.filter(F.col("u") != F.col("v")).distinct())
        scratch.drop(before, large)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ups = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ups.filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()
