"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.sources.staging import Workspace


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """`node` and `component`, the smallest node it is connected to, for every node with an edge.

    `edges` has columns `a` and `b`; NULL ends and loops are ignored. Each round points all
    neighbours at the smallest one, first the larger then the smaller (alternating stars), so
    the rounds grow with the logarithm of the graph. Only a row count and a checksum reach
    the driver, and each round's edges replace those of the round before.
    """
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = work.keep(edges.where(F.col("a") != F.col("b")).select(*ends).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = larger.where("a != b").distinct()
        first = linked.groupBy("a").agg(F.min("b").alias("m"))
        smaller = linked.join(first, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = smaller.unionByName(first.select("a", F.col("m").alias("b")))
        before, edges = edges, work.keep(smaller.where("a != b").distinct(), "edges")
        work.drop(before)
        state = tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
