"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b), both long; root is the smallest node connected to it.

    Each turn ties the larger neighbours of a node to its smallest one, then the smaller
    ones; a chain shortens to a star in about log(length) turns. Nothing but one
    count and one sum reaches the driver.
    """
    state = checkpoint(_pairs(edges.select("a", "b")))
    mark = None
    while True:
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        state = checkpoint(_pairs(small.select("e.a", "e.b")))
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(state.select("b", "b").distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
