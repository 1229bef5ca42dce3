"""Groups of rows that are linked to one another, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named after its smallest node.

    Links are turned, step by step, into stars around the smallest node. One half step ties the larger
    neighbours of a node to its smallest one, the other half ties the smaller ones. Both only need the
    smallest neighbour of each node, so a node with very many links is aggregated before it is shuffled.
    The number of steps grows with the logarithm of the nodes. Each step is checkpointed.
    """
    links = _both(links).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = _both(links)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = (small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
                 .union(small.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return leaves.union(links.select("b", "b").distinct())


def _both(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))
