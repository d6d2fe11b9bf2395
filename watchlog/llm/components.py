"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """For each node of ``edges`` (a long, b long) that has a smaller one in reach, the smallest: node, component.

    Every round links nodes to the smallest neighbour of theirs, first larger neighbours
    and then smaller ones, until only stars are left. The number of rounds grows with the
    logarithm of the longest path. ``store`` writes each round's links to the shared folder.
    """
    links = store(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("low"), F.col("node")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        links = store(small.select("node", F.col("least").alias("low")).union(small.where("low != least").select(F.col("low"), F.col("least"))).distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select("node", F.col("low").alias("component"))
        state = seen
