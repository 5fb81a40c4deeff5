"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``, in any order and number. Each round ties every
    node's larger neighbours to its smallest neighbour, then its smaller ones, until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of the longest path.
    Every round's links are written to the shared checkpoint folder, so lost executors cost one round.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    current, before = saved(ends.distinct(), "links"), None
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            current.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        upper = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        root = upper.groupBy("high").agg(F.min("low").alias("root"))
        tied = upper.join(root, "high")
        lower = tied.select(F.col("high"), F.col("root").alias("low")).unionByName(
            tied.where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low")))
        current = saved(lower.distinct(), "links")
