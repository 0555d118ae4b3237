"""Connected components of a table of links, in joins and sums over small stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilkit.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node with a link.

    ``links`` has the long columns ``a`` and ``b``. In turns, each node passes
    its larger, then its smaller neighbours on to the smallest one it knows. Paths shrink by
    half or more in each turn, until every node hangs on its root.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        passed = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = stored(passed.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        # Done when every node has one link and none leads to a node with a link of its own.
        open_ends = following.join(following.select(F.col("a").alias("b")), "b", "left_semi")
        if open_ends.isEmpty() and following.groupBy("a").count().where("count > 1").isEmpty():
            roots = following.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return following.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        edges = following
