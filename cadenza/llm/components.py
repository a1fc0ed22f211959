"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (two longs).

    ``component`` is the smallest node reachable.  Each round points every node and its neighbours
    at the smallest among them, once from larger nodes and once from smaller ones, so paths
    shrink quickly; all groups are reduced to minima before rows are shuffled.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        new = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                     .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        if new.count() == links.count() and new.exceptAll(links).isEmpty():
            break
        links = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
