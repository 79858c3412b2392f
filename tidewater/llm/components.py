"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links ``a`` - ``b``.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. Components shrink to stars around their
    smallest node in about as many rounds as their size has bits. Nodes are integers; nodes
    without links do not appear.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.join(least, "a").where("b > a AND b <> least")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(nearest, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
                   .select("l.*").where("a <> b").distinct())
        links = stored(smaller, "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
