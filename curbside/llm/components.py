"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.sources import storage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (``a``, ``b``: long).

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller neighbours and itself.
    Each component thereby shrinks to a star around its smallest node. Links are
    stored after each round, so a lost executor costs at most one round.
    """
    ordered = F.struct(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).alias("link")
    stars = storage.materialize(links.filter("a <> b").select(ordered).select("link.*").distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.filter("other > node").join(lowest, "node").select(F.col("low").alias("a"), F.col("other").alias("b")).distinct()
        # From here on a < b: the smaller neighbours of b are its a's.
        least = large.groupBy("b").agg(F.min("a").alias("low"))
        handed = large.join(least, "b").filter("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        stars = storage.materialize(handed.union(least.select(F.col("low").alias("a"), "b")).distinct(), "links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
