"""Connected components of a link table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links of long ids -> ``(id, component)``: the smallest id reachable, per linked id.

    Every round joins and aggregates on the cluster and cuts the lineage at the shared checkpoint
    folder.  The number of rounds grows with the logarithm of the longest chain.  Loops and repeated
    links are allowed; an empty table gives an empty table.
    """
    e = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    e, seen = checkpointed(e), None
    while True:
        # Large star: each node hands its larger neighbours to the smallest node it knows.
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: each node hands its smaller neighbours, and itself, to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        e = checkpointed(small.where("u <> v").distinct())
        state = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return e.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                e.select("v", "v").distinct())
        seen = state
