"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.storage import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and the smallest id reachable from it, ``component``, for every id in ``links`` (``a``, ``b``).

    Each round hooks every node and its neighbours to the smallest node around, which
    halves the depth of the trees.  It counts minima only and never gathers a node's
    neighbours, so a node with very many links is no burden to one task.
    """
    pairs, before, step = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), None, 0
    while True:
        # Larger neighbours go to the smallest neighbour, then smaller ones do; pairs stay as (larger, smaller).
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        pairs = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), folder, f"round-{step}")
        state = pairs.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
    found = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
