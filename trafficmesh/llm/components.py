"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of ``edges`` (``a``, ``b``) to the least node it is connected with (``component``).

    Alternates between linking each node's greater neighbours and its smaller
    ones to the least neighbour, until nothing changes; each step cuts its
    lineage with a checkpoint. Every node ends up next to the least node of
    its component, after a number of rounds that grows with the logarithm of
    the component's size.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = links.checkpoint(), None
    while True:
        # Each node sends its greater neighbours to the least node it knows, itself included.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Then its smaller neighbours and itself.
        least = up.groupBy("a").agg(F.min("b").alias("root"))
        down = up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = down.where("a > b").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
