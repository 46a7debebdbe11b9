"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import checkpoint_root


# Links of one partition. Links are few beside the texts that they connect, and so are the tasks that they need.
_PARTITION_LINKS = 500_000


def _towards_least(links: DataFrame, larger_only: bool, partitions: int) -> DataFrame:
    """Links every node's neighbours to the smallest of them and itself.

    ``larger_only`` moves the neighbours above each node, else those below it
    and the node itself. Either keeps components as they are.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    if larger_only:
        moved = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        below = both.where(F.col("b") < F.col("a")).join(least, "a")
        moved = below.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).coalesce(partitions).distinct().coalesce(partitions)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of links ``(a, b)``; a component is named by its smallest node.

    Each round links nodes closer to their smallest known neighbour; rounds grow
    with the logarithm of the longest path. Only two sums reach the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    partitions = links.count() // _PARTITION_LINKS + 1
    links, state = links.coalesce(partitions), None
    while True:
        links = _towards_least(_towards_least(links, True, partitions), False, partitions).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
