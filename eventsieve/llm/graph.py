"""Connected components of links between documents, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.corpus import stored


def _point_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace links by links to the smallest neighbour.

    Both ways: every larger neighbour of a node points to the smallest node
    around it. One way: the smaller neighbours and the node itself do.
    Alternating the two keeps components and ends in stars.
    """
    if both_ways:
        links = links.union(links.select("dst", "src"))
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    lowest = lowest.select(F.col("src").alias("node"), F.least("src", "low").alias("low"))
    joined = links.join(lowest, F.col("src") == F.col("node"))
    if both_ways:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            lowest.select(F.col("node").alias("src"), F.col("low").alias("dst"))
        )
    return moved.where("src <> dst").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either points to one centre or is one."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("out"))
    ends = ends.union(links.select(F.col("dst").alias("node"), F.lit(0).alias("out")))
    both = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return not both.where("out > 1 or (out = 1 and least = 0)").take(1)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (src, dst); a component is named by its smallest node.

    The order of links, repeats and self-links don't matter; links with a null
    end are ignored. The number of rounds grows with the logarithm of the
    longest path. No links give no rows.
    """
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = stored(
        down.where("src <> dst and src is not null and dst is not null").distinct(), "component-links"
    )
    while not _are_stars(current):
        current = stored(_point_to_smallest(_point_to_smallest(current, True), False), "component-links")
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
