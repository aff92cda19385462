"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links ``a`` - ``b``; the component is its smallest node.

    In each round every node takes the smallest component among its neighbours' and then its component's own, so
    the number of rounds grows with the logarithm of the longest chain in ordinary graphs.  Only the number of
    changed nodes comes to the driver.  Needs a checkpoint folder.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    found = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        known = found.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        closer = found.join(nearest, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("up"))
        above = found.select(F.col("node").alias("up"), F.col("component").alias("top"))
        step = closer.join(above, "up").select("node", "old", F.least("up", "top").alias("component")).checkpoint()
        changed = step.where("old <> component").count()
        found = step.select("node", "component")
        if not changed:
            return found
