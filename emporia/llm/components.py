"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Each round
    links every node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until all hang on their component's smallest node.
    Rounds grow with the logarithm of the longest chain; the links of a round
    are never more than before, and none are brought to the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(lowest, "a")
        moved = near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        new = moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        # Finished when no node has two smaller neighbours and none is itself above another.
        tops = new.select("b").distinct().join(new.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        if not tops.take(1) and not new.groupBy("a").count().where("count > 1").take(1):
            roots = new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        links = new
