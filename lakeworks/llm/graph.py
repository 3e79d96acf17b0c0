"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder, free of their lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every linked node but those smallest ones.

    ``links`` has two columns of comparable ids; links of a node to itself
    and repeated links do no harm, and links with a null end are left out.

    Each round first points every node's larger neighbours at the smallest
    node around it, then its smaller neighbours. Components shrink to stars
    in a number of rounds that grows with the logarithm of their size, and a
    round never makes more links than it was given.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    before = None
    while True:
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("lowest"))
        larger = (both.where("component > node").join(lowest, "node")
                  .select(F.col("component").alias("node"), F.col("lowest").alias("component")).distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("lowest"))
        smaller = larger.join(lowest, "node")
        links = stored(lowest.union(smaller.select("component", "lowest").where("component > lowest"))
                       .toDF("node", "component").distinct())
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if after == before:
            return links
        before = after
