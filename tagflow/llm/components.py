"""Connected components of a link table, as rounds of joins.

Every round hangs the neighbours of a node on their smallest one, first the
larger neighbours and then the smaller.  Trees flatten into stars in a number of
rounds that grows with the logarithm of the longest chain.  A node is only
handled through its minimum and row-wise joins, so no task needs all links of
a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import stage_table


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component``, the smallest node it reaches.

    ``links`` has two columns of node numbers, in any direction and with any
    repeats.  The smallest node of a component is not listed itself.
    """
    u, v = links.columns
    stars = links.select(F.col(u).alias("u"), F.col(v).alias("v")).filter("u <> v")
    state = None
    while True:
        stars = stage_table(_hang_smaller(_hang_larger(stars)), "components")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
