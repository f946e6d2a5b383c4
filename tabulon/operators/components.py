"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest number that its links lead to, for
    every node of ``links`` (columns a, b) that is not itself the smallest.

    Each step hangs the neighbours of a node on the smallest one, first those
    above the node and then those below, until nothing moves.  The number of
    steps grows with the logarithm of the longest chain, and never more links
    are kept than there were.  Minima are combined within tasks and links meet
    them in a join, so no task gathers the links of a heavy node.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = cut_lineage(links), None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        above = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        above = cut_lineage(above.distinct())
        least = above.groupBy("node").agg(F.min("root").alias("least"))
        below = above.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = cut_lineage(below.unionByName(least.withColumnRenamed("least", "root")).distinct())
    return links
