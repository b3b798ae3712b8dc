"""Connected components of a link table, by alternating star contractions.

Each round replaces links by links to smaller neighbours until every
component is a star around its smallest node.  The number of rounds grows
with the logarithm of the longest path.  Links and components stay
distributed; only a count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallcast.llm.common import written


def _to_smallest(links: DataFrame, nodes_above: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node.

    With ``nodes_above`` only larger neighbours move (large star); without,
    the node itself and its smaller neighbours do (small star).  The smallest
    neighbours are written first, so that the join can split busy nodes."""
    if nodes_above:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(around.groupBy("a").agg(F.min("b").alias("m"))
                        .select("a", F.least("a", "m").alias("m")), "least")
        moved = around.where("b > a").join(least, "a").select(F.col("b"), F.col("m"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = written(down.groupBy("a").agg(F.min("b").alias("m")), "least")
        moved = (down.join(least, "a").select("b", "m")
                 .union(least.select(F.col("a").alias("b"), "m")))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); component
    is the smallest node that can be reached.  An empty table gives an empty
    result; self links and repeated links change nothing."""
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        stars = written(_to_smallest(_to_smallest(links, True), False), "links")
        # A fixed point has the same links: compare count and sums of hashes.
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        links, before = stars, now
