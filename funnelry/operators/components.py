"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.session import materialize


def _smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    With ``both_ways`` the larger neighbours move, else the smaller ones and
    the node itself. Minima are combined before the shuffle; the join splits
    hot nodes at run time.
    """
    if both_ways:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = sides.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that ``node`` can reach.

    ``links`` has two columns of comparable ids, in any order and with repeats.
    Nodes without a link to another node get no row. Every round stores its
    links in the checkpoint folder, so a lost executor costs one round at most,
    and at most as many links as there were before are kept.
    """
    a, b = links.columns
    now = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = seen
        now = materialize(_smallest(_smallest(now, True), False))
