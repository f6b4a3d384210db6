"""Connected components of a link table, computed with joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.session import cut_lineage


#: Rows of two or three numbers that one task handles with ease.
TASK_ROWS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` holds undirected links in the long columns ``a`` and ``b``;
    links of a node with itself, repeated links and nulls have no effect.
    Returns ``node`` and ``component``, one row for every node that has a
    link to another.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  No node's
    neighbours are ever gathered in one row, and the number of rounds grows
    with the logarithm of the longest chain.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    stars = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    before, now = None, state(stars)
    stars = stars.coalesce(now[0] // TASK_ROWS + 1)
    while now != before:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outer = (both.join(smallest(both).withColumn("m", F.least("m", "u")), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = smallest(outer)
        inner = (outer.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        # The number of links never grows, so it tells how many tasks are worth their files.
        stars = cut_lineage(inner).coalesce(now[0] // TASK_ROWS + 1)
        before, now = now, state(stars)
    centres = stars.select(F.col("v").alias("node")).distinct()
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(centres.select("node", F.col("node").alias("component"))))
