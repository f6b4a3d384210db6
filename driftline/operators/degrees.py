"""Degree analytics of directed edge lists.

All operators take an edge table with ``source`` and ``target`` columns and an
optional list of grouping columns ``by`` (such as ``dataset``), so many graphs
are analysed in one job.  Degrees are hash aggregates with a map-side partial
step, so a hub node that receives a large share of the edges is pre-counted
inside every task before the shuffle.  Statistics are computed from the degree
histogram, whose size is bounded by the number of distinct degree values
(at most about sqrt(2E) for E edges), never from a sort of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_FRACTIONS = (0.001, 0.01, 0.1, 1.0)


def valid_edges(edges: DataFrame) -> DataFrame:
    """Edges with both ends present; repeats and self-loops are kept."""
    return edges.filter(F.col("source").isNotNull() & F.col("target").isNotNull())


def in_degree(edges: DataFrame, by: list[str] = (), partitions: int | None = None) -> DataFrame:
    """``(*by, node_id, in_degree)`` for every node with an incoming edge.

    ``partitions`` pre-partitions the edges by target first, as some callers
    want for co-location with a later join on the node; the result is the
    same, but that exchange moves raw edges and loses the map-side combine,
    so it is off by default.
    """
    e = valid_edges(edges)
    if partitions:
        e = e.repartition(partitions, *by, "target")
    return (e.groupBy(*by, F.col("target").alias("node_id"))
            .agg(F.count(F.lit(1)).alias("in_degree")))


def out_degree(edges: DataFrame, by: list[str] = ()) -> DataFrame:
    """``(*by, node_id, out_degree)`` for every node with an outgoing edge."""
    return (valid_edges(edges).groupBy(*by, F.col("source").alias("node_id"))
            .agg(F.count(F.lit(1)).alias("out_degree")))


def degree_distribution(degrees: DataFrame, by: list[str] = (), degree_col: str = "in_degree") -> DataFrame:
    """``(*by, in_degree, node_count)``: how many nodes have each degree."""
    return (degrees.groupBy(*by, F.col(degree_col).alias("in_degree"))
            .agg(F.count(F.lit(1)).alias("node_count")))


def _with_cumulative(dist: DataFrame, by: list[str]) -> DataFrame:
    """Running node count by ascending degree within each group.  A
    histogram has at most about sqrt(2E) rows per group, so an ordinary
    window per group is small even for a single huge graph."""
    grp = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    upto = grp.orderBy("in_degree").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dist.withColumn("cum_nodes", F.sum("node_count").over(upto))


def stats_from_distribution(dist: DataFrame, by: list[str] = ()) -> DataFrame:
    """Edge and node totals, extremes, mean, and exact discrete median and
    95th percentile: the smallest degree d with at least 50% (95%) of the
    nodes at or below d (the median of 1, 2, 3, 10 is 2)."""
    cum = _with_cumulative(dist, by)
    totals = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    n = F.sum("node_count").over(totals)
    marked = cum.withColumn("_n", n)
    return marked.groupBy(*by).agg(
        F.sum(F.col("in_degree") * F.col("node_count")).alias("total_edges"),
        F.sum("node_count").alias("total_nodes"),
        F.max("in_degree").alias("max_in_degree"),
        F.min("in_degree").alias("min_in_degree"),
        (F.sum(F.col("in_degree") * F.col("node_count")) / F.sum("node_count")).alias("avg_in_degree"),
        F.min(F.when(F.col("cum_nodes") * 2 >= F.col("_n"), F.col("in_degree"))).alias("median_in_degree"),
        F.min(F.when(F.col("cum_nodes") * 100 >= F.col("_n") * 95, F.col("in_degree"))).alias("p95_in_degree"),
    )


def degree_stats(edges: DataFrame, by: list[str] = ()) -> DataFrame:
    """Exact degree statistics per group of ``by``."""
    dist = degree_distribution(in_degree(edges, by), by)
    return stats_from_distribution(dist, by)


def degree_stats_approx(edges: DataFrame, by: list[str] = (), accuracy: int = 10000) -> DataFrame:
    """As :func:`degree_stats`, with median and p95 from a mergeable
    quantile sketch (``percentile_approx``) over the per-node degrees.  The
    rank error is at most ``1/accuracy`` of the node count; the returned
    values are always degrees that occur."""
    deg = in_degree(edges, by)
    return deg.groupBy(*by).agg(
        F.sum("in_degree").alias("total_edges"),
        F.count(F.lit(1)).alias("total_nodes"),
        F.max("in_degree").alias("max_in_degree"),
        F.min("in_degree").alias("min_in_degree"),
        F.avg("in_degree").alias("avg_in_degree"),
        F.percentile_approx("in_degree", [0.5, 0.95], accuracy).alias("_q"),
    ).select(*by, "total_edges", "total_nodes", "max_in_degree", "min_in_degree", "avg_in_degree",
             F.col("_q")[0].alias("median_in_degree"), F.col("_q")[1].alias("p95_in_degree"))


def degree_tail_profile(dist: DataFrame, by: list[str] = (), low: int = 5, high: int = 20) -> DataFrame:
    """Share of nodes with degree <= ``low`` and > ``high``.  ``heavy_tail``
    is only the two-threshold test (low share > 70%, high share < 10%), not a
    fitted power law."""
    agg = dist.groupBy(*by).agg(
        F.sum("node_count").alias("total_nodes"),
        F.sum(F.when(F.col("in_degree") <= low, F.col("node_count")).otherwise(0)).alias("low_nodes"),
        F.sum(F.when(F.col("in_degree") > high, F.col("node_count")).otherwise(0)).alias("high_nodes"),
    )
    low_pct = F.col("low_nodes") * 100.0 / F.col("total_nodes")
    high_pct = F.col("high_nodes") * 100.0 / F.col("total_nodes")
    return agg.select(*by, "total_nodes", "low_nodes", low_pct.alias("low_percent"),
                      "high_nodes", high_pct.alias("high_percent"),
                      ((low_pct > 70) & (high_pct < 10)).alias("heavy_tail"))


def top_degrees(dist: DataFrame, by: list[str] = (), k: int = 5) -> DataFrame:
    """The ``k`` most frequent degrees per group; ties go to the smaller
    degree.  Spark plans the rank filter as a per-partition group limit
    before the final window."""
    grp = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ranked = (dist.withColumn("_total", F.sum("node_count").over(grp))
              .withColumn("rank", F.row_number().over(grp.orderBy(F.desc("node_count"), "in_degree")))
              .filter(F.col("rank") <= k))
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "in_degree", "node_count",
                         (F.col("node_count") * 100.0 / F.col("_total")).alias("node_percent"))


def degree_loglog(dist: DataFrame, by: list[str] = ()) -> DataFrame:
    """Histogram points on log10 axes, for log-log degree plots."""
    pos = dist.filter((F.col("in_degree") > 0) & (F.col("node_count") > 0))
    return pos.select(*by, "in_degree", "node_count",
                      F.log10("in_degree").alias("log_degree"), F.log10("node_count").alias("log_count"))


def sampled_degree_stats(edges: DataFrame, by: list[str] = (), fractions=SAMPLE_FRACTIONS,
                         seed: int = 42) -> DataFrame:
    """Degree statistics on Bernoulli edge samples, one scan for all
    fractions: each edge draws one uniform number and joins every sample
    whose fraction exceeds it (so the samples are nested).  Degrees are not
    rescaled; an empty sample gives no row."""
    fr = F.array(*[F.lit(float(f)) for f in fractions])
    drawn = valid_edges(edges).withColumn("_u", F.rand(seed))
    exploded = drawn.select("*", F.explode(fr).alias("fraction")).filter(F.col("_u") < F.col("fraction"))
    keys = [*by, "fraction"]
    dist = degree_distribution(in_degree(exploded, keys), keys)
    st = stats_from_distribution(dist, keys)
    return st.select(*by, "fraction", "total_edges", "total_nodes", "max_in_degree", "avg_in_degree",
                     "median_in_degree")


def compare_graphs(named_edges: dict[str, DataFrame], tagged: bool = False) -> DataFrame:
    """One row per named edge table: edges, nodes, max, mean and median
    in-degree, all graphs in one job (the tables are unioned under a
    ``dataset`` column, so one aggregation serves them all).  With
    ``tagged=True`` the tables already carry their ``dataset`` names."""
    parts = [e.select("dataset", "source", "target") if tagged
             else e.select(F.lit(name).alias("dataset"), "source", "target") for name, e in named_edges.items()]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return degree_stats(edges, ["dataset"]).select(
        "dataset", "total_edges", "total_nodes", "max_in_degree", "avg_in_degree", "median_in_degree")


def out_degree_stats(edges: DataFrame, by: list[str] = ()) -> DataFrame:
    """Edge and node totals and exact out-degree statistics, over nodes with
    at least one outgoing edge (the same definitions as the in-degree ones)."""
    dist = degree_distribution(out_degree(edges, by), by, degree_col="out_degree")
    st = stats_from_distribution(dist, by)
    return st.select(*by, "total_edges", "total_nodes",
                     *[F.col(f"{s}_in_degree").alias(f"{s}_out_degree") for s in ("max", "min", "avg", "median", "p95")])
