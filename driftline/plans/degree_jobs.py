"""Degree jobs over the ``graph_edges``, ``edge_lines`` and ``lineitem`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import degrees as D
from driftline.session import new_output_dir, table
from driftline.sources import edges as E
from driftline.sources.sinks import write_csv, write_degree_text, write_parquet

BY = ["dataset"]


def _graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "graph_edges").select("dataset", "source", "target")


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree per dataset and node."""
    return D.in_degree(_graph_edges(spark, data_dir), BY)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree per dataset and node."""
    return D.out_degree(_graph_edges(spark, data_dir), BY)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree histogram per dataset."""
    return D.degree_distribution(in_degree(spark, data_dir), BY)


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact in-degree statistics per dataset."""
    return D.degree_stats(_graph_edges(spark, data_dir), BY)


def degree_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree statistics per dataset with sketch-based percentiles."""
    return D.degree_stats_approx(_graph_edges(spark, data_dir), BY)


def degree_tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/high degree shares and the two-threshold heavy-tail flag."""
    return D.degree_tail_profile(degree_distribution(spark, data_dir), BY)


def top_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent in-degrees per dataset."""
    return D.top_degrees(degree_distribution(spark, data_dir), BY)


def degree_loglog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram points on log10 axes."""
    return D.degree_loglog(degree_distribution(spark, data_dir), BY)


def sampled_degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree statistics on 0.1%, 1%, 10% and 100% Bernoulli edge samples."""
    return D.sampled_degree_stats(_graph_edges(spark, data_dir), BY)


def part_order_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree histogram of the part-to-order graph of ``lineitem``."""
    li = table(spark, data_dir, "lineitem").select(
        F.col("l_partkey").alias("source"), F.col("l_orderkey").alias("target"))
    return D.degree_distribution(D.in_degree(li))


def read_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges parsed from the raw edge text files."""
    return E.read_edge_files(table(spark, data_dir, "edge_lines"))


def edge_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge file: all lines, data lines and size in MiB."""
    return E.edge_file_profile(table(spark, data_dir, "edge_lines"))


def edge_file_in_degree_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read each edge file, count in-degrees and report statistics per
    dataset.  Writes the degree table (Parquet, by dataset), the histogram
    (CSV with header, by dataset) and the statistics; returns the statistics
    as stored."""
    out = output_dir or new_output_dir(spark, "edge_file_in_degree")
    edges = read_edge_files(spark, data_dir)
    deg = write_parquet(D.in_degree(edges, BY), f"{out}/in_degree", partition_by=BY)
    dist = D.degree_distribution(deg, BY)
    write_csv(dist, f"{out}/degree_distribution", partition_by=BY)
    return write_parquet(D.stats_from_distribution(dist, BY), f"{out}/degree_stats")


def hadoop_in_degree_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """In-degree with ids kept as text, from lines of exactly two tokens,
    written as ``node<TAB>degree`` part files per dataset; returns the
    degrees as stored."""
    out = output_dir or new_output_dir(spark, "text_in_degree")
    edges = E.parse_edge_lines(table(spark, data_dir, "edge_lines"))
    deg = D.in_degree(edges, BY)
    write_degree_text(deg, f"{out}/in_degree")
    return (E.read_degree_table(spark, f"{out}/in_degree", by=["dataset"])
            .select("dataset", "node_id", "in_degree"))


def compare_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every graph side by side: each dataset of ``graph_edges``, each
    dataset parsed from the raw edge files (named ``<dataset>_files``), and
    the part-to-order graph of ``lineitem`` (named ``part_order``)."""
    files = E.read_edge_files(table(spark, data_dir, "edge_lines")).select(
        F.concat("dataset", F.lit("_files")).alias("dataset"), "source", "target")
    li = table(spark, data_dir, "lineitem").select(
        F.lit("part_order").alias("dataset"), F.col("l_partkey").alias("source"), F.col("l_orderkey").alias("target"))
    return D.compare_graphs({"": _graph_edges(spark, data_dir).unionByName(files).unionByName(li)}, tagged=True)


def out_degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact out-degree statistics per dataset."""
    return D.out_degree_stats(_graph_edges(spark, data_dir), BY)


def edge_file_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw edge file: the separator chosen and how many lines parsed."""
    return E.edge_file_separators(table(spark, data_dir, "edge_lines"))
