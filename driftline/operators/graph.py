"""A labelled property graph as two DataFrames, and traversals over it.

``nodes(node_id, label, name, props map<string,string>)`` and
``edges(edge_id, src, dst, type, rating, ordinal)``.  Parallel relationships
are distinct edges: ``ordinal`` numbers repeats of the same
``(src, type, dst)`` and ``edge_id`` is ``type:src:dst:ordinal``.

Traversals expand from their start nodes one hop at a time with equi-joins
(never enumerating all paths of the graph), and the breadth-first search cuts
its lineage at every level in the shared checkpoint folder.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.scan import Run, running
from driftline.session import cut_lineage

def _props(pairs: dict[str, F.Column]) -> F.Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat = [x for k, v in pairs.items() for x in (F.lit(k), v.cast("string"))]
    return F.map_filter(F.create_map(*flat), lambda k, v: v.isNotNull())


def node_table(spec: list[tuple[DataFrame, str, str, str, list[str]]]) -> DataFrame:
    """Nodes from ``(table, label, id column, name column, property columns)``
    entries; only non-null properties are kept, as text."""
    parts = [df.select(F.col(id_col).alias("node_id"), F.lit(label).alias("label"), F.col(name_col).alias("name"),
                       _props({c: F.col(c) for c in props}).alias("props"))
             for df, label, id_col, name_col, props in spec]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def edge_table(rels: DataFrame, src: str = "src_id", dst: str = "dst_id", rel_type: str = "rel_type") -> DataFrame:
    """Typed edges with an ordinal for parallel relationships (a skew-safe
    running count, so a pair repeated very often is still spread out)."""
    e = rels.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(rel_type).alias("type"), "rating")
    numbered = running(e, ["rating"], [Run("ordinal", "count")], keys=["src", "type", "dst"])
    return numbered.select(
        F.concat_ws(":", "type", "src", "dst", F.col("ordinal").cast("string")).alias("edge_id"),
        "src", "dst", "type", "rating", F.col("ordinal").cast("int"))


def match_nodes(nodes: DataFrame, label: str, **props) -> DataFrame:
    """Nodes with ``label`` whose properties equal the given values exactly;
    a missing property never matches."""
    cond = F.col("label") == label
    for k, v in props.items():
        cond = cond & F.coalesce(F.try_element_at("props", F.lit(k)) == str(v), F.lit(False))
    return nodes.filter(cond)


def adjacency(edges: DataFrame, types: list[str], direction: str = "both") -> DataFrame:
    """``(node_id, neighbor_id, type, edge_id)`` over edges of ``types``.
    With ``both`` each edge is offered in both directions under its one
    ``edge_id`` (a self-loop once)."""
    e = edges.filter(F.col("type").isin(*types))
    if direction == "out":
        pairs = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")))
    elif direction == "in":
        pairs = F.array(F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    else:
        pairs = F.array_distinct(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                         F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
    return e.select("edge_id", "type", F.explode(pairs).alias("p")).select(
        F.col("p.a").alias("node_id"), F.col("p.b").alias("neighbor_id"), "type", "edge_id")


def relationship_counts(edges: DataFrame, types: list[str]) -> DataFrame:
    """Undirected adjacency with the number of relationships per pair and type."""
    return adjacency(edges, types).groupBy("node_id", "neighbor_id", F.col("type").alias("rel_type")) \
        .agg(F.count(F.lit(1)).alias("rel_count"))


def k_hop_paths(edges: DataFrame, start: str, types: list[str], max_hops: int = 2, min_hops: int = 1,
                distinct: bool = False) -> DataFrame:
    """Walks from ``start`` of ``min_hops``..``max_hops`` edges that use no
    edge twice and end away from the start: ``(end_id, hops)``, one row per
    walk (a node reached by two walks appears twice).  ``distinct=True``
    keeps one row per end node with its fewest hops.  Each hop is one
    equi-join from the current ends."""
    adj = adjacency(edges, types)
    walks = adj.filter(F.col("node_id") == start).select(
        F.col("neighbor_id").alias("end_id"), F.array("edge_id").alias("used"), F.lit(1).alias("hops"))
    levels = [walks]
    for _ in range(2, max_hops + 1):
        walks = walks.join(adj, walks.end_id == adj.node_id) \
            .filter(~F.array_contains(F.col("used"), F.col("edge_id"))) \
            .select(F.col("neighbor_id").alias("end_id"), F.concat("used", F.array("edge_id")).alias("used"),
                    (F.col("hops") + 1).alias("hops"))
        levels.append(walks)
    out = levels[min_hops - 1]
    for lv in levels[min_hops:]:
        out = out.unionByName(lv)
    out = out.filter(F.col("end_id") != start).select("end_id", F.col("hops").cast("int"))
    return out.groupBy("end_id").agg(F.min("hops").alias("hops")) if distinct else out


def typed_degree(nodes: DataFrame, edges: DataFrame, label: str, counted: dict[str, str]) -> DataFrame:
    """Per node of ``label``: incoming edges of each type in ``counted``
    (output name -> type) and of any type; nodes with none get 0.  The
    per-type counts are one partial aggregate, not one subquery each."""
    agg = edges.groupBy(F.col("dst").alias("node_id")).agg(
        *[F.count_if(F.col("type") == t).alias(name) for name, t in counted.items()],
        F.count(F.lit(1)).alias("total_connections"))
    base = nodes.filter(F.col("label") == label).select("node_id", "name")
    out = base.join(agg, "node_id", "left")
    return out.select("node_id", "name", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                           for c in [*counted, "total_connections"]])


def most_connected(degrees: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` by total connections, ties by id ascending, ranked 1..k."""
    top = degrees.orderBy(F.desc("total_connections"), "node_id").limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("total_connections"), "node_id")).cast("int"))


def shortest_path(edges: DataFrame, src: str, dst: str, types: list[str]) -> DataFrame:
    """One unweighted shortest path from ``src`` to ``dst`` over ``types``
    in either direction: among shortest paths, the one whose id list is
    smallest.  Breadth-first: each level joins the frontier to the
    adjacency, drops visited nodes and keeps, per new node, the smallest
    path (equal-length paths compare by their prefixes, so the minimum over
    predecessors is exact).  Stops when ``dst`` is reached or the frontier
    is empty; returns ``(node_ids, hop_count)``, no row if unreachable."""
    spark = edges.sparkSession
    adj = adjacency(edges, types).select(F.col("node_id").alias("a"), F.col("neighbor_id").alias("b")) \
        .distinct().persist(StorageLevel.MEMORY_AND_DISK)
    frontier = spark.createDataFrame([(src, [src])], "node string, path array<string>")
    if src == dst:
        return frontier.select(F.col("path").alias("node_ids"), F.lit(0).alias("hop_count"))
    visited = frontier.select("node")
    empty = spark.createDataFrame([], "node_ids array<string>, hop_count int")
    try:
        for level in count(1):
            step = frontier.join(adj, frontier.node == adj.a).select(
                F.col("b").alias("node"), F.concat("path", F.array("b")).alias("path"))
            step = step.join(visited, "node", "left_anti").groupBy("node").agg(F.min("path").alias("path"))
            frontier = cut_lineage(step)
            hit = frontier.filter(F.col("node") == dst)
            if hit.take(1):
                return cut_lineage(hit.select(F.col("path").alias("node_ids"), F.lit(level).alias("hop_count")))
            if not frontier.take(1):
                return empty
            visited = cut_lineage(visited.unionByName(frontier.select("node")))
    finally:
        adj.unpersist()


def describe_path(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node of ``node_ids`` shown as ``User: name``, ``Movie: name`` or
    ``Actor: name`` (other labels as ``label: name``), in path order."""
    p = paths.withColumn("_pid", F.monotonically_increasing_id())
    steps = p.select("_pid", F.posexplode("node_ids").alias("pos", "node_id"))
    shown = steps.join(nodes, "node_id", "left").select(
        "_pid", "pos", F.concat(F.coalesce(F.col("label"), F.lit("?")), F.lit(": "),
                                F.coalesce(F.col("name"), F.lit(""))).alias("text"))
    texts = shown.groupBy("_pid").agg(F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("_t"))
    return p.join(texts, "_pid").select("node_ids", F.transform("_t", lambda x: x["text"]).alias("connection_path"),
                                         F.col("hop_count").cast("int"))
