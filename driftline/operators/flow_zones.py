"""How a directed network flows: its core, what leads there, and what it leads to.

Several networks are worked on at once; ``by`` names the columns that tell them
apart.  Steps end when labels stop moving, so their number grows with the
longest way that a label has to go, not with the number of edges.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.link_blocks import LinkBlocks
from driftline.session import stored

BY = ("dataset",)

#: A label ends in the number of the node that it comes from.
NUMBER_BITS, PLACE_BITS = 53, 32
NO_LABEL = np.iinfo(np.int64).max


def _numbers(part: int, size: int) -> np.ndarray:
    return (part << PLACE_BITS) + np.arange(size, dtype=np.int64)


def first_labels(blocks: LinkBlocks, places: RDD, links: RDD, turned: RDD) -> RDD:
    """A label for each node with links in and out; the least ones are those
    of the best linked nodes."""
    def count(arrived: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, ...]:
        return arrived, *before

    def label(row: tuple) -> tuple:
        part, (ways_out, ways_in, _) = row
        rank = 1023 - (8 * (np.log2(np.maximum(ways_out, 1)) + np.log2(np.maximum(ways_in, 1)))).astype(np.int64)
        return part, np.where((ways_out > 0) & (ways_in > 0), (rank << NUMBER_BITS) + _numbers(part, len(rank)), NO_LABEL)

    counts = places
    for way in (links, turned):
        counts = blocks.step(way, counts, lambda *own: np.ones(len(own[0]), np.int64), count, np.add, 0)
    return counts.map(label, True)


def complete_sets(blocks: LinkBlocks, places: RDD, links: RDD) -> DataFrame:
    """``label`` and ``complete`` of the nodes with links in and out.

    Every node takes the least label of all nodes that reach it.  The nodes of
    a label that reach its owner in turn are a complete set.
    """
    turned = blocks.turned(links)

    def give(label: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        return np.where(fresh, label, NO_LABEL)

    def take(arrived: np.ndarray, label: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, ...]:
        better = (arrived < label) & (label != NO_LABEL)
        return np.where(better, arrived, label), better

    start = first_labels(blocks, places, links, turned).mapValues(lambda label: (label, label != NO_LABEL))
    reached = blocks.run(links, start, give, take, np.minimum, NO_LABEL)

    def owners(row: tuple) -> tuple:
        part, (label, _) = row
        own = (label & ((1 << NUMBER_BITS) - 1)) == _numbers(part, len(label))
        return part, (label, own, own)

    def give_back(label: np.ndarray, complete: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        return np.where(fresh, label, -1)

    # Labels never grow along a link, so a node's own is the greatest that can come back to it.
    def take_back(arrived: np.ndarray, label: np.ndarray, complete: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, ...]:
        new = (arrived == label) & ~complete
        return label, complete | new, new

    back = blocks.run(turned, reached.map(owners, True), give_back, take_back, np.maximum, -1)
    table = blocks.table(back.mapValues(lambda v: (v[0], v[1].astype(np.int64))), {"label": "bigint", "complete": "bigint"})
    return stored(table.where(F.col("label") != NO_LABEL), "labels")


def core(blocks: LinkBlocks, places: RDD, edges: DataFrame) -> DataFrame:
    """``node_id`` of the largest set of nodes that all reach each other; of
    equally large ones that with the smallest id.

    What is left of a label besides its complete set is searched again only
    while it could hold a larger one.
    """
    by = blocks.by
    sets = [blocks.nodes.groupBy(*by).agg(F.min("node_id").alias("node_id")).withColumn("owner", F.lit(-1).cast("long"))]
    size = F.struct(F.count("*").alias("n"), (-F.min("node_id")).alias("first")).alias("size")

    def largest() -> DataFrame:
        return reduce(DataFrame.union, sets).groupBy(*by, "owner").agg(size).groupBy(*by).agg(F.max_by("owner", "size").alias("owner"), F.max("size").alias("best"))

    left, links = edges, blocks.links
    while True:
        found = complete_sets(blocks, places, links)
        owner = F.col("label").bitwiseAND(F.lit((1 << NUMBER_BITS) - 1)).alias("owner")
        sets.append(found.where("complete = 1").select(*by, "node_id", owner))
        rest = found.where("complete = 0")
        hopeful = rest.groupBy(*by, "label").agg(size).join(largest(), list(by)).where("size > best").select(*by, "label")
        kept = stored(rest.join(hopeful, [*by, "label"]).select(*by, "node_id", "label"), "nodes")
        if kept.isEmpty():
            break
        ends = [kept.select(*by, F.col("node_id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("source", "target")]
        left = stored(left.join(ends[0], [*by, "source"]).join(ends[1], [*by, "target"]).where("source_label = target_label")
                      .select(*by, "source", "target"), "links")
        links = blocks.blocks(left)
    return reduce(DataFrame.union, sets).join(largest().select(*by, "owner"), [*by, "owner"]).select(*by, "node_id").distinct()


def flow_zones(edges: DataFrame, by: tuple[str, ...] = BY) -> DataFrame:
    """``node_id`` and ``zone``: ``core``, ``in`` (reaches the core), ``out``
    (reached from it) or ``other``.  Edges with a null end have no effect."""
    whole = edges.where("source is not null and target is not null").select(*by, "source", "target")
    blocks = LinkBlocks(whole, by)
    places = blocks.values(blocks.nodes.withColumn("none", F.lit(0).cast("long")), "none").persist()
    marked = core(blocks, places, whole).withColumn("core", F.lit(1).cast("long"))
    start = blocks.nodes.join(marked, [*by, "node_id"], "left").select("part", "at", F.coalesce("core", F.lit(0).cast("long")).alias("core"))

    def give(seen: np.ndarray, fresh: np.ndarray, *others: np.ndarray) -> np.ndarray:
        return fresh.astype(np.int64)

    def take(arrived: np.ndarray, seen: np.ndarray, fresh: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
        new = (arrived > 0) & (seen == 0)
        return seen | new, new, *others

    after = blocks.run(blocks.links, blocks.values(start, "core").mapValues(lambda v: (v[0], v[0], v[0])), give, take, np.maximum, 0)
    both = blocks.run(blocks.turned(blocks.links), after.mapValues(lambda v: (v[2], v[2], v[2], v[0])), give, take, np.maximum, 0)
    found = blocks.table(both.mapValues(lambda v: (v[2], v[0], v[3])), {"core": "bigint", "ahead": "bigint", "after": "bigint"})
    zone = F.when(F.col("core") == 1, "core").when(F.col("ahead") == 1, "in").when(F.col("after") == 1, "out").otherwise("other")
    zones = stored(found.select(*by, "node_id", zone.alias("zone")), "zones")
    places.unpersist()
    blocks.release()
    return zones
