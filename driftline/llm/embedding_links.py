"""Link near-identical embeddings that carry the same label.

The vectors of a label are spread over shards, each indexed by a
hierarchical navigable small-world graph.  Every shard is searched for the
vectors of every other shard of its label; links are verified in double
precision and joined into components.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.components import connected_components
from driftline.llm.small_world import SmallWorld
from driftline.session import cut_lineage

#: Queries searched together, which bounds memory.
_BATCH = 512


def _candidates(index: SmallWorld, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) with a cosine of about ``least`` or more.  A beam
    that is full of links is widened, at last to the whole shard."""
    todo = np.arange(len(queries))
    while len(todo):
        wide, full = 4 * beam >= len(index.vectors), []
        for k in range(0, len(todo), _BATCH):
            own = todo[k:k + _BATCH]
            if wide:
                q, v = np.nonzero(queries[own] @ index.vectors.T >= least)
                yield own[q], v
                continue
            ids, near = index.search(queries[own], beam)
            crowded = near[:, -1] >= least
            full.append(own[crowded])
            q, v = np.nonzero((near >= least) & ~crowded[:, None])
            yield own[q], ids[q, v]
        todo, beam = np.concatenate(full) if full else todo[:0], 4 * beam


def shard_links(index: SmallWorld, queries: np.ndarray, least: float, beam: int = 32, audit: int = 64,
                recall: float = 0.99) -> tuple[np.ndarray, np.ndarray]:
    """All pairs found once the beam is wide enough: the links of ``audit``
    evenly spaced queries are compared with a full scan, and the beam doubles
    until that finds at most one in a hundred missing."""
    sample = np.unique(np.linspace(0, len(queries) - 1, min(audit, len(queries))).astype(int))
    expected = int((queries[sample] @ index.vectors.T >= least).sum())
    while 4 * beam < len(index.vectors):
        if sum(len(q) for q, _ in _candidates(index, queries[sample], least, beam)) >= recall * expected:
            break
        beam *= 2
    found = list(_candidates(index, queries, least, beam))
    return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same nodes connected: each to its smallest."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = index[:len(a)], index[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def link_embeddings(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    least: float = 0.98, shard_rows: int = 8000) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors of the label with a cosine of at
    least ``least``), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is the vector itself).

    A vector links with nothing if its label is null, or if it is null, empty,
    zero or holds a null or a number that is not finite; vectors of different
    length never link.  Rows that repeat an id are one vector, the first in
    sorting order.  Other columns are ignored.

    The graph of a shard is built once and stored.  Searches of a label grow
    with the number of its shards squared; all of them run in parallel, with two shards in memory at a time.  Only link counts
    and a spanning forest of the links leave a task.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"),
                          F.col(label).cast("string").alias("label"))
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.*"))
    sound = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("v", lambda x: x != 0)
    usable = rows.where("label is not null and vec_id is not null").where(sound).withColumn("width", F.size("v"))
    sizes = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = usable.join(sizes, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))

    def gather(own: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(own["v"])
        graph = pickle.dumps(SmallWorld(_unit(vectors).astype(np.float32)))
        return pd.DataFrame({"label": own["label"].iloc[:1], "width": own["width"].iloc[:1], "shard": own["shard"].iloc[:1],
                             "ids": [own["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()], "graph": [graph]})

    # Building is the costly part, so about every shard gets a task of its own.
    count = sizes.agg(F.sum("shards")).first()[0] or 1
    dealt = dealt.select("label", "width", "shard", "vec_id", "v").repartition(2 * count, "label", "width", "shard")
    shards = cut_lineage(dealt.groupBy("label", "width", "shard").applyInPandas(
        gather, "label string, width int, shard long, ids binary, vectors binary, graph binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, index = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                width = batch.column("width")[i].as_py()
                ids, other = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("ids", "other_ids"))
                mine, theirs = (_unit(np.frombuffer(batch.column(c)[i].as_py(), np.float64).reshape(-1, width)) for c in ("vectors", "other_vectors"))
                if built != (ids[0], len(ids)):
                    built, index = (ids[0], len(ids)), pickle.loads(batch.column("graph")[i].as_py())
                # Single precision may err by a little; the exact cosine decides.
                q, v = shard_links(index, theirs.astype(np.float32), least - 1e-5)
                exact = np.concatenate([np.einsum("nd,nd->n", theirs[q[k:k + 65536]], mine[v[k:k + 65536]]) for k in range(0, len(q), 65536)] or [np.empty(0)])
                linked = (exact >= least) & (other[q] != ids[v])
                q, v = q[linked], v[linked]
                node, root = _forest(other[q], ids[v])
                counted, n = np.unique(other[q], return_counts=True)
                links = dict(zip(counted.tolist(), n.tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.array([links.get(k, 0) for k in node.tolist()], pa.int64())],
                                                 names=["a", "b", "n"])

    pairs = shards.join(shards.select("label", "width", F.col("shard").alias("other_shard"), F.col("ids").alias("other_ids"),
                                      F.col("vectors").alias("other_vectors")), ["label", "width"])
    found = cut_lineage(pairs.repartition(F.col("label"), F.col("width"), F.col("shard"), F.col("other_shard"))
                        .select("width", "ids", "vectors", "graph", "other_ids", "other_vectors").mapInArrow(search, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select("a", "b"))
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))
