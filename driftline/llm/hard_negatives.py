"""Mine hard negatives for contrastive training from labelled embeddings.

The vectors are spread over shards, each indexed once by a cover tree and
stored.  Blocks of anchors then visit every shard twice: for their closest
vectors of the same label, and for vectors of other labels that come close to
those.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.cover_tree import CoverTree
from driftline.session import stored

_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def _index(own: pd.DataFrame) -> pd.DataFrame:
    """The cover tree of one shard."""
    tree = CoverTree(np.stack(own["v"]), own["vec_id"].to_numpy(np.int64), own["label"].to_numpy(np.int64))
    return own[["width", "shard"]].iloc[:1].assign(tree=[pickle.dumps(tree)])


def _searcher(most: int, least: int, greatest: int):
    """Search a shard for a block of anchors: without positives for the
    closest of the same label, else for other labels in each positive's window."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if shard != (shard := batch.column("shard")[row].as_py()):
                    tree = pickle.loads(batch.column("tree")[row].as_py())
                out = []
                for anchor in batch.column("anchors")[row]:
                    own, label, positives = anchor["vec_id"].as_py(), anchor["label"].as_py(), anchor["positives"].as_py()
                    if positives is None:
                        positives = [{"id": None, "score": None}]
                        wanted = (tree.labels == label) & (tree.ids != own)
                        low, high = np.array([-np.inf]), np.array([np.inf])
                    else:
                        wanted = tree.labels != label
                        low = np.array([-(-least * p["score"] // 100) for p in positives])
                        high = np.array([greatest * p["score"] // 100 for p in positives])
                    found = tree.search(anchor["v"].values.to_numpy(), wanted, low, high, most)
                    out += [(own, p["id"], p["score"], int(i), int(s)) for p, near in zip(positives, found) for i, s in zip(*near)]
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["anchor_id", "positive_id", "positive_score", "found_id", "found_score"])
    return search


def _visit(shards: DataFrame, anchors: DataFrame, shard_count: int, blocks: int, search) -> DataFrame:
    """Every block of anchors meets every shard of vectors of its length."""
    anchors = anchors.groupBy("width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "label", "v", "positives")).alias("anchors"))
    sent = anchors.withColumn("shard", F.explode(F.sequence(*(F.lit(k).cast("long") for k in (0, shard_count - 1)))))
    return shards.join(sent, ["width", "shard"]).select("shard", "tree", "anchors").mapInArrow(search, _FOUND)


def _first(found: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, vec_id: str = "vec_id", embedding: str = "embedding",
                        label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80,
                        greatest: int = 100, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down.  The positives of an anchor (a
    row that meets ``is_anchor``) are its ``positives`` best scored other
    vectors of the same label.  For each of them the ``negatives`` best scored
    vectors of other labels follow whose score lies between ``least`` and
    ``greatest`` percent of the positive's.  Ties go to the smaller id.

    Rows take no part if the id, the label or the vector is null or the vector
    holds a null or a number that is not finite.  Vectors of different length
    are never compared.  Of rows that repeat an id always the same one counts.
    Without usable rows or anchors the result is empty.  Other
    columns are ignored.
    """
    sound = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.xxhash64(label).alias("label"), F.col(label).isNotNull().alias("labelled"),
                          F.col(embedding).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "v", "labelled", "anchor")).alias("r")).select("vec_id", "r.*")
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = stored(rows.where("labelled").where(sound).withColumns({"v": whole, "width": F.size("v")}).drop("labelled"), "vectors")
    count, anchor_count = rows.agg(F.count("*"), F.count_if("anchor")).first()
    shard_count, blocks = count // shard_rows + 1, anchor_count // block_rows + 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count)))
    trees = stored(dealt.groupBy("width", "shard").applyInPandas(_index, "width int, shard long, tree binary"), "cover-trees")

    anchors = rows.where("anchor").select("width", "vec_id", "label", "v")
    near = _visit(trees, anchors.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>")), shard_count, blocks,
                  _searcher(positives, least, greatest))
    chosen = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives"))
    hard = _visit(trees, stored(anchors.join(chosen, "vec_id"), "anchors"), shard_count, blocks, _searcher(negatives, least, greatest))
    return _first(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("found_score").alias("negative_score"))
