"""Cut a corpus into shards of near-equal size that never split equal texts.

Groups of equal texts are put in the order of their text's hash, and the
smallest capacity is sought at which a greedy pass fits all of them into the
wanted number of contiguous shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.session import cut_lineage

_LOWEST, _SPAN = -2 ** 63, 2 ** 64


@dataclass(frozen=True)
class Bin:
    """Groups whose keys lie in ``low .. low + width - 1``, and their bytes."""

    low: int
    width: int
    groups: int
    size: int


def _cuts(bins: list[Bin], capacity: int) -> tuple[list[int], set[Bin]]:
    """Greedy pass: the last key of every full shard, and the bins that had
    to be cut through.  A bin of several groups may be cut anywhere."""
    cuts, through, filled = [], set(), 0
    for b in bins:
        left = b.size
        while filled + left > capacity:
            if b.groups > 1 and filled < capacity:
                through.add(b)
                left -= capacity - filled
            cuts.append(b.low - 1)
            filled = 0
        filled += left
    return cuts, through


def _smallest_capacity(bins: list[Bin], shards: int) -> int:
    low = max([math.ceil(sum(b.size for b in bins) / shards), *(b.size for b in bins if b.groups == 1)])
    high = max(low, sum(b.size for b in bins))
    while low < high:
        middle = (low + high) // 2
        if len(_cuts(bins, middle)[0]) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _histogram(groups: DataFrame, parts: list[Bin], bits: int) -> list[Bin]:
    """Each part of the key range, in up to ``2 ** bits`` equal bins."""
    shift = F.lit(None).cast("int")
    for b in parts:
        inside = F.col("key").between(b.low, b.low + b.width - 1)
        shift = F.when(inside, F.lit(max(0, b.width.bit_length() - 1 - bits))).otherwise(shift)
    rows = (groups.select("key", "size", shift.alias("shift")).where("shift is not null")
            .groupBy("shift", F.expr("shiftright(key, shift)").alias("i"))
            .agg(F.count("*").alias("n"), F.sum("size").alias("s")))
    return [Bin(r["i"] << r["shift"], 1 << r["shift"], r["n"], r["s"]) for r in rows.collect()]


def shard_cuts(groups: DataFrame, shards: int, bits: int = 12) -> list[int]:
    """Last key of every shard but the final one, at the smallest capacity.

    ``groups`` has one row per atomic group: ``key`` (long, unique) and
    ``size``.  Only histograms reach the driver: the key range is split into
    ``2 ** bits`` bins, and the few bins that a cut runs through are split again
    until every cut falls between two groups.
    """
    known = _histogram(groups, [Bin(_LOWEST, _SPAN, 0, 0)], bits)
    while True:
        known.sort(key=lambda b: b.low)
        cuts, through = _cuts(known, _smallest_capacity(known, shards))
        if not through:
            return cuts
        # Cuts move a little once a bin is resolved, so its neighbours are split too.
        near = {known[j] for i, b in enumerate(known) if b in through for j in (i - 1, i, i + 1)
                if 0 <= j < len(known) and known[j].groups > 1}
        known = [b for b in known if b not in near] + _histogram(groups, sorted(near, key=lambda b: b.low), bits)


def shard_documents(docs: DataFrame, shards: int = 8, *, doc_id: str = "doc_id", doc_text: str = "text",
                    block_rows: int = 200_000) -> DataFrame:
    """Assign every document to a shard of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` (0 to ``shards - 1``) and ``slot`` (position in
    the shard from 0, without gaps).  The largest shard is as small as any
    cut of the ordered groups allows; a text with so many copies that they
    outweigh a shard keeps one of its own, and trailing shards can be empty.

    Null and empty texts are one group of size-one documents.  Repeated rows
    each get a slot; other columns are ignored.
    """
    text = F.coalesce(F.col(doc_text), F.lit(""))
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"),
                                   (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")))
    groups = cut_lineage(rows.groupBy("key").agg(F.sum("size").alias("size")))
    shard = F.lit(0)
    for cut in shard_cuts(groups, shards):
        shard = shard + (F.col("key") > F.lit(cut)).cast("int")
    # Slots are counted in blocks spread by document, so neither a large
    # shard nor a text with many copies is ordered in one task.
    blocks = max(1, math.ceil(rows.count() / block_rows)) * 4
    placed = rows.select("*", shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
               .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "key")
    return (placed.withColumn("place", F.row_number().over(inside) - 1).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot")))
