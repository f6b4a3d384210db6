"""Find benchmark items that appear in documents, also in another order.

Greedy string tiling: shared runs of words are seeds, and for every document
and item that share seeds the longest common runs are marked one after
another, never overlapping.  The share of the item that ends up marked tells
whether the document holds it, even if its passages were reordered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.word_hashes import documents, shingles, word_hashes


def common_runs(item: np.ndarray, text: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``size`` words as (length, start in
    item, start in text), found by comparing rolling fingerprints."""
    wanted, there = shingles(item, size), shingles(text, size)
    order = np.argsort(wanted, kind="stable")
    low, high = np.searchsorted(wanted[order], there, "left"), np.searchsorted(wanted[order], there, "right")
    n = high - low
    in_text = np.repeat(np.arange(len(there)), n)
    in_item = order[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    along = np.lexsort((in_text, in_text - in_item))
    in_text, in_item = in_text[along], in_item[along]
    cut = np.flatnonzero((np.diff(in_text) != 1) | (np.diff(in_item) != 1)) + 1
    starts = np.concatenate([[0], cut]) if len(in_text) else cut
    lengths = np.diff(starts, append=len(in_text)) + size - 1
    return sorted(zip(lengths.tolist(), in_item[starts].tolist(), in_text[starts].tolist()),
                  key=lambda run: (-run[0], run[1], run[2]))


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (length, start in item, start in text) of at least ``min_match``
    words; the longest free match is always marked first."""
    # Marked words get values of their own, so no later run can cross them.
    item, text = item.copy(), text.copy()
    tiles, size, marks = [], max(min_match, len(item) // 2), 1
    while True:
        skipped = False
        for length, i, t in common_runs(item, text, size):
            if item[i:i + length].min() < 2 * len(tiles) + 2 or text[t:t + length].min() < 2 * len(tiles) + 2:
                skipped = True
                continue
            tiles.append((length, i, t))
            item[i:i + length], text[t:t + length] = marks, marks + 1
            marks += 2
        if skipped:
            continue
        if size == min_match:
            return tiles
        size = max(min_match, size // 2)


class BenchmarkIndex:
    """Seeds of a bounded block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]], min_match: int):
        self.min_match = min_match
        self.ids = [key for key, _ in items]
        self.words = [word_hashes(text or "") for _, text in items]
        seeds = [shingles(words, min_match) for words in self.words]
        keys = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *[np.arange(len(s)) for s in seeds]]).astype(np.int64)[order]
        self.shift = np.uint64(64 - max(10, math.ceil(math.log2(16 * len(keys) + 1))))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[self.keys >> self.shift] = True

    def matches(self, text: str, min_coverage: float) -> Iterator[tuple[object, int, int, int]]:
        """(item id, item words, matched words, tiles) of the items that the text covers."""
        words = word_hashes(text)
        seeds = shingles(words, self.min_match)
        at = np.flatnonzero(self.maybe[seeds >> self.shift])
        low = np.searchsorted(self.keys, seeds[at], "left")
        n = np.searchsorted(self.keys, seeds[at], "right") - low
        if not n.sum():
            return
        hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, item, in_item = np.repeat(at, n), self.item[hit], self.at[hit]
        for k in np.unique(item):
            target, of = self.words[k], item == k
            reach = np.arange(self.min_match)
            if len(np.unique(in_item[of][:, None] + reach)) < min_coverage * len(target):
                continue
            # Only the words that seeds cover can be in a tile; a zero parts the stretches.
            covered = np.unique(at[of][:, None] + reach)
            gaps = np.flatnonzero(np.diff(covered) != 1) + 1
            tiles = greedy_tiles(target, np.insert(words[covered], gaps, 0), self.min_match)
            matched = sum(length for length, _, _ in tiles)
            if matched >= min_coverage * len(target):
                yield self.ids[k], len(target), matched, len(tiles)


def contaminated(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", min_match: int = 5, min_coverage: float = 0.8,
                 block_bytes: int = 16_000_000) -> DataFrame:
    """Documents that hold a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``coverage``
    (share of the item's words inside tiles, at least ``min_coverage``),
    ``item_words``, ``matched_words`` and ``tiles``.

    Documents stay where they are read.  Every task gets the seeds of the
    benchmark items; a benchmark larger than ``block_bytes`` is taken in
    blocks of about that size, one pass over the documents each, so memory
    stays bounded at any benchmark size.

    Null and empty texts hold nothing.  Items of fewer than ``min_match``
    words cannot be told from chance and match nothing.  Repeated documents
    or items give a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    kinds = dict(texts.dtypes) | {"item_id": dict(items.dtypes)["item_id"]}
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for k in range(blocks):
        index = spark.sparkContext.broadcast(
            BenchmarkIndex([tuple(r) for r in items.where(block == k).collect()], min_match))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for key, text in documents(batches):
                rows = [(key, item, matched / words, words, matched, tiles)
                        for item, words, matched, tiles in index.value.matches(text, min_coverage)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

        names = ["doc_id", "item_id", "coverage", "item_words", "matched_words", "tiles"]
        part = texts.mapInArrow(scan, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, coverage double, "
                                      "item_words long, matched_words long, tiles long")
        found = part if found is None else found.union(part)
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    key = options.get("doc_id", "doc_id")
    held = contaminated(docs, benchmark, **options).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs[key] == held["_held"], "left_anti")
