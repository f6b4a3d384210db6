"""Draw the documents that look most like a target collection.

Words are hashed into a fixed number of buckets.  An array of gains, one per
bucket, tells how much more frequent a bucket is in the target than in the
documents; a document's weight is the mean gain of its features.  Random noise
from the document's id turns the highest scores into a draw without
replacement, and the last score to be drawn is found by weighted medians of
partition medians, without sorting all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.text_words import split_words
from driftline.llm.word_hashes import documents
from driftline.session import stored

#: Every byte that is no ASCII letter or digit and not part of a longer character parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_CACHED_FEATURES = 1_000_000


class _Buckets(dict):
    """The bucket of each feature met, worked out once."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _CACHED_FEATURES:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.count
        return bucket


def feature_buckets(text: str, longest: int, buckets: _Buckets) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to ``longest`` words, in slices of the text;
    the first array of a slice has its single words."""
    before: list[bytes] = []
    for words in split_words(text.encode("utf-8", "replace").translate(_WORD_BYTES)):
        yield np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
        joined = before + words
        for size in range(2, longest + 1):
            # Runs that end in this slice; earlier ones have been counted.
            first = max(len(before) - size + 1, 0)
            runs = [b" ".join(joined[i:i + size]) for i in range(first, len(joined) - size + 1)]
            yield np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))
        before = joined[len(joined) - longest + 1:] if longest > 1 else []


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for _, text in documents(batches):
            for found in feature_buckets(text, longest, known):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    # Of fixed size, whatever the number of texts.
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int, schema: str) -> DataFrame:
    """Words, features and mean gain of every document, rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gains))
        for batch in batches:
            rows = []
            for _, text in documents([batch]):
                features = words = total = 0
                for k, found in enumerate(feature_buckets(text, longest, known)):
                    features += len(found)
                    words += len(found) if k % longest == 0 else 0
                    total += int(gains[found].sum())
                rows.append((words, features, total // features if features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])
    return docs.mapInArrow(weigh, f"{schema}, n_words long, n_features long, weight long")


def nth_key(keys: DataFrame, n: int, direct: int = 1000) -> tuple | None:
    """The ``n``-th smallest row (from 1) in the order of its columns, none of
    which may be null; None if there are fewer rows.

    Every partition names the medians of its rows below and above a pivot.
    The median of those, weighted by the rows they stand for, is the next
    pivot, so each round discards at least a quarter of what remains.  The
    driver sees three rows a partition, and at last up to ``direct`` keys.
    """
    names, types = keys.columns, [t for _, t in keys.dtypes]

    def key(values: tuple) -> Column:
        return F.struct(*(F.lit(v).cast(t).alias(c) for v, t, c in zip(values, types, names)))

    def medians(pivot: tuple | None):
        def sides(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [p for p in parts if len(p)]
            if not parts:
                return
            own = pd.concat(parts).sort_values(names, ignore_index=True)
            less, equal = np.zeros(len(own), bool), np.full(len(own), pivot is not None)
            for name, value in zip(names, pivot or ()):
                less |= equal & (own[name] < value).to_numpy()
                equal &= (own[name] == value).to_numpy()
            for side, rows in ((-1, own[less]), (0, own[equal]), (1, own[~less & ~equal])):
                if len(rows):
                    yield rows.iloc[[(len(rows) - 1) // 2]].assign(side=side, n=len(rows))
        return sides

    schema = ", ".join([*(f"`{c}` {t}" for c, t in zip(names, types)), "side int, n long"])
    rest, low, high, pivot = keys, F.lit(True), F.lit(True), None
    while True:
        found = rest.mapInPandas(medians(pivot), schema).collect()
        less, equal = (sum(r["n"] for r in found if r["side"] == side) for side in (-1, 0))
        if less < n <= less + equal:
            return pivot
        side = -1 if n <= less else 1
        if pivot is not None and side < 0:
            high = F.struct(*names) < key(pivot)
        elif pivot is not None:
            low, n = F.struct(*names) > key(pivot), n - less - equal
        rest = keys.where(low & high)
        own = sorted((tuple(r[c] for c in names), r["n"]) for r in found if r["side"] == side)
        remaining = sum(weight for _, weight in own)
        if n > remaining:
            return None
        if remaining <= direct:
            return tuple(rest.orderBy(*names).take(n)[-1])
        passed = np.cumsum([weight for _, weight in own])
        pivot = own[int(np.searchsorted(passed, remaining / 2))][0]


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows from 1 in a total order, sorted in ranges by many tasks."""
    place = F.monotonically_increasing_id()       # partition in the upper bits, row in the lower 33
    ranges = stored(rows.orderBy(*order).withColumn("_place", place), "sorted").withColumn("_range", F.shiftright("_place", 33))
    sizes = sorted(ranges.groupBy("_range").agg(F.count("*")).collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    start = F.lit(0)
    if sizes:
        start = F.element_at(F.create_map(*(F.lit(v) for (k, _), at in zip(sizes, starts) for v in (k, at))), F.col("_range"))
    return ranges.withColumn(name, start.cast("long") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_place", "_range")


def resample(docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", target_text: str = "text",
             percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row.

    Features are runs of one to ``longest`` words; words are runs of ASCII
    letters in any case, digits and characters beyond ASCII.  ``weight`` is a
    document's mean gain times a thousand.  Of the rows with at least
    ``least_words`` words, ``percent`` percent are drawn by highest score, ties
    by smaller id, and numbered from 1; the rest have no rank.

    Null and empty texts have no features and weight 0.  Every row counts, also
    one that repeats another; one with a null id comes last among ties.  An
    empty target makes all words of frequent buckets unwelcome, and an empty
    table gives an empty result.  Other columns are ignored.
    """
    kind = dict(docs.dtypes)[doc_id]
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"))
    aims = target.select(F.lit(0).alias("doc_id"), F.col(target_text).alias("text"))
    gains = bucket_gains(bucket_counts(texts, longest, buckets), bucket_counts(aims, longest, buckets))
    weighed = document_weights(texts, gains, longest, f"doc_id {kind}")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")

    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = [(-F.col("score")).alias("below"), F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0).cast(kind)).alias("named")]
    last = nth_key(scored.where(long_enough).select(*order), drawn) if drawn else None
    key = F.struct(*order)
    wins = F.lit(False)
    if last is not None:
        wins = long_enough & (key <= F.struct(*(F.lit(v).cast(t) for v, t in zip(last, ["long", "boolean", kind]))))
    ranked = numbered(scored.where(wins).withColumns({"_below": order[0], "_unnamed": order[1]}), ["_below", "_unnamed", "doc_id"], "rank")
    # Rows that repeat the last one drawn may be one too many.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_below", "_unnamed")
    return ranked.unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))
