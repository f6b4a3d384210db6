"""Remove byte strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts at
another place.  Positions are ranked by the strings that start there, at
growing lengths, and leave as soon as their rank is unique:

1. Every string of ``length`` bytes holds an anchor: its 120-byte substring
   with the least fingerprint.  Equal strings have equal anchors, so only
   strings of anchors that occur twice go on.
2. Neighbouring strings with one anchor form a cell.  Cells with equal
   contents are repeated as a whole, which settles the inside of every copy.
3. Only at the ends of copies, where cells with one anchor differ, are the
   strings ranked one by one.

The fingerprint of a longer string is put together from those of its parts
inside the document; Spark groups the ranks over the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.word_hashes import BYTE_VALUES, mix
from driftline.session import stored

#: Longer anchors give more cells but leave fewer strings to rank one by one.
ANCHOR = 120
#: Start positions handled at once, which bounds memory for very long texts.
_BLOCK = 1 << 19
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


class Fingerprints:
    """Fingerprints of substrings of up to a block of bytes (modulo 2**64)."""

    def __init__(self, longest: int):
        self.up, self.down = _powers(_BASE, longest), _powers(_INVERSE, longest)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def every(self, sums: np.ndarray, size: int) -> np.ndarray:
        n = len(sums) - size
        return mix((sums[size:] - sums[:n]) * self.down[:n] + np.uint64(size))


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.concatenate([values, np.full(-n % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def cells(data: np.ndarray, length: int, prints: Fingerprints) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, contents, first start, last start) of all cells, by block."""
    place = np.uint64((1 << 20) - 1)
    for at in range(0, len(data) - length + 1, _BLOCK):
        sums = prints.sums(data[at:at + _BLOCK + length - 1])
        anchors = prints.every(sums, ANCHOR)
        # Position in the low bits: of equal anchors, the first is taken.
        least = least_in_window(anchors & ~place | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        last = np.append(first[1:] - 1, len(least) - 1)
        yield least[first] >> np.uint64(20), prints.of(sums, first, last + length), first + at, last + at


def removed_runs(ranges: np.ndarray, length: int) -> np.ndarray:
    """Merged (start, end) byte runs covered by strings that start in the
    given (first, last) ranges."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    end = np.maximum.accumulate(ranges[:, 1] + length)
    new = np.concatenate([[True], ranges[1:, 0] > end[:-1]])
    return np.stack([ranges[new, 0], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], axis=1)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed for the shuffle, with their size in bytes."""
    for batch in batches:
        texts = [t.as_buffer() or b"" for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([pa.compress(t, "zstd", asbytes=True) if len(t) else b"" for t in texts], pa.binary())],
            names=["doc_id", "row", "size", "packed"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    for size, packed in zip(batch.column("size"), batch.column("packed")):
        yield pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True) if size.as_py() else b""


def remove_repeated(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", length: int = 200,
                    content: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of every document; with ``content`` also the
    remaining bytes as ``kept``.

    Strings never cross documents; all of them are judged on the input, and
    every copy goes, the first included.  Each row is a document: repeated
    rows are copies of each other.  Null text is empty; texts shorter than
    ``length`` stay whole.  Other columns are ignored.
    """
    text = F.coalesce(F.col(doc_text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(doc_id), text).alias("row"))
    kind = dict(texts.dtypes)["doc_id"]
    longest = _BLOCK + length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(longest)
        for batch in batches:
            found = [[], [], [], [], []]
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for anchor, contents, first, last in cells(_bytes(text), length, prints):
                    for column, part in zip(found, (np.full(len(first), row), anchor.view(np.int64), contents.view(np.int64), first, last)):
                        column.append(part)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(found, cell_types)], names=cell_names)

    cell_names, cell_types = ["row", "anchor", "contents", "first", "last"], [pa.int64()] * 3 + [pa.int32()] * 2
    all_cells = texts.select("row", "text").mapInArrow(cut, "row long, anchor long, contents long, first int, last int")
    twice = (all_cells.groupBy("anchor").agg(F.count("*").alias("n"), F.min("contents").alias("low"), F.max("contents").alias("high"))
             .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    shared = stored(all_cells.join(twice, "anchor").select("row", "contents", "first", "last", "mixed"), "repeated-cells")
    mixed = shared.where("mixed")
    copies = mixed.groupBy("contents").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one"))
    judged = mixed.join(copies, "contents")
    whole = shared.where("not mixed").select("row", "first", "last").union(judged.where("n > 1").select("row", "first", "last"))

    # One of each repeated cell takes part, so that its strings are known to the others.
    # Both joins with the texts read the same shuffled copy of them.
    moved = texts.mapInArrow(_compressed, f"doc_id {kind}, row long, size long, packed binary")
    open_cells = (judged.where((F.col("n") == 1) | (F.struct("row", "first") == F.col("one")))
                  .groupBy("row").agg(F.collect_list(F.struct("first", "last", (F.col("n") == 1).alias("open"))).alias("cells")))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(longest)
        for batch in batches:
            for row, text, own in zip(batch.column("row").to_pylist(), _unpacked(batch), batch.column("cells")):
                data, found = np.frombuffer(text, np.uint8), []
                for cell in own.as_py():
                    ranks = prints.every(prints.sums(data[cell["first"]:cell["last"] + length]), length)
                    found.append((ranks.view(np.int64), np.arange(len(ranks)) + cell["first"] if cell["open"] else np.full(len(ranks), -1)))
                ranks, starts = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(ranks), pa.array(np.full(len(ranks), row)), pa.array(starts, pa.int32())],
                                                 names=["rank", "row", "start"])

    ranked = moved.join(open_cells.hint("shuffle_hash"), "row").mapInArrow(rank, "rank long, row long, start int")
    common = ranked.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    single = ranked.where("start >= 0").join(common, "rank").select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    ranges = whole.union(single).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, own in zip(_unpacked(batch), batch.column("ranges")):
                runs = np.empty((0, 2), np.int64)
                if own.is_valid:
                    runs = removed_runs(np.stack([c.to_numpy() for c in own.values.flatten()], axis=1).astype(np.int64), length)
                edges = [0, *runs.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept if content else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *names])

    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    out = (moved.join(ranges.hint("shuffle_hash"), "row", "left")
           .mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
    return out if content else out.drop("kept")
