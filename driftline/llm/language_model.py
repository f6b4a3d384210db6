"""Score documents with an n-gram language model of the whole corpus.

The model is a set of count tables partitioned by n-gram hash.  The n-grams
of all documents are joined to them, and each word is scored by stupid
backoff: the longest n-gram that other documents share gives its relative
frequency, and every order given up costs a fixed factor.

Documents are dealt into chunks.  A chunk counts its n-grams before they are
moved and sends each partition of the count tables one block of sorted keys;
how often others have each key comes back in the same order, so no key travels
twice and n-grams that one chunk alone has come back as zeros.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.word_hashes import mix, shingles, word_hashes

BACKOFF = 0.4
#: Bits of an n-gram's key.  Among 10**11 different n-grams, one in a million
#: shares its key with another; each byte less saves a sixth of what is moved.
KEY_BITS = 56
#: Characters of text in a chunk; a task holds about 30 bytes for each.
CHUNK_CHARS = 6_000_000


def ngrams(text: str, order: int) -> list[np.ndarray]:
    """For each order from 0 the key of the n-gram that starts at every word.
    The one n-gram of order 0 is empty and occurs once a word."""
    words = word_hashes(text)
    return [np.zeros(len(words), np.uint64), *(mix(shingles(words, n) + np.uint64(n)) >> np.uint64(64 - KEY_BITS) for n in range(1, order + 1))]


def backoff_score(counts: list[np.ndarray]) -> float:
    """Sum of log scores of a document's words.

    ``counts[n][i]`` tells how often the n-gram that starts at word ``i``
    occurs in other documents; ``counts[0]`` is the number of their words.
    """
    words = len(counts[0])
    score = np.log(np.maximum(counts[1], 0.5) / np.maximum(counts[0], 1))
    for n in range(2, len(counts)):
        whole, context = counts[n], counts[n - 1][:max(0, words - n + 1)]
        last = np.arange(n - 1, words)
        score[last] = np.where(whole > 0, np.log(np.maximum(whole, 1) / np.maximum(context, 1)), score[last] + math.log(BACKOFF))
    return float(score.sum())


def to_bytes(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed, with all lowest bytes first, then all second
    bytes and so on, so that the many zero bytes of small numbers lie together."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def counts_elsewhere(docs: list[list[np.ndarray]], index: np.ndarray, totals: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each document how often its n-grams occur in others; ``index`` has
    the place in ``totals`` of every n-gram of all documents in turn."""
    start = 0
    for doc in docs:
        counts = []
        for grams in doc:
            own = index[start:start + len(grams)]
            _, at, inside = np.unique(own, return_inverse=True, return_counts=True)
            counts.append(totals[own] - inside[at])
            start += len(grams)
        yield counts


def _one_text_each(texts: DataFrame) -> DataFrame:
    """Of rows that repeat an id only the first text in sorting order; rows
    without an id all stay."""
    repeated = texts.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if not repeated.take(1):
        return texts
    named = texts.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text"))
    return named.union(texts.where("doc_id is null"))


def score_documents(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", order: int = 3,
                    chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum over words) and
    ``mean_log_score`` of every document under the model of all others.

    A document's own n-grams do not count for it; exact copies elsewhere do.
    Null texts and texts without words have no words, a sum of 0 and no mean.
    Rows that repeat an id are one document, of which the first text in
    sorting order counts; each row without an id is a document of its own.
    Other columns are ignored.

    There are as many partitions of the count tables as chunks, so both keep
    their size when the corpus grows.  An n-gram reaches its partition at most
    once from each chunk, however frequent it is.
    """
    texts = _one_text_each(docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text")))
    kind = dict(texts.dtypes)["doc_id"]
    chunks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // chunk_chars + 1
    dealt_by = F.coalesce(F.col("doc_id").cast("string"), "text")
    dealt = texts.select("doc_id", "text", F.pmod(F.xxhash64(dealt_by), F.lit(chunks)).alias("chunk"))
    starts = np.array([k * 2 ** KEY_BITS // chunks for k in range(chunks)], np.uint64)

    def count(docs: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.concatenate([g for t in docs.column("text") for g in ngrams(t.as_py() or "", order)]), return_counts=True)
        edges = np.append(np.searchsorted(keys, starts), len(keys))
        used = np.flatnonzero(np.diff(edges))
        return pa.table({
            "chunk": np.full(len(used), docs.column("chunk")[0].as_py()), "part": used,
            "keys": pa.array([to_bytes(np.diff(keys[edges[k]:edges[k + 1]], prepend=np.uint64(0))) for k in used], pa.binary()),
            "counts": pa.array([to_bytes(counts[edges[k]:edges[k + 1]]) for k in used], pa.binary())})

    def add_up(blocks: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_bytes(b.as_py()), dtype=np.uint64) for b in blocks.column("keys")]
        edges = np.cumsum([0, *map(len, keys)])
        _, index = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([from_bytes(b.as_py()) for b in blocks.column("counts")])
        others = np.bincount(index, counts)[index] - counts
        return pa.table({"chunk": blocks.column("chunk"), "part": blocks.column("part"),
                         "others": pa.array([to_bytes(others[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())})

    def score(docs: pa.Table, tables: pa.Table) -> pa.Table:
        grams = [ngrams(t.as_py() or "", order) for t in docs.column("text")]
        _, index, totals = np.unique(np.concatenate([g for doc in grams for g in doc]), return_inverse=True, return_counts=True)
        if len(totals):
            totals += np.concatenate([from_bytes(b.as_py()) for b in tables.sort_by("part").column("others")]).astype(np.int64)
        scores = [backoff_score(counts) for counts in counts_elsewhere(grams, index, totals)]
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array([len(doc[0]) for doc in grams], pa.int64()),
                         "log_score": pa.array(scores, pa.float64())})

    blocks = dealt.groupBy("chunk").applyInArrow(count, "chunk long, part long, keys binary, counts binary")
    tables = blocks.groupBy("part").applyInArrow(add_up, "chunk long, part long, others binary")
    scored = (dealt.groupBy("chunk").cogroup(tables.groupBy("chunk"))
              .applyInArrow(score, f"doc_id {kind}, n_words long, log_score double"))
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
