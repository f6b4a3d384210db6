"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best-fit: pieces are placed from longest to shortest, each
into the open sequence it fills best; where none has room, the sequence
length that costs least per useful byte is opened.  At the end every
sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.session import cut_lineage

LENGTHS = (2048, 4096, 8192, 16384)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus
    attention, which weighs as much at 32,768 bytes."""
    return length * (1 + length / 32768)


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS,
             cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces of the given sizes (none above the largest length).

    Returns the sequence number and the offset of each piece, and the final
    length of each sequence.
    """
    lengths = tuple(sorted(lengths))
    number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    # Open sequences by free space; bit ``s`` of ``room`` tells that some have ``s`` free.
    free: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    room, filled = 0, []
    rest = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        above = room >> size
        if above:
            space = size + (above & -above).bit_length() - 1
            k = free[space].pop()
            if not free[space]:
                room ^= 1 << space
        else:
            # What is still to come can fill the rest of a new sequence.
            space = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / max(1, min(n, rest)), n))
            k = len(filled)
            filled.append(0)
        number[i], offset[i] = k, filled[k]
        filled[k] += size
        rest -= size
        free[space - size].append(k)
        room |= 1 << (space - size)
    return number, offset, np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.empty(0, np.int64)


def pack(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", lengths: tuple[int, ...] = LENGTHS,
         block_rows: int = 4000) -> DataFrame:
    """Plan of the packed sequences, one row per piece of a document.

    A document is its text's UTF-8 bytes and one end mark; one longer than
    the largest length is cut into pieces of that length and a rest.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` and ``size`` in the document,
    ``sequence`` (unique), ``offset`` in it and ``sequence_length``.

    Pieces are spread evenly over blocks of about ``block_rows`` and each
    block is packed on its own, so only sizes move and no task grows with
    the corpus.  Null and empty texts are an end mark alone.  Repeated rows
    are packed each; other columns are ignored.
    """
    largest = max(lengths)
    size = F.coalesce(F.octet_length(doc_text), F.lit(0)) + 1
    kind = dict(docs.dtypes)[doc_id]
    sized = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), size.cast("long").alias("bytes")))
    count = sized.agg(F.sum(F.ceil(F.col("bytes") / largest))).first()[0] or 0
    blocks = max(1, math.ceil(count / block_rows))
    pieces = (sized.withColumn("row", F.monotonically_increasing_id())
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("bytes") - 1) / largest).cast("int"))).alias("piece"))
              .select("doc_id", "piece", (F.col("piece").cast("long") * largest).alias("start"),
                      F.least(F.lit(largest), F.col("bytes") - F.col("piece").cast("long") * largest).cast("int").alias("size"),
                      F.pmod(F.xxhash64("row", "piece"), F.lit(blocks)).alias("block")))

    def place(own: pd.DataFrame) -> pd.DataFrame:
        number, offset, final = best_fit(own["size"].to_numpy(), lengths)
        return own.assign(sequence=own["block"] * 2 ** 32 + number, offset=offset, sequence_length=final[number])[columns]

    columns = ["doc_id", "piece", "start", "size", "sequence", "offset", "sequence_length"]
    return pieces.groupBy("block").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, size int, sequence long, offset int, sequence_length int")


def packed_pieces(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", **options) -> DataFrame:
    """The plan of :func:`pack` with each piece's bytes in ``content``, the
    end mark being a zero byte.  Ordering a sequence's pieces by ``offset``
    and joining them gives the sequence.  Document ids must be unique."""
    plan = pack(docs, doc_id=doc_id, doc_text=doc_text, **options)
    texts = docs.select(F.col(doc_id).alias("_packed_doc"), F.col(doc_text).alias("_packed_text"))
    whole = F.concat(F.encode(F.coalesce("_packed_text", F.lit("")), "UTF-8"), F.lit(b"\0"))
    return (plan.join(texts, F.col("doc_id").eqNullSafe(F.col("_packed_doc")))
            .select(*plan.columns, F.substring(whole, F.col("start").cast("int") + 1, F.col("size")).alias("content")))
