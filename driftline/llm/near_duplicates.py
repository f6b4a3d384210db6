"""Group documents that are near copies of each other.

Documents are weighted sets of five-word shingles, where a shingle weighs
its count in the document times its inverse document frequency.  Improved
consistent weighted sampling gives each document a short signature that
agrees with another's as often as the sets are similar; documents that agree
in a whole band of it are compared by their exact weighted Jaccard
similarity, and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.components import TASK_ROWS, connected_components
from driftline.llm.word_hashes import documents, mix, shingles, word_hashes
from driftline.session import cut_lineage, stored

SHINGLE = 5
#: Signature: so many bands of so many samples.  Pairs of similarity 0.8
#: share a band with probability 0.999.
BANDS, BAND_SIZE = 10, 3
#: Shingles in at most this share of all documents have the full weight.
RARE = 0.1
#: Shingles of the documents that one task compares with each other.
BLOCK_SHINGLES = 500_000
_SKETCH_BITS = 16


def shingle_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their counts; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(shingles(words, max(1, min(SHINGLE, len(words)))), return_counts=True)


def _sketch_cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint64(1 << _SKETCH_BITS)
    return (keys % size).astype(np.int64), ((keys >> np.uint64(32)) % size + size).astype(np.int64)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Share of documents for every cell of a two-row count-min sketch.

    The sketch has the same size for any corpus.  It never reports less than
    the true share, and more by the share of shingles that fall into the same
    cell, which does not grow with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, n = np.zeros(2 << _SKETCH_BITS, np.int64), 0
        for _, text in documents(batches):
            for part in _sketch_cells(shingle_counts(text)[0]):
                cells[np.unique(part)] += 1
            n += 1
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(cells[used], n))], names=["cell", "n"])

    rows = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    found = {r["cell"]: r["n"] for r in rows}
    total, cells = found.pop(-1, 0), np.zeros(2 << _SKETCH_BITS)
    cells[list(found)] = list(found.values())
    return cells / max(1, total)


def weights(keys: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Count times inverse document frequency, which is 1 for rare shingles
    and falls to a third for one in every document.  The fall is slow so that a
    large group of near copies does not make its own text weightless."""
    first, second = _sketch_cells(keys)
    share = np.maximum(np.minimum(shares[first], shares[second]), RARE)
    return counts * np.log(1 + 1 / share + 1) / np.log(1 + 1 / RARE + 1)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Middles of ``n`` equally likely parts of a gamma distribution of shape 2."""
    at = np.linspace(0, 24, 1 << 20)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + at) * np.exp(-at), at).astype(np.float32)


_GAMMA = _gamma_quantiles(1 << 16)
_LOG_GAMMA = np.log(_GAMMA)
_SLICE = 1 << 14


def signature(keys: np.ndarray, weight: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted sampling: for every sample the shingle and
    the step of its weight that come first.  Two sets agree in a sample with
    probability equal to their weighted Jaccard similarity.  Shingles are
    taken in slices, so memory does not grow with the text."""
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    least, found, at = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64), np.arange(samples)
    for start in range(0, len(keys), _SLICE):
        own = keys[start:start + _SLICE]
        bits = own * (seeds | np.uint64(1))[:, None]
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xBF58476D1CE4E5B9)
        # Sixteen bits each draw two gamma variables and a shift from 0 to 1.
        draws = bits.view(np.uint16).reshape(samples, len(own), 4)
        r, log_c, shift = _GAMMA.take(draws[..., 1]), _LOG_GAMMA.take(draws[..., 2]), draws[..., 3] * np.float32(2 ** -16)
        step = np.floor(np.log(weight[start:start + _SLICE]).astype(np.float32) / r + shift)
        order = log_c - r * (step - shift + np.float32(1))
        first = np.argmin(order, axis=1)
        sooner = order[at, first] < least
        least[sooner] = order[at, first][sooner]
        found[sooner] = mix(own[first] + step[at, first].astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[sooner]
    return found


def weighted_set(text: str, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = shingle_counts(text)
    return keys, weights(keys, counts, shares)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact weighted Jaccard similarity of two weighted sets."""
    (ka, wa), (kb, wb) = a, b
    _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    common = np.minimum(wa[ia], wb[ib]).sum()
    return float(common / max(wa.sum() + wb.sum() - common, 1e-12))


def _signed(texts: DataFrame, shares: Broadcast) -> DataFrame:
    """``id``, ``content`` (equal for equal weighted sets), number of shingles and band hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in documents(iter([batch])):
                keys, counts = shingle_counts(text)
                if key is None or not len(keys):
                    continue
                samples = signature(keys, weights(keys, counts, shares.value), BANDS * BAND_SIZE).reshape(BANDS, BAND_SIZE)
                bands = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_SIZE):
                    bands = mix(bands * np.uint64(0xD6E8FEB86659FD93) + samples[:, k])
                content = mix(keys * np.uint64(2) + counts.astype(np.uint64)).sum(dtype=np.uint64)
                rows.append((key, content.astype(np.int64).item(), len(keys), bands.view(np.int64).tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["id", "content", "size", "bands"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return texts.mapInArrow(sign, "id long, content long, size long, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, shares: Broadcast) -> DataFrame:
    """``a``, ``b`` and their similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document that many are compared with is cut into shingles once.
        known = lru_cache(maxsize=256)(lambda text: weighted_set(text, shares.value))
        for batch in batches:
            found = [similarity(known(x.as_py() or ""), known(y.as_py() or ""))
                     for x, y in zip(batch.column("text_a"), batch.column("text_b"))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
                                             names=["a", "b", "similarity"])

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, similarity double")


def block_links(part: np.ndarray, asks: np.ndarray, near_pivot: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]],
                least: float) -> list[tuple[int, int]]:
    """Links between the rows that ask and the others of their part, as row numbers.

    An inverted index of the others gives an asking row its exact similarity
    to all of them at once.  Rows that are linked already, directly or through
    others, get one link together, so there are never more links than rows.
    """
    others = np.flatnonzero(~asks)
    if not len(others):
        return []

    def keyed(i: int) -> np.ndarray:
        return mix(sets[i][0] ^ part[i].astype(np.uint64))

    keys = np.concatenate([keyed(i) for i in others])
    order = np.argsort(keys)
    keys, weight = keys[order], np.concatenate([sets[i][1] for i in others])[order]
    owner = np.repeat(np.arange(len(others)), [len(sets[i][0]) for i in others])[order]
    total = np.array([sets[i][1].sum() for i in others])
    # Rows near the pivot of their part are one cluster from the start.
    cluster = np.arange(len(others))
    _, first, of = np.unique(part[others], return_index=True, return_inverse=True)
    near = near_pivot[others]
    cluster[near] = len(others) + first[of][near]
    links = []
    for i in np.flatnonzero(asks):
        mine, own = keyed(i), sets[i][1]
        low, high = np.searchsorted(keys, mine), np.searchsorted(keys, mine, "right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        common = np.bincount(owner[at], np.minimum(np.repeat(own, n), weight[at]), len(others))
        similar = np.flatnonzero(common >= least * (own.sum() + total - common) - 1e-9)
        found, one = np.unique(cluster[similar], return_index=True)
        links += [(int(i), int(others[j])) for j in similar[one]]
        if len(found) > 1:
            cluster[np.isin(cluster, found)] = found[0]
    return links


def _links_in_bands(rows: DataFrame, shares: Broadcast, least: float) -> DataFrame:
    """Links ``a``, ``b`` of rows ``task``, ``part``, ``asks``, ``near_pivot``, ``id``, ``text``."""
    def compare(table: pa.Table) -> pa.Table:
        known = {}
        ids, sets = table.column("id").to_numpy(), []
        for key, text in zip(ids, table.column("text")):
            if key not in known:
                known[key] = weighted_set(text.as_py() or "", shares.value)
            sets.append(known[key])
        flags = (np.array(table.column(c).to_pylist(), bool) for c in ("asks", "near_pivot"))
        found = np.array(block_links(table.column("part").to_numpy(), *flags, sets, least), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return rows.groupBy("task").applyInArrow(compare, "a long, b long").where("a <> b")


def _further_pivots(wide: DataFrame, near: DataFrame, texts: DataFrame, shares: Broadcast, least: float) -> tuple[DataFrame, DataFrame]:
    """Settle rows of large bands by comparing more pivots with their whole band.

    Rows that links of any band join to the largest cluster of their band are
    ``near_pivot``; the others still ask, except those that were a pivot.
    Each round takes one asking row of each band as pivot, and rounds go on
    as long as they settle a fifth of the asking rows.  Returns all links and
    the rows.
    """
    rows = wide.select("band", "id", "size", "company")
    tried = wide.select("band", F.col("pivot").alias("id")).distinct().withColumn("tried", F.lit(True))
    before = None
    while True:
        groups = connected_components(near).withColumnRenamed("node", "id")
        named = rows.join(groups, "id", "left").withColumn("cluster", F.coalesce("component", "id")).drop("component")
        largest = (named.groupBy("band", "cluster").agg(F.sum("size").alias("weight"))
                   .groupBy("band").agg(F.max(F.struct("weight", "cluster")).alias("m")).select("band", F.col("m.cluster").alias("main")))
        placed = cut_lineage(named.join(largest, "band").join(tried, ["band", "id"], "left")
                             .withColumn("near_pivot", F.col("cluster") == F.col("main"))
                             .withColumn("asks", ~F.col("near_pivot") & F.col("tried").isNull()))
        asking = placed.where("asks").count()
        if not asking or before is not None and asking > 0.8 * before:
            return near, placed.select("band", "id", "size", "near_pivot", "asks")
        before = asking
        chosen = cut_lineage(placed.where("asks").groupBy("band").agg(F.min(F.struct(-F.col("company"), "id", "cluster")).alias("p"))
                             .select("band", F.col("p.id").alias("pivot"), F.col("p.cluster").alias("own")))
        pairs = placed.join(chosen, "band").where("cluster <> own").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        near = near.union(cut_lineage(_verified(pairs, texts, shares).where(F.col("similarity") >= least).select("a", "b")))
        tried = tried.union(chosen.select("band", F.col("pivot").alias("id"), F.lit(True).alias("tried")))


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Deal rows ``band``, ``id``, ``size``, ``near_pivot``, ``asks`` out to tasks.

    The asking rows of a band and its other rows are cut into blocks of about
    ``BLOCK_SHINGLES``.  Each block of asking rows meets itself, the later
    ones and all blocks of other rows, each in a task of its own, so no task
    grows with the band.  Small bands are one block and share tasks.
    """
    sizes = rows.groupBy("band").agg(F.sum(F.when(F.col("asks"), F.col("size"))).alias("asking"), F.sum("size").alias("all"))
    cut = sizes.where("asking is not null").select(
        "band", F.ceil(F.col("asking") / BLOCK_SHINGLES).alias("first_blocks"),
        F.when(F.col("all") > BLOCK_SHINGLES, F.ceil((F.col("all") - F.col("asking")) / BLOCK_SHINGLES)).otherwise(0).alias("more_blocks"))
    spread = F.xxhash64("id")
    blocked = cut_lineage(rows.join(cut, "band").withColumn(
        "block", F.when(F.col("asks") | (F.col("more_blocks") == 0), F.pmod(spread, "first_blocks"))
        .otherwise(F.col("first_blocks") + F.pmod(spread, F.greatest("more_blocks", F.lit(1))))))
    answering = (blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.least("block", F.col("first_blocks") - 1))))
                 .withColumn("part", F.xxhash64("band", "other", "block")).withColumn("asks", F.lit(False)))
    asking = (blocked.where("asks").withColumn("other", F.explode(F.sequence("block", F.col("first_blocks") + F.col("more_blocks") - 1)))
              .withColumn("part", F.xxhash64("band", "block", "other")))
    tasks = (blocked.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    alone = F.col("first_blocks") + F.col("more_blocks") > 1
    return answering.unionByName(asking).select(
        "id", "part", F.when(alone, F.col("part")).otherwise(F.pmod("part", F.lit(tasks))).alias("task"), "asks", "near_pivot")


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text",
                          least: float = 0.8) -> DataFrame:
    """``doc_id``, ``group_id`` (smallest document id of the group), ``kept``
    (the document with that id) and ``group_size`` for every document.

    Texts with equal shingles are one content; only one document stands for
    each.  Contents that share a band are first compared with the pivot of the
    band, the one that has most company in all its bands; large bands get
    further pivots.  Those not joined to the others by then are compared with
    everyone in the band, one pair of blocks at a time.  So no link is lost,
    while a band full of near copies never turns into all its pairs.

    Null texts and texts without words are alone in their group, as are rows
    with a null id.  Rows that repeat an id are one document and give one row.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).alias("text"))
    shares = spark.sparkContext.broadcast(document_frequencies(texts))
    signed = stored(_signed(texts, shares), "signatures")
    contents = signed.groupBy("content").agg(F.min(F.struct("id", "size", "bands")).alias("first")).select("content", "first.*")
    banded = contents.select("id", "size", F.explode("bands").alias("band"))
    crowded = (banded.groupBy("band").agg(F.count("*").alias("n"), F.sum("size").alias("band_size")).where("n > 1"))
    members = cut_lineage(banded.join(crowded, "band"))
    # Later steps work on narrow rows: a few tasks suffice, and each writes its own shuffle files.
    members = members.coalesce(members.count() // TASK_ROWS + 1)
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    # Only texts that some comparison may need are moved.
    candidates = stored(texts.join(company.select("id").hint("shuffle_hash"), "id").dropDuplicates(["id"]), "candidates")

    pivots = (members.join(company, "id").groupBy("band")
              .agg(F.min(F.struct(-F.col("company"), "id")).alias("p")).select("band", F.col("p.id").alias("pivot")))
    placed = cut_lineage(members.join(pivots, "band"))
    pairs = placed.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    checked = cut_lineage(_verified(pairs, candidates, shares))
    near = checked.where(F.col("similarity") >= least).select("a", "b")

    placed = (placed.join(near.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.lit(True).alias("near")), ["id", "pivot"], "left")
              .withColumn("near_pivot", F.coalesce("near", F.col("id") == F.col("pivot"))))
    unsettled = placed.where("n > 2 and not near_pivot").select("band").distinct()
    unsettled_rows = cut_lineage(placed.join(unsettled, "band").withColumn("asks", ~F.col("near_pivot")))
    rows = unsettled_rows.select("band", "id", "size", "near_pivot", "asks")
    wide = F.col("band_size") > BLOCK_SHINGLES
    if not unsettled_rows.where(wide).isEmpty():
        near, settled = _further_pivots(unsettled_rows.where(wide).join(company, "id"), near, candidates, shares, least)
        rows = unsettled_rows.where(~wide).select(*rows.columns).union(settled)
    rows = _block_pairs(rows)
    groups = connected_components(near.union(_links_in_bands(rows.join(candidates, "id"), shares, least)))

    # Groups of contents, then of all documents with these contents.
    grouped = (contents.join(groups, contents["id"] == groups["node"], "left")
               .select("content", F.coalesce("component", "id").alias("group_id")))
    placed = signed.select("id", "content").distinct().join(grouped, "content").select("id", "group_id")
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("group_size"))
    known = placed.join(sizes, "group_id")
    everyone = texts.select("id").where("id is not null").distinct().join(known, "id", "left")
    unnamed = texts.where("id is null").select("id", F.lit(None).cast("long").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    return everyone.union(unnamed.select("id", "group_id", "group_size")).select(
        F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("id"), F.lit(True)).alias("kept"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents without near copies: one of each group stays, with all
    its columns."""
    gone = near_duplicate_groups(docs, doc_id=doc_id, **options).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[doc_id] == gone["_gone"], "left_anti")
