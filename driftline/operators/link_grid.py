"""Undirected networks as a grid, for measures that look at every link a few times.

Nodes are dealt over parts by their ids.  A cell holds the links between two
parts as arrays, so a node with very many links has them spread over a row of
cells, and what a cell learns of its nodes is one value each, not one a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.session import stored

#: Links of a cell, on average, and pairs of links that a task looks at together.
CELL_LINKS, CHUNK_PAIRS = 250_000, 2_000_000

#: Whose values a row has: those of the first or second part of a cell, or all nodes of a part.
FIRST, SECOND, ALL = 0, 1, 2


def _next_prime(n: int) -> int:
    """Ids often are multiples of a round number; a prime number of parts takes them all alike."""
    return next(p for p in count(max(n, 2)) if all(p % d for d in range(2, isqrt(p) + 1)))


def _array(values: pa.ChunkedArray) -> np.ndarray:
    """All numbers of a binary column."""
    return np.concatenate([np.frombuffer(v, np.int64) for v in values.to_pylist()] or [np.zeros(0, np.int64)])


def _keys(names: tuple[str, ...], key: tuple, n: int) -> dict[str, pa.Array]:
    """Columns that repeat ``key`` in ``n`` rows."""
    return {c: pa.array([k.as_py()] * n, k.type) for c, k in zip(names, key)}


def _rows(names: tuple[str, ...], key: tuple, **columns: list) -> pa.Table:
    """A row for each item of ``columns``, which are small numbers or arrays, all with the same ``key``."""
    out = _keys(names, key, len(next(iter(columns.values()))))
    for c, items in columns.items():
        small = c in ("part", "i", "j", "side")
        out[c] = pa.array(items, pa.int32()) if small else pa.array([x.astype(np.int64, copy=False).tobytes() for x in items], pa.binary())
    return pa.table(out)


def _spans(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts and ends."""
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1))
    return starts, np.append(starts, len(sorted_keys))[1:]


class LinkGrid:
    """``edges`` without direction: each pair of different linked nodes once.

    ``cells`` has a row for each pair of parts ``i, j`` with links: the ids
    ``a`` and ``b`` of its nodes, the smaller end of a link in ``a``, and
    ``links``, ascending numbers place in ``a`` * size of ``b`` + place in ``b``.
    """

    def __init__(self, edges: DataFrame, by: tuple[str, ...]):
        self.by, kinds = by, dict(edges.dtypes)
        self.key = ", ".join(f"{c} {kinds[c]}" for c in by)
        self.parts = _next_prime(isqrt(edges.count() // CELL_LINKS) + 1)
        ends = edges.select(*by, F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"))
        i, j = (F.pmod(end, F.lit(self.parts)).cast("int").alias(name) for end, name in (("a", "i"), ("b", "j")))

        def pack(key: tuple, rows: pa.Table) -> pa.Table:
            (a, a_at), (b, b_at) = (np.unique(rows[end].to_numpy(), return_inverse=True) for end in ("a", "b"))
            links = np.unique(a_at * len(b) + b_at)
            a_at, b_at = np.divmod(links, len(b))
            apart = a[a_at] != b[b_at]
            degrees = [np.bincount(at[apart], minlength=len(ids)) for at, ids in ((a_at, a), (b_at, b))]
            return _rows(("i", "j", *by), key, a=[a], b=[b], links=[links[apart]], a_links=[degrees[0]], b_links=[degrees[1]])

        packed = ends.select("*", i, j).groupBy("i", "j", *by).applyInArrow(  # Numbers sort faster than names.
            pack, f"{self.key}, i int, j int, a binary, b binary, links binary, a_links binary, b_links binary")
        self.cells = stored(packed, "cells")
        self.degrees = stored(self.totals(self._ends("a_links", "b_links")), "degrees")

    def _ends(self, a_value: str | None = None, b_value: str | None = None) -> DataFrame:
        """The nodes of each cell for :meth:`totals`, with their values or none."""
        def of(part: str, side: int, ids: str, value: str | None) -> DataFrame:
            return self.cells.select(*self.by, F.col(part).alias("part"), "i", "j", F.lit(side).alias("side"), F.col(ids).alias("ids"),
                                     (F.col(value) if value else F.lit(None).cast("binary")).alias("value"))

        return of("i", FIRST, "a", a_value).union(of("j", SECOND, "b", b_value))

    def totals(self, values: DataFrame) -> DataFrame:
        """Add up values node by node; each cell gets the sums of its nodes, and
        a row with side ``ALL`` has those of the whole part."""
        by = self.by

        def add(key: tuple, rows: pa.Table) -> pa.Table:
            ids, at = np.unique(_array(rows["ids"]), return_inverse=True)
            sums, start, places = np.zeros(len(ids), np.int64), 0, []
            for own, value in zip(rows["ids"].to_pylist(), rows["value"].to_pylist()):
                places.append(at[start:start + len(own) // 8])
                start += len(own) // 8
                if value is not None:
                    np.add.at(sums, places[-1], np.frombuffer(value, np.int64))
            i, j, side = (rows[c].to_pylist() for c in ("i", "j", "side"))
            asked = [k for k, s in enumerate(side) if s != ALL]
            none = np.zeros(0, np.int64)
            return _rows((*by, "part"), key, i=[i[k] for k in asked] + [-1], j=[j[k] for k in asked] + [-1], side=[side[k] for k in asked] + [ALL],
                             ids=[none] * len(asked) + [ids], value=[sums[places[k]] for k in asked] + [sums])

        return values.groupBy(*self.by, "part").applyInArrow(add, f"{self.key}, part int, i int, j int, side int, ids binary, value binary")

    def with_values(self, values: DataFrame, see, schema: str) -> DataFrame:
        """``see(key, a, b, a_at, b_at, a_value, b_value)`` of each cell: its
        nodes, the places of its links' ends and what :meth:`totals` says of the nodes."""
        def read(key: tuple, cell: pa.Table, known: pa.Table) -> pa.Table:
            a, b, links = (_array(cell[c]) for c in ("a", "b", "links"))
            value = dict(zip(known["side"].to_pylist(), known["value"].to_pylist()))
            return see(key, a, b, *np.divmod(links, len(b)), *(np.frombuffer(value[side], np.int64) for side in (FIRST, SECOND)))

        place = [*self.by, "i", "j"]
        return (self.cells.select(*place, "a", "b", "links").groupBy(*place)
                .cogroup(values.where(F.col("side") != ALL).select(*place, "side", "value").groupBy(*place)).applyInArrow(read, schema))

    def upward(self) -> DataFrame:
        """``low`` and ``high`` of each part: its nodes' links to nodes with more
        links, or as many and a larger id, in that order.  Even a hub has few."""
        by = self.by

        def turn(key: tuple, a, b, a_at, b_at, a_degree, b_degree) -> pa.Table:
            up = a_degree[a_at] <= b_degree[b_at]
            (x, y), (v, w) = (a_at[up], b_at[up]), (a_at[~up], b_at[~up])
            i, j = (k.as_py() for k in key[-2:])
            return _rows(by, key, part=[i, j], low=[a[x], b[w]], high=[b[y], a[v]], degree=[b_degree[y], a_degree[v]])

        def sort(key: tuple, rows: pa.Table) -> pa.Table:
            low, high, degree = (_array(rows[c]) for c in ("low", "high", "degree"))
            order = np.lexsort((high, degree, low))
            return _rows((*by, "part"), key, low=[low[order]], high=[high[order]])

        turned = self.with_values(self.degrees, turn, f"{self.key}, part int, low binary, high binary, degree binary")
        return stored(turned.groupBy(*self.by, "part").applyInArrow(sort, f"{self.key}, part int, low binary, high binary"), "upward")

    def best_neighbours(self, upward: DataFrame) -> DataFrame:
        """``node_id`` and ``root``, the last of its links upward."""
        by = self.by

        def last(key: tuple, rows: pa.Table) -> pa.Table:
            low, high = _array(rows["low"]), _array(rows["high"])
            ends = _spans(low)[1] - 1
            return pa.table({**_keys(by, key, len(ends)), "node_id": low[ends], "root": high[ends]})

        return upward.where("length(low) > 0").groupBy(*self.by, "part").applyInArrow(last, f"{self.key}, node_id long, root long")

    def labelled(self, labels: DataFrame) -> DataFrame:
        """:meth:`totals` of ``root`` less the node's own id, for ``node_id, root``; nodes without a row have 0."""
        by = self.by

        def pack(key: tuple, rows: pa.Table) -> pa.Table:
            ids, root = rows["node_id"].to_numpy(), rows["root"].to_numpy()
            return _rows((*by, "part"), key, i=[-1], j=[-1], side=[ALL], ids=[ids], value=[root - ids])

        part = F.pmod("node_id", F.lit(self.parts)).cast("int").alias("part")
        packed = labels.select(*self.by, part, "node_id", "root").groupBy(*self.by, "part").applyInArrow(
            pack, f"{self.key}, part int, i int, j int, side int, ids binary, value binary")
        return stored(self.totals(self._ends().union(packed)), "labels")

    def between(self, labelled: DataFrame) -> DataFrame:
        """``source`` and ``target``: roots of which nodes are linked."""
        by = self.by

        def differ(key: tuple, a, b, a_at, b_at, a_value, b_value) -> pa.Table:
            source, target = (a + a_value)[a_at], (b + b_value)[b_at]
            apart = source != target
            pairs = np.unique(np.stack([source[apart], target[apart]]), axis=1)
            return pa.table({**_keys(by, key, pairs.shape[1]), "source": pairs[0], "target": pairs[1]})

        return self.with_values(labelled, differ, f"{self.key}, source long, target long")

    def triangles(self, upward: DataFrame) -> DataFrame:
        """How many triangles nodes are in, as rows for :meth:`totals`.

        Any two links upward from a node end in two nodes whose cell knows if they are linked.
        """
        by, parts = self.by, self.parts

        def pairs(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches)
            low, high = _array(rows["low"]), _array(rows["high"])
            starts, ends = _spans(low)
            later = np.repeat(ends, ends - starts) - 1 - np.arange(len(low))
            before = np.cumsum(later) - later
            cuts = np.unique(np.append(np.searchsorted(before, np.arange(0, later.sum(), CHUNK_PAIRS)), len(low)))
            for start, end in zip(cuts, cuts[1:]):
                first = np.repeat(np.arange(start, end), later[start:end])
                second = first + 1 + np.arange(len(first)) - (before[first] - before[start])
                x, y = np.minimum(high[first], high[second]), np.maximum(high[first], high[second])
                cell = x % parts * parts + y % parts
                order = np.argsort(cell.astype(np.min_scalar_type(parts ** 2)), kind="stable")
                x, y, apex, cell = x[order], y[order], low[first][order], cell[order]
                spans = list(zip(*_spans(cell)))
                if spans:
                    i, j = np.divmod(cell[[s for s, _ in spans]], parts)
                    found = _rows(by, key, i=i.tolist(), j=j.tolist(), **{c: [v[s:e] for s, e in spans] for c, v in (("x", x), ("y", y), ("apex", apex))})
                    yield from found.to_batches()

        def close(key: tuple, cell: pa.Table, asked: pa.Table) -> pa.Table:
            a, b, links = (_array(cell[c]) for c in ("a", "b", "links"))
            nodes = np.zeros(0, np.int64)
            if len(links):
                x, y, apex = (_array(asked[c]) for c in ("x", "y", "apex"))
                at, b_at = (np.minimum(np.searchsorted(ids, v), len(ids) - 1) for ids, v in ((a, x), (b, y)))
                link = at * len(b) + b_at
                closed = (a[at] == x) & (b[b_at] == y) & (links[np.minimum(np.searchsorted(links, link), len(links) - 1)] == link)
                nodes = np.concatenate([x[closed], y[closed], apex[closed]])
            nodes, times = np.unique(nodes, return_counts=True)
            order = np.argsort(nodes % parts, kind="stable")
            nodes, times = nodes[order], times[order]
            spans = list(zip(*_spans(nodes % parts)))
            own, none = [int(nodes[s] % parts) for s, _ in spans], [-1] * len(spans)
            return _rows(by, key, part=own, i=none, j=none, side=[ALL] * len(spans), ids=[nodes[s:e] for s, e in spans], value=[times[s:e] for s, e in spans])

        place = [*self.by, "i", "j"]
        asked = upward.groupBy(*self.by, "part").applyInArrow(pairs, f"{self.key}, i int, j int, x binary, y binary, apex binary")
        return (self.cells.select(*place, "a", "b", "links").groupBy(*place).cogroup(asked.groupBy(*place))
                .applyInArrow(close, f"{self.key}, part int, i int, j int, side int, ids binary, value binary"))

    def nodes(self, **values: DataFrame) -> DataFrame:
        """``node_id`` of every node with a column for each of ``values``, rows as of :meth:`totals`."""
        by, names = self.by, tuple(values)

        def unpack(key: tuple, rows: pa.Table) -> pa.Table:
            ids, at = np.unique(_array(rows["ids"]), return_inverse=True)
            sums, start = {c: np.zeros(len(ids), np.int64) for c in names}, 0
            for name, value in zip(rows["name"].to_pylist(), rows["value"].to_pylist()):
                end = start + len(value) // 8
                np.add.at(sums[name], at[start:end], np.frombuffer(value, np.int64))
                start = end
            return pa.table({**_keys(by, key, len(ids)), "node_id": ids, **sums})

        named = [v.where(F.col("side") == ALL).select(*self.by, "part", F.lit(name).alias("name"), "ids", "value") for name, v in values.items()]
        rows = named[0]
        for more in named[1:]:
            rows = rows.union(more)
        return rows.groupBy(*self.by, "part").applyInArrow(unpack, f"{self.key}, node_id long, " + ", ".join(f"{c} long" for c in values))
