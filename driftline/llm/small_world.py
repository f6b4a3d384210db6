"""A hierarchical navigable small-world graph, built and searched in batches."""

from __future__ import annotations

import numpy as np


class SmallWorld:
    """Layers of neighbour lists over unit vectors.

    Every vector is in the bottom layer and each higher layer holds about one
    in ``links`` of the one below.  A search walks down the layers, keeping a
    beam of the closest vectors seen.
    """

    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 32, batch: int = 512):
        self.vectors, self.links = vectors, links
        n = len(vectors)
        draw = np.random.default_rng(n).random(n)
        level = np.minimum((-np.log(1 - draw) / np.log(links)).astype(int), 4)
        order = np.argsort(-level, kind="stable")
        self.entry = int(order[0]) if n else -1
        self.layers = [np.full((n, 2 * links), -1, np.int32) for _ in range(int(level.max(initial=0)) + 1)]
        done = 0
        while done < n:
            new = order[done:done + min(batch, max(8, done))]
            start = np.full(len(new), self.entry)
            for k in range(len(self.layers) - 1, -1, -1):
                here = level[new] >= k
                if done:
                    found, _ = self._search(vectors[new], start, k, beam if here.any() else 1)
                    start = found[:, 0]
                else:
                    found = np.full((len(new), 0), -1)
                own = new[here]
                if len(own):
                    near = vectors[own] @ vectors[own].T
                    np.fill_diagonal(near, -2)
                    best = np.argsort(-near, axis=1)[:, :beam]
                    inside = np.where(np.take_along_axis(near, best, 1) > -2, own[best], -1)
                    self._link(k, own, np.concatenate([found[here], inside], axis=1))
            done += len(new)

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
        """Of each node's candidates, the closest that are not closer to one
        already chosen; free places go to the closest of the rest."""
        near = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        candidates, near = _distinct(candidates, np.where(candidates < 0, -2, near))
        order = np.argsort(-near, axis=1, kind="stable")[:, :4 * self.links]
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        own = self.vectors[candidates]
        between = np.einsum("nad,nbd->nab", own, own)
        chosen = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            hidden = (chosen & (between[:, j] > near[:, j, None])).any(axis=1)
            chosen[:, j] = (near[:, j] > -2) & ~hidden & (chosen.sum(axis=1) < keep)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
        return np.where(np.take_along_axis(near, rank, 1) > -2, np.take_along_axis(candidates, rank, 1), -1)

    def _link(self, layer: int, nodes: np.ndarray, candidates: np.ndarray) -> None:
        table = self.layers[layer]
        chosen = self._choose(nodes, candidates, self.links)
        table[nodes, :chosen.shape[1]] = chosen
        # The chosen ones link back, each keeping its best neighbours.
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        to, first, n = np.unique(target, return_index=True, return_counts=True)
        if not len(to):
            return
        width = min(int(n.max()), 4 * self.links)
        place = np.arange(len(target)) - np.repeat(first, n)
        back = np.full((len(to), width), -1)
        fits = place < width
        back[np.repeat(np.arange(len(to)), n)[fits], place[fits]] = source[fits]
        kept = self._choose(to, np.concatenate([table[to], back], axis=1), table.shape[1])
        table[to] = -1
        table[to, :kept.shape[1]] = kept

    def _search(self, queries: np.ndarray, start: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[rows, start] = True
        ids, near = np.full((len(queries), beam), -1), np.full((len(queries), beam), -2, np.float32)
        ids[:, 0], near[:, 0] = start, np.einsum("nd,nd->n", queries, self.vectors[start])
        open_ = near > -2
        while len(active := np.flatnonzero(open_.any(axis=1))):
            best = np.argmax(np.where(open_[active], near[active], -3), axis=1)
            open_[active, best] = False
            around = self.layers[layer][ids[active, best]]
            fresh = (around >= 0) & ~seen[active[:, None], around]
            seen[active[:, None], np.where(around >= 0, around, ids[active, best][:, None])] = True
            score = np.where(fresh, np.einsum("nd,ncd->nc", queries[active], self.vectors[around]), -2)
            all_near = np.concatenate([near[active], score], axis=1)
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], around], axis=1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), top, 1)
        order = np.argsort(-near, axis=1)
        return np.where(np.take_along_axis(near, order, 1) > -2, np.take_along_axis(ids, order, 1), -1), np.take_along_axis(near, order, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and cosines of about the ``beam`` closest vectors, closest first."""
        start = np.full(len(queries), self.entry)
        for k in range(len(self.layers) - 1, 0, -1):
            start = self._search(queries, start, k, 1)[0][:, 0]
        return self._search(queries, start, 0, beam)


def _distinct(ids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated ids in a row lose their similarity."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -2
    return ids, near
