"""A cover tree that finds the largest inner products exactly."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

#: Chord under which vectors are no longer parted; rounding would decide.
_FINEST = 1e-4


class CoverTree:
    """Vectors nested by direction, each level's balls half as wide as the last.

    One more component gives all vectors the same norm, so they lie on a
    sphere and the angle between a ball's centre and its farthest vector
    bounds every inner product inside it.  The vectors of balls with fewer than
    ``least`` stay with the parent, which checks them all at once: that is
    faster than to bound so few.

    Inner products are exact as long as those of whole numbers stay below 2**53.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, block: int = 64, least: int = 16):
        squares = np.einsum("nd,nd->n", vectors, vectors)
        self.norm = max(float(np.sqrt(squares.max(initial=0))), 1.0)
        sphere = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]) / self.norm
        balls, chords = [np.arange(len(vectors))], [2.0]
        centres, angles, alone, children = [], [], [], []
        for k, own in enumerate(balls):        # grows while it is read
            centres.append(own[:1])
            angles.append(np.arccos(np.clip((sphere[own] @ sphere[own[:1]].T).min(initial=1), -1, 1)))
            parts, chord = [own], chords[k]
            while len(own) > block and len(parts) == 1 and chord > _FINEST:
                chord /= 2
                parts = _cover(sphere, own, chord)
            inner = [p for p in parts if len(p) >= least] if len(parts) > 1 else []
            alone.append(np.concatenate([own[:0], *(p for p in parts if len(p) < least or len(parts) == 1)]))
            children.append((len(balls), len(balls) + len(inner)))
            balls += inner
            chords += [chord] * len(inner)
        order = np.concatenate(alone)
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.centres, self.angles = vectors[np.concatenate(centres)], np.array(angles)
        self.ends, self.children = np.cumsum([len(a) for a in alone]), children

    def search(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray,
               most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``: ids and inner products of
        the ``most`` largest among the wanted vectors, ties by smaller id.

        Balls are opened in order of the largest product they may hold, and
        only while one may still enter a window's result.
        """
        least = low.astype(float)
        best = [(self.ids[:0], np.empty(0)) for _ in low]
        reach = self.norm * max(float(np.sqrt(query @ query)), 1e-9)
        heap = [(-np.inf, 0)] if len(self.vectors) else []
        while heap and -heap[0][0] >= least.min(initial=np.inf):
            ball = heappop(heap)[1]
            own = slice(self.ends[ball - 1] if ball else 0, self.ends[ball])
            products = self.vectors[own] @ query
            for w in range(len(low)):
                hit = np.flatnonzero((products >= least[w]) & (products <= high[w]) & wanted[own])
                if len(hit):
                    ids, near = np.append(best[w][0], self.ids[own][hit]), np.append(best[w][1], products[hit])
                    top = np.lexsort((ids, -near))[:most]
                    best[w] = ids[top], near[top]
                    if len(top) == most:
                        least[w] = near[top[-1]]
            inner = slice(*self.children[ball])
            angle = np.arccos(np.clip(self.centres[inner] @ query / reach, -1, 1))
            # Half a unit outweighs rounding, as products are whole numbers.
            upper = reach * np.cos(np.maximum(angle - self.angles[inner], 0)) + 0.5
            lower = reach * np.cos(np.minimum(angle + self.angles[inner], np.pi)) - 0.5
            for k in np.flatnonzero(((upper[:, None] >= least) & (lower[:, None] <= high)).any(axis=1)):
                heappush(heap, (-upper[k], inner.start + int(k)))
        return best


def _cover(sphere: np.ndarray, own: np.ndarray, chord: float) -> list[np.ndarray]:
    """Part vectors into balls whose centres, the first of each, are more than ``chord`` apart."""
    close, parts = 1 - chord * chord / 2, []
    while len(own):
        head = sphere[own[:256]]
        near, free, chosen = head @ head.T >= close, np.ones(len(head), bool), []
        for i in range(len(head)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        cosine = sphere[own] @ head[chosen].T
        cosine[chosen, np.arange(len(chosen))] = 2
        nearest, covered = cosine.argmax(axis=1), cosine.max(axis=1) >= close
        order = np.flatnonzero(covered)
        order = order[np.argsort(nearest[order], kind="stable")]
        ends = np.cumsum(np.bincount(nearest[order], minlength=len(chosen)))[:-1]
        for centre, part in zip(own[chosen], np.split(own[order], ends)):
            parts.append(np.concatenate([[centre], part[part != centre]]))
        own = own[~covered]
    return parts
