"""Hierarchical navigable small-world graphs over unit vectors, built and searched for many vectors at once.

The bottom layer links each vector to close ones in different directions. Each higher layer holds the first
part of the one below, so a search starts among few vectors and walks down to the closest of all. A search
keeps a beam of the best vectors met and follows their links until none is better; the wider the beam, the
less it misses. All searches of a block take their steps together, as operations on arrays.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 32
_SHRINK = 16  # each layer holds one of so many vectors of the layer below
_TOP = 64
_BLOCK = 256
_STEP = 2  # vectors of the beam whose links are followed at once


def _best(similarity: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` greatest values of each row, in no order."""
    n = min(n, similarity.shape[1])
    return np.argpartition(-similarity, n - 1, axis=1)[:, :n]


def _similar(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot products of each query with its own others."""
    return (others @ queries[:, :, None])[:, :, 0]


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and similarities of the ``width`` best vectors that each query meets; -1 where there are fewer."""
    n = len(queries)
    beam, scores = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
    done, seen = np.ones((n, width), bool), np.zeros((n, len(links) + 1), bool)  # the last column takes missing links
    size = min(width, starts.shape[1])
    beam[:, :size] = starts[:, :size]
    scores[:, :size] = np.where(beam[:, :size] < 0, -np.inf, _similar(queries, vectors[beam[:, :size]]))
    done[:, :size] = beam[:, :size] < 0
    np.put_along_axis(seen, beam[:, :size], True, axis=1)
    seen[:, -1] = True
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active], -np.inf, scores[active])
        columns = _best(waiting, _STEP)
        follow = np.isfinite(np.take_along_axis(waiting, columns, axis=1))
        some = follow.any(axis=1)
        active, columns, follow = active[some], columns[some], follow[some]
        if not len(active):
            break
        done[active[:, None], columns] = True
        found = np.where(follow[:, :, None], links[beam[active[:, None], columns]], -1).reshape(len(active), -1)
        found.sort(axis=1)  # a vector may be linked from several
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        new = np.where(found < 0, -np.inf, _similar(queries[active], vectors[found]))
        all_scores = np.concatenate([scores[active], new], axis=1)
        keep = _best(all_scores, width)
        scores[active] = np.take_along_axis(all_scores, keep, axis=1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], found], axis=1), keep, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], found < 0], axis=1), keep, axis=1)
    return beam, scores


def _spread(vectors: np.ndarray, own: np.ndarray, others: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of each row's ``others``: first those closer to the row's own vector than to any taken before."""
    score = np.where(others < 0, -np.inf, _similar(vectors[own], vectors[others]))
    order = np.argsort(-score, axis=1)
    others, score = np.take_along_axis(others, order, axis=1), np.take_along_axis(score, order, axis=1)
    chosen = vectors[others]
    between = chosen @ chosen.transpose(0, 2, 1)
    taken = np.zeros(others.shape, bool)
    for i in range(others.shape[1]):
        hidden = (taken[:, :i] & (between[:, i, :i] > score[:, i, None])).any(axis=1)
        taken[:, i] = ~hidden & (others[:, i] >= 0) & (taken[:, :i].sum(axis=1) < n)
    rank = np.argsort(~taken, axis=1, kind="stable")[:, :n]  # then the closest of the rest
    return np.take_along_axis(others, rank, axis=1)


class SmallWorld:
    """A graph over the rows of ``vectors``, which have length 1 and stand in random order."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers or []  # from the top to the bottom, the links of the first vectors
        if not layers:
            sizes = [len(vectors)]
            while sizes[-1] > _TOP:
                sizes.append(-(-sizes[-1] // _SHRINK))
            for size in reversed(sizes):
                self.layers.append(np.full((size, 2 * LINKS), -1, np.int32))
                for start in range(0, size, _BLOCK):
                    self._add(start, min(size, start + _BLOCK))

    def _add(self, start: int, end: int) -> None:
        """Link the vectors from ``start`` to ``end`` of the lowest layer to those before them and to each other."""
        links, own = self.layers[-1], np.arange(start, end)
        among = self.vectors[own] @ self.vectors[own].T
        np.fill_diagonal(among, -np.inf)
        near = start + _best(among, min(LINKS, max(1, end - start - 1))) if end - start > 1 else np.full((1, 1), -1)
        if start:
            met, _ = search_layer(self.vectors, links[:start], self.vectors[own], self._starts(self.vectors[own], start), BUILD_BEAM)
            near = np.concatenate([near, met], axis=1)
        near = _spread(self.vectors, own, near, LINKS)
        links[own, :near.shape[1]] = near
        # the vectors linked to link back; where too many do, they choose anew
        target, source = near.ravel(), np.repeat(own, near.shape[1])
        source, target = source[target >= 0], target[target >= 0]
        while len(target):
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            first = np.flatnonzero(np.diff(target, prepend=-1))
            place = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
            now = place < LINKS
            nodes, row = np.unique(target[now], return_inverse=True)
            offered = np.full((len(nodes), LINKS), -1)
            offered[row, place[now]] = source[now]
            offered[(offered[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
            both = np.concatenate([links[nodes], offered], axis=1)
            full = (both >= 0).sum(axis=1) > links.shape[1]
            links[nodes[~full]] = -np.sort(-both[~full], axis=1)[:, :links.shape[1]]
            if full.any():
                links[nodes[full]] = _spread(self.vectors, nodes[full], both[full], links.shape[1])
            source, target = source[~now], target[~now]

    def _starts(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """Where searches of the lowest layer begin, found in the layers above it."""
        starts = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:-1]:
            starts, scores = search_layer(self.vectors, links, queries, starts, 8)
            starts = np.where(starts < limit, starts, 0)
        return starts

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the best vectors for each query; -1 where there are fewer than ``width``."""
        return search_layer(self.vectors, self.layers[-1], queries, self._starts(queries, len(self.vectors)), width)
