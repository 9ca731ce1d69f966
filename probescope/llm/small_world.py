"""Hierarchical navigable small-world graphs over unit vectors, built and searched for many vectors at once.

Every node has links to near and to scattered neighbours.  A search walks from
the best nodes known so far (its beam) to their neighbours until none of them
leads on.  It enters through sparser graphs over ever fewer nodes, whose long
links bring it near its goal in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DEGREE = 16
FIRST_WIDTH = 64
#: Share of true neighbours that a search must find before its beam is wide enough.
RECALL = 0.97
_LAYER_RATIO = 16
_AT_ONCE = 1024
_SCANNED = _AUDITED = 256


def _top(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of each row, in no order."""
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


class SmallWorld:
    """The graph over the rows of ``vectors`` (unit length, single precision, in random order).

    A layer is an array with the neighbours of each of its nodes, padded with
    the node itself.  Layer 0 has all nodes and each further one the first
    sixteenth of those below, so rows in random order make random layers.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], width: int = FIRST_WIDTH):
        self.vectors, self.layers, self.width = vectors, layers, width

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = DEGREE) -> SmallWorld:
        sizes = [len(vectors)]
        while sizes[-1] > 4 * degree:
            sizes.append(sizes[-1] // _LAYER_RATIO)
        graph = cls(vectors, [])
        for size in reversed(sizes):  # from the sparsest down, each entered through those above
            layer = np.repeat(np.arange(size, dtype=np.int32)[:, None], degree, 1)
            added = len(graph.layers[0]) if graph.layers else 0
            layer[:added] = graph.layers[0] if added else 0
            graph.layers.insert(0, layer)
            while added < size:
                upto = min(size, added + min(_AT_ONCE, max(added, degree)))
                graph._add(np.arange(added, upto), degree)
                added = upto
        return graph

    def _add(self, new: np.ndarray, degree: int) -> None:
        """Link the nodes ``new``, which follow those already linked in the lowest layer so far."""
        own = self.vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        nearest = _top(among, min(degree, len(new)))
        ids, scores = new[nearest], np.take_along_axis(among, nearest, 1)
        if new[0]:
            known, found = self._beam(0, own, self._entries(own, 1), FIRST_WIDTH)
            ids, scores = np.hstack([known, ids]), np.hstack([found, scores])
        layer = self.layers[0]
        layer[new] = self._choose(new, ids, scores)
        # Link back: each target weighs its old neighbours against the nearest of those that chose it.
        source, target = np.repeat(new, degree), layer[new].ravel()
        score = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        order = order[source[order] != target[order]]
        source, target, score = source[order], target[order], score[order]
        targets, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        near = place < degree
        row = np.repeat(np.arange(len(targets)), counts)[near]
        ids = np.hstack([layer[targets], np.repeat(targets[:, None], degree, 1)])
        ids[row, degree + place[near]] = source[near]
        for at in range(0, len(targets), _AT_ONCE):
            some = slice(at, at + _AT_ONCE)
            scores = np.einsum("ij,ikj->ik", self.vectors[targets[some]], self.vectors[ids[some]])
            layer[targets[some]] = self._choose(targets[some], ids[some], scores)

    def _choose(self, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The neighbours that each node keeps: first those nearer to it than to any nearer one kept, then the nearest."""
        degree = self.layers[0].shape[1]
        scores = np.where((ids == nodes[:, None]) | (ids < 0), -np.inf, scores)
        order = np.lexsort((ids, -scores), axis=1)
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf  # the same neighbour from both sides
        between = self.vectors[ids] @ self.vectors[ids].transpose(0, 2, 1)
        covered = np.full(ids.shape, -np.inf, np.float32)
        kept = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            kept[:, i] = (scores[:, i] > covered[:, i]) & (scores[:, i] > -np.inf)
            np.maximum(covered, between[:, i], out=covered, where=kept[:, i, None])
        best = np.argsort(-(scores + 4 * kept), axis=1, kind="stable")[:, :degree]
        chosen, usable = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1) > -np.inf
        out = np.repeat(nodes[:, None], degree, 1)
        out[:, :chosen.shape[1]] = np.where(usable, chosen, nodes[:, None])
        return out

    def _entries(self, queries: np.ndarray, lowest: int) -> np.ndarray:
        """The node near each query that the layers down to ``lowest`` lead to."""
        at = np.zeros(len(queries), np.int64)
        for layer in range(len(self.layers) - 1, lowest - 1, -1):
            at = self._beam(layer, queries, at, 1)[0][:, 0]
        return at

    def _beam(self, layer: int, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that a walk through one layer meets, with their cosines; -1 where it met fewer."""
        links, rows = self.layers[layer], np.arange(len(queries))
        seen = np.zeros((len(queries), len(links)), bool)
        seen[rows, entries] = True
        ids = np.full((len(queries), width), -1, np.int64)
        scores = np.full((len(queries), width), -np.inf, np.float32)
        unvisited = np.full((len(queries), width), -np.inf, np.float32)  # cosines of the nodes yet to be left
        ids[:, 0] = entries
        scores[:, 0] = unvisited[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entries])
        while True:
            best = unvisited[rows].argmax(1)
            go = unvisited[rows, best] > -np.inf
            rows, best = rows[go], best[go]
            if not len(rows):
                return ids, scores
            unvisited[rows, best] = -np.inf
            near = links[ids[rows, best]]
            score = np.einsum("ij,ikj->ik", queries[rows], self.vectors[near], optimize=False)
            score[seen[rows[:, None], near]] = -np.inf
            seen[rows[:, None], near] = True
            better = (score > scores[rows].min(1)[:, None]).any(1)
            some, near, score = rows[better], near[better], score[better]
            if len(some):
                every = np.hstack([scores[some], score])
                top = _top(every, width)
                scores[some] = np.take_along_axis(every, top, 1)
                ids[some] = np.take_along_axis(np.hstack([ids[some], near]), top, 1)
                unvisited[some] = np.take_along_axis(np.hstack([unvisited[some], score]), top, 1)

    def neighbours(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions of queries and nodes whose cosine is ``least`` or more, with the cosines, in parts.

        A query that fills its beam with such nodes may have more, and searches
        again with a wider one.  A beam so wide that the walk would look at every
        node gives way to comparing the query with all of them at once.
        """
        for at in range(0, len(queries), _AT_ONCE):
            rows, width = np.arange(at, min(at + _AT_ONCE, len(queries))), self.width
            entries = self._entries(queries[rows], 1)
            while len(rows):
                if self._sees_all(width):
                    for some in np.split(rows, range(_SCANNED, len(rows), _SCANNED)):
                        scores = queries[some] @ self.vectors.T
                        row, node = np.nonzero(scores >= least)
                        yield some[row], node, scores[row, node]
                    break
                ids, scores = self._beam(0, queries[rows], entries, width)
                full = scores.min(1) >= least
                row, place = np.nonzero((scores >= least) & ~full[:, None])
                yield rows[row], ids[row, place], scores[row, place]
                rows, entries, width = rows[full], entries[full], 4 * width

    def _sees_all(self, width: int) -> bool:
        return width * self.layers[0].shape[1] >= len(self.vectors)

    def widen(self, least: float) -> None:
        """Widen the beam until an audit finds the neighbours of vectors placed just within reach of known ones.

        What is to be found comes from comparing the audited vectors with all nodes.
        """
        known = self.vectors[:: max(1, len(self.vectors) // _AUDITED)]
        aside = np.random.default_rng(len(self.vectors)).normal(size=known.shape)
        aside -= (aside * known).sum(1, keepdims=True) * known
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        cosine = least + (1 - least) / 20
        queries = (cosine * known + np.sqrt(max(0, 1 - cosine * cosine)) * aside).astype(np.float32)
        wanted = np.count_nonzero(queries @ self.vectors.T >= least)
        while not self._sees_all(self.width):
            if sum(len(rows) for rows, _, _ in self.neighbours(queries, least)) >= RECALL * wanted:
                break
            self.width *= 2
