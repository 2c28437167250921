"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class VectorGraph:
    """Vectors (as rows of unit length) and, per layer, the neighbours of each; -1 is no one.

    Layer ``i`` holds the first ``len(layers[i])`` vectors; the first layer holds all."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    WIDTH = 12
    SHRINK = 16
    BEAM = 32
    STEP = 1024

    @classmethod
    def build(cls, vectors: np.ndarray) -> VectorGraph:
        """Index rows in their order, which should be random."""
        graph, size = cls(vectors, []), len(vectors)
        sizes = [size]
        while sizes[-1] > cls.SHRINK * cls.WIDTH:
            sizes.append(sizes[-1] // cls.SHRINK)
        for n in reversed(sizes):
            graph.layers.insert(0, np.full((n, 2 * cls.WIDTH), -1, np.int32))
            done = 0
            while done < n:
                step = min(n - done, max(done, cls.SHRINK * cls.WIDTH), cls.STEP)
                graph._insert(np.arange(done, done + step), done)
                done += step
        return graph

    def _insert(self, new: np.ndarray, done: int) -> None:
        """Link new rows of the lowest layer to near ones, in as different directions as can be."""
        own, links = self.vectors[new], self.layers[0]
        near = own @ own.T
        np.fill_diagonal(near, -2)
        take = min(self.BEAM, len(new))
        ids = np.argpartition(-near, take - 1, axis=1)[:, :take]
        found = [(new[ids].astype(np.int32), np.take_along_axis(near, ids, 1))]
        if done:
            found.append(self.search(own, self.BEAM, limit=done))
        ids = np.hstack([f[0] for f in found])
        near = np.hstack([f[1] for f in found])
        order = np.argsort(-near, axis=1)[:, :self.BEAM]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        spots = self.vectors[ids]
        between = np.einsum("qid,qjd->qij", spots, spots)
        chosen = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            hidden = (chosen & (between[:, i] > near[:, i, None])).any(1)
            chosen[:, i] = ~hidden & (near[:, i] > -2) & (ids[:, i] >= 0)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :self.WIDTH]
        ids, near = np.take_along_axis(ids, rank, 1), np.take_along_axis(near, rank, 1)
        ids[near <= -2] = -1
        links[new[:, None], np.arange(ids.shape[1])] = ids
        self._link_back(np.repeat(new, ids.shape[1]), ids.ravel())

    def _link_back(self, new: np.ndarray, to: np.ndarray) -> None:
        """Give the chosen neighbours a link back, keeping the nearest ones where all are taken."""
        new, to = new[to >= 0], to[to >= 0]
        nodes, group = np.unique(to, return_inverse=True)
        held = self.layers[0][nodes, self.WIDTH:]
        owner = np.concatenate([np.repeat(np.arange(len(nodes)), self.WIDTH), group])
        ids = np.concatenate([held.ravel(), new])
        owner, ids = owner[ids >= 0], ids[ids >= 0]
        near = np.einsum("id,id->i", self.vectors[nodes[owner]], self.vectors[ids])
        order = np.lexsort((-near, owner))
        owner, ids = owner[order], ids[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < self.WIDTH
        self.layers[0][nodes[owner[kept]], self.WIDTH + place[kept]] = ids[kept]

    def search(self, queries: np.ndarray, beam: int, limit: int | None = None
               ) -> tuple[np.ndarray, np.ndarray]:
        """The nearest rows found for each query, and their cosines (-2 where there is none)."""
        size = limit or len(self.layers[0])
        parts = [self._descend(queries[i:i + 256], beam, size)
                 for i in range(0, len(queries), 256)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _descend(self, queries: np.ndarray, beam: int, size: int
                 ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.zeros((len(queries), 1), np.int32)
        for links in reversed(self.layers[1:]):
            if len(links) < size:
                ids = self._walk(queries, ids, links, 4, len(links))[0]
        return self._walk(queries, ids, self.layers[0], beam, size)

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int,
              size: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the best rows found until none of the best ``beam`` leads on."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, size + 1), bool)
        seen[:, size] = True
        ids = np.full((n, beam), size, np.int32)
        near = np.full((n, beam), -2, np.float32)
        start = start[:, :beam]
        ids[:, :start.shape[1]] = np.where(start < 0, size, start)
        known = ids < size
        near[known] = np.einsum("id,id->i", queries[np.nonzero(known)[0]],
                                self.vectors[ids[known]])
        seen[rows, ids] = True
        fresh = known
        while fresh.any():
            pick = np.argsort(np.where(fresh, -near, 3), axis=1)[:, :4]
            going = np.take_along_axis(fresh, pick, 1)
            np.put_along_axis(fresh, pick, False, 1)
            at = np.where(going, np.take_along_axis(ids, pick, 1), 0)
            to = np.where(going[:, :, None], links[at], -1).reshape(n, -1)
            to = np.sort(np.where((to < 0) | (to >= size), size, to), axis=1)
            to[:, 1:][to[:, 1:] == to[:, :-1]] = size
            new = ~seen[rows, to]
            seen[rows, to] = True
            who, which = np.nonzero(new)
            cosine = np.full(to.shape, -2, np.float32)
            cosine[who, which] = np.einsum("id,id->i", queries[who], self.vectors[to[who, which]])
            ids = np.hstack([ids, np.where(new, to, size)])
            near, fresh = np.hstack([near, cosine]), np.hstack([fresh, new])
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            ids, near, fresh = (np.take_along_axis(x, best, 1) for x in (ids, near, fresh))
        return np.where(ids < size, ids, -1), near
