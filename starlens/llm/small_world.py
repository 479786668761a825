"""A hierarchical navigable small-world graph over vectors, in numpy.

Vectors are inserted and searched in blocks, so the work is matrix arithmetic.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # of each vector on the upper layers; twice as many on the lowest
BEAM = 48  # candidates that are kept while a vector is inserted
BLOCK = 1024  # vectors that are inserted or searched together; fewer if they are long or many
TOP = 256  # a layer of so few vectors is searched whole
STEP = 4  # candidates whose neighbours are looked at in one step


class SmallWorld:
    """vectors: unit vectors in random order.  Layer i is the graph over the first
    len(vectors) / LINKS**i of them, so early vectors lead to all regions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // LINKS)
        self.top = sizes.pop() if len(sizes) > 1 else len(vectors)
        self.layers = [np.full((n, 2 * LINKS if i == 0 else LINKS), -1, np.int32) for i, n in enumerate(sizes)]
        done = 0
        while done < len(vectors):  # blocks grow with the graph that they are searched in
            end = min(len(vectors), done + min(self.block, max(done, 64)))
            self._insert(done, end)
            done = end

    @classmethod
    def made(cls, vectors: np.ndarray, top: int, layers: list[np.ndarray]) -> SmallWorld:
        """A graph that was built before."""
        world = cls.__new__(cls)
        world.vectors, world.top, world.layers = vectors.astype(np.float32), top, layers
        return world

    @property
    def block(self) -> int:
        """Vectors whose candidates and visited places fit into some hundred megabytes."""
        n, length = self.vectors.shape
        return max(16, min(BLOCK, (1 << 16) // length, (1 << 28) // n))

    def _insert(self, start: int, end: int) -> None:
        new = np.arange(start, end)
        own = self.vectors[start:end] @ self.vectors[start:end].T
        np.fill_diagonal(own, -np.inf)
        for depth, layer in enumerate(self.layers):
            inside = new < len(layer)
            if not inside.any():
                break
            ids, queries = new[inside], self.vectors[start:end][inside]
            near = np.argsort(-own[inside][:, inside], axis=1)[:, :BEAM]
            near = np.where(np.take_along_axis(own[inside][:, inside], near, 1) == -np.inf, -1, ids[near])
            if start:
                near = np.hstack([near, self.search(queries, BEAM, depth, start)[0]])
            layer[ids] = self._choose(queries, near, layer.shape[1] // 2, layer.shape[1])
            # The chosen neighbours link back, and choose anew among all their links.
            source, target = np.repeat(ids, layer.shape[1]), layer[ids].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.lexsort((-np.einsum("id,id->i", self.vectors[source], self.vectors[target]), target))
            source, target = source[order], target[order]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            rank = np.arange(len(target)) - np.repeat(first, count)
            back = np.full((len(nodes), layer.shape[1]), -1, np.int32)
            few = rank < layer.shape[1]
            back[np.repeat(np.arange(len(nodes)), count)[few], rank[few]] = source[few]
            for i in range(0, len(nodes), self.block):
                some = nodes[i:i + self.block]
                layer[some] = self._choose(self.vectors[some], np.hstack([layer[some], back[i:i + self.block]]), layer.shape[1], layer.shape[1])

    def _choose(self, queries: np.ndarray, near: np.ndarray, most: int, width: int) -> np.ndarray:
        """Up to ``most`` of the candidates: the nearest first, but none that is nearer
        to one already chosen, so that links lead in all directions; places that
        are left go to the nearest of the others."""
        near, like = self._ranked(queries, near)
        near, like = near[:, :2 * width], like[:, :2 * width]
        vectors = self.vectors[near]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            hidden = (chosen & (between[:, i] > like[:, i, None])).any(1)
            chosen[:, i] = ~hidden & (like[:, i] > -np.inf) & (chosen.sum(1) < most)
        order = np.argsort(np.where(chosen, 0, 1), axis=1, kind="stable")[:, :most]
        out = np.full((len(near), width), -1, np.int32)
        out[:, :order.shape[1]] = np.where(np.take_along_axis(like, order, 1) > -np.inf, np.take_along_axis(near, order, 1), -1)
        return out

    def _ranked(self, queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The candidates of each query by falling likeness; repeats and gaps come
        last with likeness minus infinity."""
        ids = np.sort(ids, axis=1)
        like = np.einsum("qkd,qd->qk", self.vectors[ids], queries)
        like[ids < 0] = -np.inf
        like[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
        order = np.argsort(-like, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)

    def search(self, queries: np.ndarray, beam: int, depth: int = 0, among: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that a beam of this width finds for each query, and their
        likeness, by falling likeness.  depth: the layer to search; among: only the
        first so many vectors are linked yet."""
        if len(queries) > self.block:
            parts = [self.search(queries[i:i + self.block], beam, depth, among) for i in range(0, len(queries), self.block)]
            return np.vstack([ids for ids, _ in parts]), np.vstack([like for _, like in parts])
        top = min(self.top, among or len(self.vectors))
        found = np.argmax(queries @ self.vectors[:top].T, axis=1)[:, None].astype(np.int32)
        for i in reversed(range(depth, len(self.layers))):
            found, like = self._beam(queries, found, self.layers[i], beam if i == depth else STEP)
        return found, like

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids, like, seen = np.full((n, width), -1, np.int32), np.full((n, width), -np.inf, np.float32), np.zeros((n, len(layer) + 1), bool)
        entry, score = self._ranked(queries, np.where(entry < len(layer), entry, -1))
        ids[:, :entry.shape[1]], like[:, :entry.shape[1]] = entry[:, :width], score[:, :width]
        seen[np.arange(n)[:, None], entry] = True  # the last column stands for gaps
        seen[:, -1] = True
        fresh, rows = like > -np.inf, np.arange(n)
        while len(rows):
            place = np.argsort(~fresh[rows], axis=1, kind="stable")[:, :STEP]
            open_ = np.take_along_axis(fresh[rows], place, 1)
            near = np.where(open_[:, :, None], layer[np.take_along_axis(ids[rows], place, 1)], -1).reshape(len(rows), -1)
            fresh[rows[:, None], place] = False
            near[seen[rows[:, None], near]] = -1
            seen[rows[:, None], near] = True
            near, score = self._ranked(queries[rows], near)
            both = np.hstack([like[rows], score])
            order = np.argsort(-both, axis=1, kind="stable")[:, :width]
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], near]), order, 1)
            fresh[rows] = np.take_along_axis(np.hstack([fresh[rows], score > -np.inf]), order, 1)
            like[rows] = np.take_along_axis(both, order, 1)
            rows = rows[fresh[rows].any(1)]
        return ids, like

    def audited_beam(self, cosine: float, recall: float, sample: int = 512, seed: int = 42) -> int:
        """The narrowest beam, by doubling, that finds this part of the vectors from
        queries turned away from them to the given cosine."""
        random = np.random.default_rng(seed)
        ids = random.choice(len(self.vectors), min(sample, len(self.vectors)), replace=False)
        aside = random.standard_normal((len(ids), self.vectors.shape[1])).astype(np.float32)
        aside -= np.einsum("id,id->i", aside, self.vectors[ids])[:, None] * self.vectors[ids]
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        queries = cosine * self.vectors[ids] + np.sqrt(1 - cosine ** 2) * aside
        beam = 32
        while beam < len(self.vectors):
            found, like = self.search(queries, beam)
            # A beam that is full of vectors near enough is widened when it is used.
            if ((found == ids[:, None]).any(1) | (like[:, -1] >= cosine)).mean() >= recall:
                break
            beam *= 2
        return beam
