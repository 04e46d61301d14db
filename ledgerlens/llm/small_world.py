"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

#: Links of a node; on the ground level twice as many.
LINKS = 12
BUILD_BEAM = 48
BATCH = 512


class SmallWorld:
    """vectors: unit rows; links: per level a row of neighbours for each node (-1: none)."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        draws = np.random.default_rng(seed).random(n)
        self.level = np.minimum(-np.log(np.maximum(draws, 1e-12)) / np.log(LINKS), 8).astype(int)
        order = np.argsort(-self.level, kind="stable")
        self.top = int(self.level.max()) if n else 0
        self.links = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, np.int64) for level in range(self.top + 1)]
        self.entry = int(order[0]) if n else -1
        at, size = 1, 1
        while at < n:
            # Batches grow with the graph, so that most nodes find a graph to join.
            size = min(BATCH, max(size, at))
            self._insert(order[at : at + size])
            at += size

    def _insert(self, nodes: np.ndarray) -> None:
        queries = self.vectors[nodes]
        near = queries @ queries.T
        np.fill_diagonal(near, -2)
        start = np.full((len(nodes), 1), self.entry)
        for level in range(self.top, -1, -1):
            member = self.level[nodes] >= level
            found, sims = self._beam(queries, start, BUILD_BEAM if member.any() else 1, level)
            start = found[:, :4]
            own = np.flatnonzero(member)
            if not len(own):
                continue
            # Nodes of one batch don't find each other in the graph yet; compare them directly.
            width = min(LINKS, len(own))
            among = near[np.ix_(own, own)]
            best = np.argpartition(-among, width - 1, axis=1)[:, :width]
            peers = np.where(np.take_along_axis(among, best, 1) > -2, nodes[own][best], -1)
            candidates = np.concatenate([found[own], peers], axis=1)
            chosen = self._choose(nodes[own], candidates, LINKS)
            self.links[level][nodes[own], : chosen.shape[1]] = chosen
            self._link_back(level, np.repeat(nodes[own], chosen.shape[1]), chosen.reshape(-1))

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Near neighbours in different directions: a candidate closer to a chosen one than to the node comes last."""
        sims = np.einsum("bd,bcd->bc", self.vectors[nodes], self.vectors[candidates])
        sims[(candidates < 0) | (candidates == nodes[:, None])] = -2
        order = np.argsort(-sims, axis=1)
        candidates, sims = np.take_along_axis(candidates, order, 1), np.take_along_axis(sims, order, 1)
        vectors = self.vectors[candidates]
        among = vectors @ vectors.transpose(0, 2, 1)
        picked = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            closest = np.where(picked[:, :c], among[:, c, :c], -2).max(axis=1, initial=-2)
            picked[:, c] = (sims[:, c] > -2) & (closest < sims[:, c]) & (picked.sum(axis=1) < most)
        rank = np.where(picked, 0, 1) + np.where(sims > -2, 0, 2)
        order = np.argsort(rank, axis=1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(sims, order, 1) > -2, np.take_along_axis(candidates, order, 1), -1)

    def _link_back(self, level: int, sources: np.ndarray, targets: np.ndarray) -> None:
        real = targets >= 0
        order = np.argsort(targets[real], kind="stable")
        sources, targets = sources[real][order], targets[real][order]
        nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
        links = self.links[level]
        for some in range(0, len(nodes), BATCH):
            own = slice(some, some + BATCH)
            width = min(int(counts[own].max()), 4 * LINKS)
            at = first[own, None] + np.arange(width)
            added = np.where(np.arange(width) < counts[own, None], sources[np.minimum(at, len(sources) - 1)], -1)
            links[nodes[own]] = self._choose(nodes[own], np.concatenate([links[nodes[own]], added], axis=1), links.shape[1])

    def _beam(self, queries: np.ndarray, start: np.ndarray, beam: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that a best-first walk finds for each query, nearest first (-1: none)."""
        rows, links = np.arange(len(queries)), self.links[level]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True  # where -1 leads
        width = max(beam, start.shape[1])
        ids, sims = np.full((len(queries), width), -1), np.full((len(queries), width), -2, np.float32)
        ids[:, : start.shape[1]] = np.where(seen[rows[:, None], start], -1, start)
        seen[rows[:, None], start] = True
        sims[:, : start.shape[1]] = np.where(ids[:, : start.shape[1]] >= 0, np.einsum("bd,bcd->bc", queries, self.vectors[start]), -2)
        todo = ids >= 0
        while True:
            best = np.where(todo, sims, -3)
            at = best.argmax(axis=1)
            active = np.flatnonzero(best[rows, at] > -3)
            if not len(active):
                order = np.argsort(-sims, axis=1)[:, :beam]
                return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
            at = at[active]
            todo[active, at] = False
            following = links[ids[active, at]]
            fresh = ~seen[active[:, None], following]
            seen[active[:, None], following] = True
            near = np.where(fresh, np.einsum("bd,bcd->bc", queries[active], self.vectors[following]), -2)
            all_sims = np.concatenate([sims[active], near], axis=1)
            keep = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            sims[active] = np.take_along_axis(all_sims, keep, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, following, -1)], axis=1), keep, 1)
            todo[active] = np.take_along_axis(np.concatenate([todo[active], fresh], axis=1), keep, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(node, similarity) of the nodes nearest to each query, as far as a beam of this width finds them."""
        start = np.full((len(queries), 1), self.entry)
        for level in range(self.top, 0, -1):
            start = self._beam(queries, start, 4, level)[0]
        return self._beam(queries, start, beam, 0)
