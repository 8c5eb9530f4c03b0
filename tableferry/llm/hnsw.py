"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so each layer is a prefix of the nodes, stored as one flat
array with a fixed number of neighbour slots per node. Similarity is the inner product. Searches
run in batches so that NumPy can vectorize them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tableferry.llm.batches import ranges

EMPTY = -1
_INSERT_BATCH_SIZE = 512
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True)
class HnswGraph:
    """HNSW index. `layers` is top-down, with one `EMPTY`-padded row of neighbours per node."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        num_neighbours: int,
        width: int,
        rng: np.random.Generator,
    ) -> HnswGraph:
        """Link each point to `num_neighbours` others by beam search. Points must be shuffled."""
        levels = rng.geometric(1 - 1 / num_neighbours, len(points)) - 1
        graph = cls(points, [])
        for level in range(levels.max(), -1, -1):
            size = int((levels >= level).sum())
            max_degree = num_neighbours if level else 2 * num_neighbours
            graph.layers.append(
                graph._layer_below(size, max_degree, num_neighbours, width)
            )
        return graph

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return each query's `width` approximate nearest neighbours, padded with `EMPTY`."""
        entry_points = self._descend(self.layers[:-1], queries)
        return self._beam(self.layers[-1], queries, entry_points, width)

    def _layer_below(
        self, size: int, max_degree: int, num_neighbours: int, width: int
    ) -> np.ndarray:
        layer = np.full((size, max_degree), EMPTY, np.int32)
        inserted = 1
        while inserted < size:
            new_nodes = np.arange(
                inserted, min(size, inserted + min(inserted, _INSERT_BATCH_SIZE))
            )
            points = self.points[new_nodes]
            entry_points = self._descend(
                [upper for upper in self.layers if len(upper) <= inserted], points
            )
            candidates = self._beam(layer[:inserted], points, entry_points, width)
            # Nodes in the same batch cannot reach each other yet, so compare them directly.
            peers = new_nodes[
                np.argsort(-(points @ points.T), axis=1)[:, :num_neighbours]
            ]
            peers[peers >= new_nodes[:, None]] = EMPTY
            neighbours = self._diverse(
                new_nodes, np.hstack([candidates, peers]), num_neighbours
            )
            layer[new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(
                layer, np.repeat(new_nodes, neighbours.shape[1]), neighbours.ravel()
            )
            inserted += len(new_nodes)
        return layer

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, pruning overfull neighbour lists with the diversity heuristic."""
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == EMPTY) :]
        sources = sources[order]
        max_degree = layer.shape[1]
        nodes, offsets, pending = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        while len(active := np.flatnonzero(pending)[:_INSERT_BATCH_SIZE]):
            counts = np.minimum(pending[active], max_degree)
            added = np.full((len(active), counts.max()), EMPTY, np.int32)
            added[np.arange(counts.max()) < counts[:, None]] = sources[
                ranges(offsets[active], counts)
            ]
            merged = -np.sort(-np.hstack([layer[nodes[active]], added]), axis=1)
            overflow = merged[:, max_degree] != EMPTY
            merged[overflow, :max_degree] = self._diverse(
                nodes[active][overflow], merged[overflow], max_degree
            )
            layer[nodes[active]] = merged[:, :max_degree]
            offsets[active] += counts
            pending[active] -= counts

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        scores = self._scores(self.points[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates, scores = (
            np.take_along_axis(x, order, 1) for x in (candidates, scores)
        )
        points = self.points[candidates]
        dominates = points @ points.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == EMPTY
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        selected = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, selected, 1)

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in layers:
            entry_points = self._beam(layer, queries, entry_points, 1)[:, 0]
        return entry_points

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run beam search on a layer until each query's top `width` nodes are all expanded."""
        beam = np.full((len(queries), width), EMPTY, np.int32)
        beam[:, 0] = entry_points
        scores = self._scores(queries, beam)
        unexpanded = beam != EMPTY
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            discovered = []
            for _ in range(min(width, _EXPANSION_BATCH_SIZE)):
                best = unexpanded[active].argmax(axis=1)
                neighbours = layer[beam[active, best]]
                neighbours[
                    visited[active[:, None], neighbours]
                    | ~unexpanded[active, best][:, None]
                ] = EMPTY
                visited[active[:, None], neighbours] = True
                unexpanded[active, best] = False
                discovered.append(neighbours)
            neighbours = np.hstack(discovered)
            merged = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            best = (
                np.arange(len(active))[:, None],
                np.argsort(-merged, axis=1)[:, :width],
            )
            scores[active] = merged[best]
            beam[active] = np.hstack([beam[active], neighbours])[best]
            unexpanded[active] = np.hstack([unexpanded[active], neighbours != EMPTY])[
                best
            ]
        return beam

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == EMPTY, -np.inf, products)
