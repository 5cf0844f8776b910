"""A hierarchical navigable small world (HNSW) index for one shard, stored in flat arrays.

Nodes are numbered from the top layer down, so each layer is a prefix of the node IDs. Searches and
insertions are vectorized in batches, with one array row each. See Malkov and Yashunin, "Efficient
and robust approximate nearest neighbor search using Hierarchical Navigable Small World graphs",
2018.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Beam width when descending the upper layers, and the number of nodes expanded per search step.
_DESCENT_BEAM = 4
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True)
class SmallWorldGraph:
    """An HNSW graph. The adjacency list of node n is `neighbours[offsets[n] : offsets[n + 1]]`.

    It has 2 * degree slots for the bottom layer and `degree` per upper layer, padded with NO_NODE.
    """

    directions: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> SmallWorldGraph:
        """Index pre-shuffled unit vectors, promoting one in `degree` nodes to each next layer."""
        nodes = np.arange(len(unit_vectors))
        levels = np.zeros_like(nodes)
        layer_size = len(nodes)
        while layer_size := layer_size // degree:
            levels[:layer_size] += 1
        offsets = np.append(0, np.cumsum((levels + 2) * degree))
        graph = cls(unit_vectors, np.full(offsets[-1], NO_NODE, np.int32), offsets)

        num_inserted = 1
        while num_inserted < len(nodes):
            # Keep batches small, since nodes in the same batch cannot find each other.
            batch = nodes[
                num_inserted : num_inserted
                + min(1 + num_inserted // 16, graph.batch_size)
            ]
            batch = batch[levels[batch] == levels[num_inserted]]
            graph._insert(batch, levels[num_inserted], beam)
            num_inserted += len(batch)
        return graph

    @property
    def batch_size(self) -> int:
        """The number of searches per batch, sized to use a few tens of megabytes."""
        return max(1, min(256, (1 << 15) // self.directions.shape[1]))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to `beam` neighbours per unit vector, nearest first and padded with NO_NODE."""
        return self._search_layer(queries, self._descend(queries, 0), 0, beam)

    @property
    def _degree(self) -> int:
        return (self.offsets[-1] - self.offsets[-2]) // 2

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = (layer + 1) * self._degree if layer else 0
        return self.offsets[nodes][..., None] + np.arange(
            start, (layer + 2) * self._degree
        )

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in range(self.offsets[1] // self._degree - 2, level, -1):
            entry_points = self._search_layer(
                queries, entry_points, layer, _DESCENT_BEAM
            )
        return entry_points

    def _search_layer(
        self, queries: np.ndarray, candidates: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search from `candidates` until the `beam` nearest are all expanded."""
        rows = np.arange(len(queries))[:, None]
        # NO_NODE (-1) indexes the extra last column.
        visited = np.zeros((len(queries), len(self.directions) + 1), bool)
        visited[:, NO_NODE] = visited[rows, candidates] = True
        scores = self._scores(queries, candidates)
        frontier = candidates != NO_NODE
        while frontier.any():
            discovered = []
            for _ in range(_EXPANSION_BATCH_SIZE):
                best = frontier.argmax(axis=1)[:, None]
                in_frontier, frontier[rows, best] = frontier[rows, best], False
                links = self.neighbours[
                    self._slots((candidates[rows, best] * in_frontier)[:, 0], layer)
                ]
                discovered.append(
                    np.where(in_frontier & ~visited[rows, links], links, NO_NODE)
                )
                visited[rows, discovered[-1]] = True
            new_nodes = _compact_nodes(np.hstack(discovered))
            scores = np.hstack([scores, self._scores(queries, new_nodes)])
            nearest = np.argsort(-scores, axis=1)[:, :beam]
            candidates, frontier = np.hstack([candidates, new_nodes]), np.hstack(
                [frontier, new_nodes != NO_NODE]
            )
            candidates, scores, frontier = (
                arr[rows, nearest] for arr in (candidates, scores, frontier)
            )
        return candidates

    def _insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        queries = self.directions[nodes]
        candidates = self._descend(queries, level)
        for layer in range(level, -1, -1):
            candidates = self._search_layer(queries, candidates, layer, beam)
            selected = self._diverse(nodes, candidates, self._degree)
            self.neighbours[self._slots(nodes, layer)[:, : selected.shape[1]]] = (
                selected
            )
            rows, cols = np.nonzero(selected != NO_NODE)
            self._link_back(selected[rows, cols], nodes[rows], layer)

    def _link_back(self, sources: np.ndarray, targets: np.ndarray, layer: int) -> None:
        """Add reverse edges from `sources` to `targets`, pruning adjacency lists that overflow."""
        order = np.argsort(sources, kind="stable")
        sources, targets = sources[order], targets[order]
        batch_ids, cols = np.divmod(
            np.arange(len(sources)) - np.searchsorted(sources, sources), 8
        )
        for batch_id in range(batch_ids.max() + 1):
            nodes, rows = np.unique(sources[batch_ids == batch_id], return_inverse=True)
            new_links = np.full((len(nodes), 8), NO_NODE, np.int32)
            new_links[rows, cols[batch_ids == batch_id]] = targets[
                batch_ids == batch_id
            ]
            slots = self._slots(nodes, layer)
            capacity = slots.shape[1]
            links = -np.sort(-np.hstack([self.neighbours[slots], new_links]), axis=1)
            overflow = np.flatnonzero(links[:, capacity] != NO_NODE)
            links[overflow, :capacity] = self._diverse(
                nodes[overflow], links[overflow], capacity
            )
            self.neighbours[slots] = links[:, :capacity]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates, skipping any closer to a selected one than to the node."""
        rows = np.arange(len(nodes))[:, None]
        scores = self._scores(self.directions[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = candidates[rows, order]
        scores = scores[rows, order]
        vectors = self.directions[candidates]
        is_diverse = vectors @ vectors.transpose(0, 2, 1).copy() <= scores[:, None, :]
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1]):
            is_selected[:, i + 1 :] &= (
                is_diverse[:, i, i + 1 :] | ~is_selected[:, i, None]
            )
        top_indices = np.argsort(~is_selected, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        return np.where(is_selected, candidates, NO_NODE)[rows, top_indices]

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.directions.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)


def _compact_nodes(nodes: np.ndarray) -> np.ndarray:
    return -np.sort(-nodes, axis=1)[:, : (nodes != NO_NODE).sum(axis=1).max()]
