"""Hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Inserts and queries are batched so that each
step takes only a few vectorized operations. Vectors must be in random order, because layer l
holds the first n / degree ** l of them.
"""

from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


def _top_k(scores: np.ndarray, k: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top `k` scores, descending, and the corresponding entries of `arrays`."""
    indices = np.argsort(-scores, axis=1)[:, :k]
    return [np.take_along_axis(array, indices, axis=1) for array in (scores, *arrays)]


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: unit vectors and one array of adjacency lists per layer, base layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int = 12, beam_width: int = 32
    ) -> "Graph":
        """Build the graph, inserting in batches that are small relative to its current size."""
        sizes = [len(vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            vectors,
            [np.full(shape, _NO_NODE, np.int32) for shape in zip(sizes, widths)],
        )
        n_inserted = 1
        for level, size in reversed(list(enumerate(sizes))):
            while n_inserted < size:
                end = min(size, n_inserted + min(n_inserted // 2 + 1, _BATCH_SIZE))
                graph._insert(np.arange(n_inserted, end), level, degree, beam_width)
                n_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cosines and ids of the top `beam_width` nodes found per query in a small batch."""
        entry_points = self._descend(queries, 0)
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def within(self, queries: np.ndarray, min_cosine: float, beam_width: int):
        """Yield batches of query indices and node ids for hits scoring at least `min_cosine`."""
        for start in range(0, len(queries), _BATCH_SIZE):
            cosines, nodes = self.search(
                queries[start : start + _BATCH_SIZE], beam_width
            )
            rows, columns = np.nonzero(cosines >= min_cosine)
            yield start + rows, nodes[rows, columns]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, cosines)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above `level` to find each query's entry point."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:level:-1]:
            _, entry_points = self._search_layer(layer, queries, entry_points, 1)
        return entry_points

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, : entry_points.shape[1]] = self._cosines(queries, entry_points)
        is_open = nodes != _NO_NODE
        # The extra last column receives the writes for `_NO_NODE` padding (index -1).
        visited = np.zeros((len(queries), len(layer) + 1), np.uint8)
        np.put_along_axis(visited, nodes, 1, axis=1)
        while (active := np.flatnonzero(is_open.any(axis=1))).size:
            rows = active[:, None]
            to_expand = np.argsort(~is_open[active], axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            neighbours = np.where(
                is_open[rows, to_expand][:, :, None],
                layer[nodes[rows, to_expand]],
                _NO_NODE,
            )
            neighbours = neighbours.reshape(len(active), -1)
            is_open[rows, to_expand] = False
            # Deduplicate neighbours shared by expanded nodes: keep the slot whose tag was written last.
            is_new = visited[rows, neighbours] == 0
            visited[rows, neighbours] = slot_tags = np.arange(
                1, neighbours.shape[1] + 1
            )
            neighbours[~is_new | (visited[rows, neighbours] != slot_tags)] = _NO_NODE
            cosines[active], nodes[active], is_open[active] = _top_k(
                np.hstack(
                    [cosines[active], self._cosines(queries[active], neighbours)]
                ),
                beam_width,
                np.hstack([nodes[active], neighbours]),
                np.hstack([is_open[active], neighbours != _NO_NODE]),
            )
        return cosines, nodes

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select `k` neighbours, preferring those closer to the node than to any already selected.

        This heuristic preserves edges that lead out of a dense cluster of near-duplicates.
        """
        cosines, candidates = _top_k(
            self._cosines(self.vectors[nodes], candidates), 3 * k, candidates
        )
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1).copy() >= cosines[:, None, :]
        is_occluded = candidates == _NO_NODE
        for i in range(candidates.shape[1] - 1):
            remaining = slice(i + 1, None)
            is_occluded[:, remaining] |= (
                occludes[:, i, remaining] & ~is_occluded[:, i, None]
            )
        order = np.argsort(is_occluded, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, axis=1)

    def _insert(
        self, nodes: np.ndarray, level: int, degree: int, beam_width: int
    ) -> None:
        queries = self.vectors[nodes]
        batch_cosines = queries @ queries.T
        np.fill_diagonal(batch_cosines, -np.inf)
        _, batch_neighbours = _top_k(
            batch_cosines,
            min(degree, len(nodes) - 1),
            np.broadcast_to(nodes, batch_cosines.shape),
        )
        entry_points = self._descend(queries, level)
        for layer in self.layers[level::-1]:
            _, entry_points = self._search_layer(
                layer, queries, entry_points, beam_width
            )
            neighbours = self._diverse(
                nodes, np.hstack([entry_points, batch_neighbours]), degree
            )
            layer[nodes, :degree] = neighbours
            self._link_back(layer, np.repeat(nodes, degree), neighbours.ravel())

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, reselecting neighbours when a list is full."""
        needs_edge = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[needs_edge]
        targets = targets[needs_edge]
        while targets.size:
            unique_targets, first_indices = np.unique(targets, return_index=True)
            degrees = (layer[unique_targets] != _NO_NODE).sum(axis=1)
            has_capacity = degrees < layer.shape[1]
            layer[unique_targets[has_capacity], degrees[has_capacity]] = sources[
                first_indices[has_capacity]
            ]
            full_nodes = unique_targets[~has_capacity]
            overflow = sources[first_indices[~has_capacity], None]
            for start in range(0, len(full_nodes), _BATCH_SIZE):
                batch = slice(start, start + _BATCH_SIZE)
                candidates = np.hstack([layer[full_nodes[batch]], overflow[batch]])
                layer[full_nodes[batch]] = self._diverse(
                    full_nodes[batch], candidates, layer.shape[1]
                )
            sources = np.delete(sources, first_indices)
            targets = np.delete(targets, first_indices)
