"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors (Malkov and Yashunin, 2018).

Vectors are expected in random order, and each layer holds the first ``1 / DEGREE`` of the layer below. Insertions
and queries are batched, with one expansion per search per step, so that the work is vectorized.
"""

import numpy as np

# Number of links per layer for a new node. The base layer allows twice as many.
DEGREE = 16
EF_CONSTRUCTION = 48

_SEARCHES_PER_BATCH = 512
_CELLS_PER_BATCH = 2**21
_NO_NODE = -1


class HnswGraph:
    """HNSW index over ``unit_vectors``, built by insertion unless ``links`` (one adjacency row per node) is given."""

    def __init__(self, unit_vectors: np.ndarray, links: np.ndarray | None = None):
        self._units = unit_vectors.astype(np.float32)
        self._at_once = max(
            min(
                _SEARCHES_PER_BATCH,
                _CELLS_PER_BATCH // (2 * DEGREE * unit_vectors.shape[1]),
            ),
            1,
        )
        layer_sizes = [len(unit_vectors)]
        while layer_sizes[-1] > DEGREE:
            layer_sizes.append(-(-layer_sizes[-1] // DEGREE))
        self.links = (
            np.full(
                (len(unit_vectors), DEGREE * (len(layer_sizes) + 1)), _NO_NODE, np.int32
            )
            if links is None
            else links
        )
        layer_links = np.hsplit(
            self.links, range(2 * DEGREE, self.links.shape[1], DEGREE)
        )
        self._layers = [layer[:size] for layer, size in zip(layer_links, layer_sizes)]

        n_inserted = 1
        while links is None and n_inserted < len(unit_vectors):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the existing graph.
            layer_end = min(size for size in layer_sizes if size > n_inserted)
            end = min(n_inserted + min(-(-n_inserted // 3), self._at_once), layer_end)
            self._insert(np.arange(n_inserted, end))
            n_inserted = end

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest neighbours per query and their cosines; empty slots score -inf."""
        results = []
        for start in range(0, len(queries), self._at_once):
            batch = queries[start : start + self._at_once].astype(np.float32)
            entry_points = np.zeros(len(batch), np.int32)
            for layer in reversed(self._layers[1:]):
                entry_points = self._walk(batch, entry_points, layer, 1)[0][:, 0]
            results.append(self._walk(batch, entry_points, self._layers[0], beam_width))
        nodes, cosines = zip(*results)
        return np.vstack(nodes), np.vstack(cosines)

    def _walk(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ):
        """Run beam search in one layer, expanding each query's best unexpanded node until none remain in its beam."""
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, 0] = entry_points, np.einsum(
            "ij,ij->i", queries, self._units[entry_points]
        )
        unexpanded = cosines.copy()
        active = np.arange(len(queries))
        # The last column is a sentinel for ``_NO_NODE``.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, _NO_NODE] = True
        while True:
            best_idx = unexpanded[active].argmax(axis=1)
            has_unexpanded = unexpanded[active, best_idx] > -np.inf
            active = active[has_unexpanded]
            best_idx = best_idx[has_unexpanded]
            if not len(active):
                return np.where(cosines > -np.inf, nodes, _NO_NODE), cosines
            unexpanded[active, best_idx] = -np.inf
            neighbours = layer[nodes[active, best_idx]]
            is_unvisited = ~visited[active[:, None], neighbours]
            query_idx = np.repeat(active, is_unvisited.sum(axis=1))
            node_idx = neighbours[is_unvisited]
            visited[query_idx, node_idx] = True
            neighbour_cosines = np.full(neighbours.shape, -np.inf, np.float32)
            neighbour_cosines[is_unvisited] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx, axis=0),
                self._units.take(node_idx, axis=0),
            )

            top_idx = np.argpartition(
                -np.hstack([cosines[active], neighbour_cosines]), beam_width - 1, axis=1
            )[:, :beam_width]
            top_idx = top_idx + np.arange(len(active))[:, None] * (
                beam_width + neighbours.shape[1]
            )
            for state, new_values in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (unexpanded, neighbour_cosines),
            ):
                state[active] = np.hstack([state[active], new_values]).take(top_idx)

    def _insert(self, new_nodes: np.ndarray) -> None:
        entry_points = np.zeros(len(new_nodes), np.int32)
        for layer in reversed(self._layers):
            in_layer = new_nodes[0] < len(layer)
            nodes, cosines = self._walk(
                self._units[new_nodes],
                entry_points,
                layer,
                EF_CONSTRUCTION if in_layer else 1,
            )
            entry_points = nodes[np.arange(len(new_nodes)), cosines.argmax(axis=1)]
            if in_layer:
                layer[new_nodes, :DEGREE] = self._diverse(new_nodes, nodes, DEGREE)
                self._link_back(new_nodes, layer)

    def _link_back(self, new_nodes: np.ndarray, layer: np.ndarray) -> None:
        """Add reverse links to the new nodes. Neighbours over the maximum degree reselect from old and new links."""
        source, slot = np.nonzero(layer[new_nodes] != _NO_NODE)
        target = layer[new_nodes[source], slot]
        max_degree = layer.shape[1]
        order = np.lexsort((slot, target))
        targets, first_idx, row_idx = np.unique(
            target[order], return_index=True, return_inverse=True
        )
        incoming_rank = np.arange(len(order)) - first_idx[row_idx]
        within_limit = incoming_rank < max_degree
        incoming = np.full(
            (len(targets), incoming_rank[within_limit].max() + 1), _NO_NODE, np.int32
        )
        incoming[row_idx[within_limit], incoming_rank[within_limit]] = new_nodes[
            source[order][within_limit]
        ]

        candidates = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
        layer[targets], needs_pruning = (
            candidates[:, :max_degree],
            candidates[:, max_degree] != _NO_NODE,
        )
        layer[targets[needs_pruning]] = self._diverse(
            targets[needs_pruning], candidates[needs_pruning], max_degree
        )

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select candidates closer to the base node than to any selected neighbour, then fill up with the nearest."""
        links = np.empty((len(base_nodes), max_degree), np.int32)
        n_candidates = candidates.shape[1]
        batch_size = max(
            _CELLS_PER_BATCH
            // (n_candidates * max(n_candidates, self._units.shape[1])),
            1,
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(base_nodes), batch_size)
        ):
            cosines = np.einsum(
                "ijk,ik->ij",
                self._units[candidates[batch]],
                self._units[base_nodes[batch]],
            )
            cosines[candidates[batch] == _NO_NODE] = -np.inf
            order = np.argsort(-cosines, axis=1)
            nodes = np.take_along_axis(candidates[batch], order, 1)
            cosines = np.take_along_axis(cosines, order, 1)
            vectors = self._units[nodes]
            dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
            is_dominated = nodes == _NO_NODE
            for rank in range(n_candidates - 1):
                is_dominated[:, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~is_dominated[:, [rank]]
                )
            links[batch] = np.take_along_axis(
                nodes,
                np.argsort(is_dominated, axis=1, kind="stable")[:, :max_degree],
                1,
            )
        return links
