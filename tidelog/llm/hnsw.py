"""Hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs (2018). Insertions and searches process vectors in batches, so each
step is a single vectorized operation.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

BLOCK_SIZE = 512

# Sentinel for padding adjacency lists. As an index it reads the last element, which is then masked.
_NO_NODE = -1
_FLOOD_STEP = 8192
_MAX_GATHER_ELEMENTS = 1 << 20


@dataclass
class Graph:
    """An HNSW graph. `layers` holds each layer's adjacency lists, sparsest layer first.

    The vectors arrive in random order, so each layer is simply a prefix of them.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph by connecting each vector to up to `degree` previously inserted ones.

        Each node keeps at most `2 * degree` neighbours.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        graph, num_inserted = cls(vectors, []), 1
        for size in layer_sizes:
            adjacency = np.full((size, 2 * degree), _NO_NODE, np.int32)
            if graph.layers:
                adjacency[:num_inserted] = graph.layers[-1]
            graph.layers.append(adjacency)
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(size, num_inserted + min(num_inserted, BLOCK_SIZE)),
                )
                graph._insert(new_nodes, degree, beam)
                num_inserted += len(new_nodes)
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `beam` approximate nearest neighbours per query and their cosines, unsorted."""
        entry_points = np.zeros(len(queries), np.int32)
        for adjacency in self.layers[:-1]:
            entry_points = self._search(adjacency, queries, entry_points, 1)[0][:, 0]
        return self._search(self.layers[-1], queries, entry_points, beam)

    def flood(
        self, queries: np.ndarray, seeds: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Flood-fill from each query's `seeds` and return a mask of the nodes reached.

        The fill expands only to nodes whose cosine similarity to the query is at least
        `min_cosine`. This finds an entire cluster even if it is much larger than the beam width.
        """
        offsets, neighbours = self._both_ways
        reached, visited = seeds.copy(), seeds.copy()
        num_nodes = seeds.shape[1]
        stack = [np.flatnonzero(seeds)]
        while stack:
            frontier, remaining = np.split(stack.pop(), [_FLOOD_STEP])
            query, node = np.divmod(frontier, num_nodes)
            counts = offsets[node + 1] - offsets[node]
            gather_offsets = np.repeat(
                offsets[node] - (counts.cumsum() - counts), counts
            )
            frontier = (
                np.repeat(query * num_nodes, counts)
                + neighbours[gather_offsets + np.arange(len(gather_offsets))]
            )
            frontier = np.unique(frontier[~visited.ravel()[frontier]])
            visited.ravel()[frontier] = True
            frontier = frontier[
                paired_dot_products(
                    queries, self.vectors, *np.divmod(frontier, num_nodes)
                )
                >= min_cosine
            ]
            reached.ravel()[frontier] = True
            stack += [chunk for chunk in (remaining, frontier) if len(chunk)]
        return reached

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR format: offsets and neighbour indices."""
        adjacency = self.layers[-1]
        num_nodes = len(self.vectors)
        source, slot = np.nonzero(adjacency != _NO_NODE)
        target = adjacency[source, slot].astype(np.int64)
        edges = np.unique(
            np.concatenate([source * num_nodes + target, target * num_nodes + source])
        )
        return (
            np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes),
            edges % num_nodes,
        )

    def _search(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until every node in each query's beam is expanded."""
        active = np.arange(len(queries))
        candidates = np.full((len(queries), beam), _NO_NODE, np.int32)
        candidates[:, 0] = entry_points
        cosines = self._cosines(queries, candidates)
        unexpanded = candidates != _NO_NODE
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = visited[active, entry_points] = True
        while len(active := active[unexpanded[active].any(axis=1)]):
            best = np.where(unexpanded[active], cosines[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = adjacency[candidates[active, best]]
            rows = active[:, None]
            neighbours[visited[rows, neighbours]] = _NO_NODE
            visited[rows, neighbours] = True
            merged_cosines = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = np.argpartition(-merged_cosines, beam - 1, axis=1)[:, :beam]
            top_k += np.arange(len(active))[:, None] * merged_cosines.shape[1]
            cosines[active] = merged_cosines.take(top_k)
            candidates[active] = np.hstack([candidates[active], neighbours]).take(top_k)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != _NO_NODE]
            ).take(top_k)
        return candidates, cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Connect a batch of nodes to the graph and to each other, then add reverse edges."""
        adjacency = self.layers[-1]
        vectors = self.vectors[new_nodes]
        neighbours, cosines = self.nearest(vectors, beam)
        batch_cosines = vectors @ vectors.T
        batch_cosines[np.triu_indices(len(new_nodes))] = -np.inf
        candidates = np.hstack(
            [neighbours, np.where(np.isinf(batch_cosines), _NO_NODE, new_nodes)]
        )
        top_k = np.argpartition(-np.hstack([cosines, batch_cosines]), beam - 1, axis=1)[
            :, :beam
        ]
        adjacency[new_nodes, :degree] = self._diverse(
            new_nodes, np.take_along_axis(candidates, top_k, axis=1), degree
        )

        row, slot = np.nonzero(adjacency[new_nodes] != _NO_NODE)
        source = new_nodes[row]
        target = adjacency[new_nodes[row], slot]
        order = np.lexsort([slot, target])
        nodes, group_starts, group_ids = np.unique(
            target[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - group_starts[group_ids]
        incoming = np.full((len(nodes), degree), _NO_NODE, np.int32)
        within_limit = rank < degree
        incoming[group_ids[within_limit], rank[within_limit]] = source[order][
            within_limit
        ]
        merged = -np.sort(-np.hstack([adjacency[nodes], incoming]), axis=1)
        adjacency[nodes], needs_pruning = (
            merged[:, : 2 * degree],
            merged[:, 2 * degree] != _NO_NODE,
        )
        for chunk in np.array_split(
            np.flatnonzero(needs_pruning), 1 + needs_pruning.sum() // BLOCK_SIZE
        ):
            adjacency[nodes[chunk]] = self._diverse(
                nodes[chunk], merged[chunk], 2 * degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to `max_neighbours` per node with the HNSW neighbour selection heuristic.

        Candidates are considered nearest first, and pruned if they are closer to an already
        selected neighbour than to the node.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(arr, order, axis=1) for arr in (candidates, cosines)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        selected = candidates != _NO_NODE
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(dominates[:, i, i + 1 :] & selected[:, i, None])
        top_k = np.argsort(~selected, axis=1, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(
            np.where(selected, candidates, _NO_NODE), top_k, axis=1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == _NO_NODE] = -np.inf
        return cosines


def paired_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute row-wise dot products of `left[left_indices]` and `right[right_indices]`.

    Pairs are processed in chunks to bound memory usage.
    """
    num_chunks = 1 + len(left_indices) * left.shape[1] // _MAX_GATHER_ELEMENTS
    chunks = zip(
        np.array_split(left_indices, num_chunks),
        np.array_split(right_indices, num_chunks),
    )
    products = [
        np.einsum("ij,ij->i", left[left_idx], right[right_idx])
        for left_idx, right_idx in chunks
    ]
    return np.concatenate(products)
