"""A hierarchical navigable small-world (HNSW) index for one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches are batched so that each step takes a
few vectorized operations, and nodes are inserted in small batches for the same reason.

Nodes are numbered from the highest level down, so each layer holds a prefix of the node ids and
node 0 is the entry point. A layer is a matrix with one row of neighbours per node, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from reelmill.llm.arrays import expand_ranges, find_run_offsets

NO_NODE = -1

# Maximum number of searches in one vectorized batch.
_SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: the nodes' unit vectors and per-layer adjacency lists, bottom layer first."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, unit_vectors: np.ndarray, links: int, effort: int, seed: int
    ) -> "Graph":
        """Build a graph from randomly ordered unit vectors, keeping `effort` candidates per node."""
        samples = np.random.default_rng(seed).geometric(
            1 - 1 / links, len(unit_vectors)
        )
        levels = np.sort(samples)[::-1] - 1
        layer_sizes = [int((levels >= level).sum()) for level in range(levels[0] + 1)]
        neighbours = np.full(
            links * (layer_sizes[0] + sum(layer_sizes)), NO_NODE, np.int32
        )
        graph = cls.from_flat(unit_vectors, neighbours, layer_sizes)
        start = 1
        while start < len(unit_vectors):
            # Nodes in the same batch cannot find each other, so keep it small relative to the graph.
            stop = min(
                start + min(max(start // 8, 1), _SEARCH_BATCH_SIZE),
                layer_sizes[levels[start]],
            )
            graph._insert(np.arange(start, stop), levels[start], links, effort)
            start = stop
        return graph

    @classmethod
    def from_flat(
        cls, unit_vectors: np.ndarray, neighbours: np.ndarray, layer_sizes: list[int]
    ) -> "Graph":
        """Rebuild a graph from `flat` output. The bottom layer has twice as many links per node."""
        links = len(neighbours) // (layer_sizes[0] + sum(layer_sizes))
        parts = np.split(
            neighbours, links * (layer_sizes[0] + np.cumsum(layer_sizes)[:-1])
        )
        layers = [part.reshape(size, -1) for part, size in zip(parts, layer_sizes)]
        return cls(unit_vectors.astype(np.float32), layers)

    def flat(self) -> tuple[np.ndarray, list[int]]:
        """Return all links as one flat array, and the number of nodes in each layer."""
        return np.concatenate([layer.ravel() for layer in self.layers]), list(
            map(len, self.layers)
        )

    def search(self, queries: np.ndarray, count: int, effort: int) -> np.ndarray:
        """Return `count` approximate nearest neighbours per unit vector, padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE].astype(np.float32)
            candidates = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                candidates = self._explore(layer, batch, candidates, 1)
            candidates = self._explore(
                self.layers[0], batch, candidates, max(count, effort)
            )
            results.append(self._ranked(batch, candidates)[0][:, :count])
        return np.concatenate(results)

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, links: int, effort: int
    ) -> None:
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            beam_width = max(effort, links) if level <= top_level else 1
            candidates = self._explore(
                layer, self.units[new_nodes], candidates, beam_width
            )
            if level <= top_level:
                layer[new_nodes, :links] = self._diverse(new_nodes, candidates, links)
                self._link_back(layer, new_nodes, links)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf, np.float32)
        is_valid = nodes != NO_NODE
        repeated_queries = np.repeat(queries, is_valid.sum(axis=1), axis=0)
        scores[is_valid] = np.einsum(
            "ij,ij->i", repeated_queries, self.units.take(nodes[is_valid], axis=0)
        )
        return scores

    def _ranked(
        self, queries: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self._similarities(queries, nodes)
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search, expanding each query's best unexpanded node until its beam has none."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._similarities(queries, nodes)
        unexpanded = nodes != NO_NODE
        # NO_NODE (-1) indexes the extra last column.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, 1)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = np.where(unexpanded[active], scores[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            merged_scores = np.hstack(
                [scores[active], self._similarities(queries[active], neighbours)]
            )
            top_indices = np.argpartition(-merged_scores, beam_width - 1, axis=1)[
                :, :beam_width
            ]
            top_indices += np.arange(len(active))[:, None] * merged_scores.shape[1]
            scores[active] = merged_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != NO_NODE]
            ).take(top_indices)
        return nodes

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the base node than to any already selected."""
        candidates, scores = self._ranked(self.units[base_nodes], candidates)
        vectors = self.units[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~pruned[:, rank, None]
            )
        order = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, order, 1)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, links: int) -> None:
        """Add reverse links to the new nodes, pruning neighbour lists that exceed the maximum degree."""
        rows, slots = np.nonzero(layer[new_nodes, :links] != NO_NODE)
        order = np.argsort(layer[new_nodes[rows], slots], kind="stable")
        sources = new_nodes[rows[order]]
        targets = layer[new_nodes[rows], slots][order]
        incoming_counts = np.diff(find_run_offsets(targets))
        _, ranks = expand_ranges(np.zeros_like(incoming_counts), incoming_counts)
        # Process at most `links` incoming links per node at a time to bound the array sizes.
        for start in range(0, incoming_counts.max(initial=0), links):
            in_batch = (ranks >= start) & (ranks < start + links)
            base_nodes, inverse = np.unique(targets[in_batch], return_inverse=True)
            incoming = np.full(
                (len(base_nodes), ranks[in_batch].max() - start + 1), NO_NODE, np.int32
            )
            incoming[inverse, ranks[in_batch] - start] = sources[in_batch]
            merged = -np.sort(-np.hstack([layer[base_nodes], incoming]), axis=1)
            max_degree = layer.shape[1]
            overflows = merged[:, max_degree] != NO_NODE
            merged[overflows, :max_degree] = self._diverse(
                base_nodes[overflows], merged[overflows], max_degree
            )
            layer[base_nodes] = merged[:, :max_degree]
