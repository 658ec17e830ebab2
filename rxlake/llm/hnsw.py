"""A hierarchical navigable small-world graph for inner products (Malkov and Yashunin, 2018).

Nodes are in random order, and each layer holds the first ``1 / degree`` of the layer below. The
graph is therefore stored as one flat adjacency array with a fixed number of slots per node and
layer. Unused slots are padded with self-loops. Searches and insertions run in batches so that they
can be vectorized with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rxlake.llm.batches import position_in_run, flag_run_starts

_LOCKSTEP_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class HnswConfig:
    """HNSW build and search parameters.

    ``degree`` is the number of links per node, doubled in the bottom layer. ``build_beam`` and
    ``search_beam`` are the candidate list sizes (``efConstruction`` and ``ef`` in the paper).
    """

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 128

    def __post_init__(self):
        if self.degree < 2 or min(self.build_beam, self.search_beam) < 1:
            raise ValueError("a graph needs a degree of 2 or more and positive beams")

    def layers(self, n_nodes: int) -> list[tuple[int, int]]:
        """Return (node count, slots per node) for each layer, from the bottom up.

        The bottom layer reserves one slot per node for the ring that keeps the graph connected.
        """
        layers = [(n_nodes, 2 * self.degree + 1)]
        while (n_nodes := n_nodes // self.degree) > 1:
            layers.append((n_nodes, self.degree))
        return layers


class HnswGraph:
    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray, config: HnswConfig):
        self.vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.neighbours, self.shape = neighbours, config
        layer_shapes = config.layers(len(vectors))
        flat_layers = np.split(
            neighbours,
            np.cumsum([n_nodes * n_slots for n_nodes, n_slots in layer_shapes]),
        )
        self.layers = [
            layer.reshape(shape) for layer, shape in zip(flat_layers, layer_shapes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, config: HnswConfig) -> HnswGraph:
        """Build the graph, adding a ring through the bottom layer so every node is reachable."""
        self_loops = [
            np.arange(n_nodes).repeat(n_slots)
            for n_nodes, n_slots in config.layers(len(vectors))
        ]
        graph = cls(vectors, np.concatenate(self_loops).astype(np.int32), config)
        for level in reversed(range(len(graph.layers))):
            n_inserted, n_nodes = 1, len(graph.layers[level])
            while n_inserted < n_nodes:
                batch = np.arange(
                    n_inserted,
                    min(
                        n_nodes,
                        n_inserted + min(_LOCKSTEP_BATCH_SIZE, 1 + n_inserted // 8),
                    ),
                )
                graph._insert(level, batch)
                n_inserted += len(batch)
        graph.layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the approximate top ``k`` nodes per query, best first, or all nodes if fewer exist."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        beam = min(max(k, self.shape.search_beam), len(self.vectors))
        batches = np.split(
            queries, range(_LOCKSTEP_BATCH_SIZE, len(queries), _LOCKSTEP_BATCH_SIZE)
        )
        results = [
            self._beam_search(0, batch, self._descend(0, batch), beam)[0]
            for batch in batches
        ]
        return np.concatenate(results)[:, :k]

    def _descend(
        self, level: int, queries: np.ndarray, known: float = np.inf
    ) -> np.ndarray:
        """Find entry points for a level by searching upper layers with at most ``known`` nodes."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in reversed(range(level + 1, len(self.layers))):
            if len(self.layers[upper_level]) <= known:
                entry_points = self._beam_search(upper_level, queries, entry_points, 1)[
                    0
                ][:, 0]
        return entry_points

    def _beam_search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top nodes and their scores, best first. Unused slots score ``-inf``."""
        links = self.layers[level]
        query_indices = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links)), bool)
        nodes = np.zeros((len(queries), beam), np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        visited[query_indices, entry_points] = True
        nodes[:, 0], scores[:, 0] = entry_points, np.vecdot(
            queries, self.vectors[entry_points]
        )
        frontier_scores = scores.copy()

        while len(active := np.flatnonzero(frontier_scores.max(axis=1) > -np.inf)):
            rows = active[:, None]
            to_expand = top_k_indices(frontier_scores[active], _EXPANSIONS_PER_STEP)
            candidates = np.sort(links[nodes[rows, to_expand]].reshape(len(active), -1))
            frontier_scores[rows, to_expand] = -np.inf
            unvisited = ~visited[rows, candidates]
            unvisited[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            visited[rows, candidates] = True

            candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
            repeated_queries = np.repeat(queries[active], unvisited.sum(axis=1), axis=0)
            candidate_scores[unvisited] = np.vecdot(
                repeated_queries, self.vectors.take(candidates[unvisited], axis=0)
            )
            top_indices = top_k_indices(
                np.hstack([scores[active], candidate_scores]), beam
            )
            for current, new in (
                (nodes, candidates),
                (scores, candidate_scores),
                (frontier_scores, candidate_scores),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), top_indices, axis=1
                )
        return _sort_by_score(nodes, scores)

    def _insert(self, level: int, batch: np.ndarray) -> None:
        degree = self.shape.degree
        queries = self.vectors[batch]
        links = self.layers[level][:, : degree if level else 2 * degree]
        entry_points = self._descend(level, queries, known=batch[0])
        nearest, scores = self._beam_search(
            level, queries, entry_points, self.shape.build_beam
        )
        neighbours = self._select(
            batch, np.where(scores > -np.inf, nearest, batch[:, None]), degree
        )
        links[batch, : neighbours.shape[1]] = neighbours

        rows, columns = np.nonzero(neighbours != batch[:, None])
        order = np.lexsort([columns, neighbours[rows, columns]])
        sources = batch[rows[order]]
        targets = neighbours[rows, columns][order]
        is_run_start = flag_run_starts(targets)
        positions = position_in_run(is_run_start)
        unique_targets = targets[is_run_start]
        reverse_links = np.repeat(unique_targets[:, None], positions.max() + 1, axis=1)
        reverse_links[np.cumsum(is_run_start) - 1, positions] = sources
        candidates = np.hstack(
            [links[unique_targets], reverse_links[:, : links.shape[1]]]
        )
        for start in range(0, len(unique_targets), _LOCKSTEP_BATCH_SIZE):
            block = slice(start, start + _LOCKSTEP_BATCH_SIZE)
            links[unique_targets[block]] = self._select(
                unique_targets[block], candidates[block], links.shape[1]
            )

    def _select(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select up to ``k`` neighbours per base node using the HNSW diversity heuristic.

        Prefer candidates closer to the base node than to any higher-scoring preferred candidate.
        """
        scores = np.vecdot(self.vectors[candidates], self.vectors[base_nodes][:, None])
        scores[candidates == base_nodes[:, None]] = -np.inf
        candidates, scores = _sort_by_score(candidates, scores)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        preferred = scores > -np.inf
        for rank in range(candidates.shape[1]):
            dominated = dominates[:, rank, rank + 1 :] & preferred[:, rank, None]
            preferred[:, rank + 1 :] &= ~dominated
        order = np.argsort(~preferred, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, axis=1)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in no particular order."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _sort_by_score(
    nodes: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
