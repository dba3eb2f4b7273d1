"""A proximity graph over one shard of unit vectors, with batched construction and search.

Each vector is inserted by searching for it from the medoid and robustly pruning the visited nodes
(Subramanya et al., "DiskANN", 2019). Range search continues from the greedy search results,
expanding in-range nodes until the frontier is empty.
"""

from __future__ import annotations

import numpy as np

from dialtally.llm.arrays import ranges

# A candidate is pruned if a selected neighbour is closer to it than the node is, by this factor.
ALPHA = 1.2

# A beam entry packs, from high bits to low: distance, node index, and a one-bit expanded flag.
_NO_ENTRY, _NODE_BITS = 2**63 - 1, 2**32 - 1
_PAIR_BATCH_SIZE = 2**12


class FlatGraph:
    """A single-layer graph. ``neighbours`` has one row per vector, padded with ``size``."""

    def __init__(self, points: np.ndarray, neighbours: np.ndarray):
        self.size = len(points)
        self.neighbours = neighbours
        self.medoid = int((points @ points.sum(axis=0)).argmax())
        self._points = np.pad(points.astype(np.float32), ((0, 1), (0, 0)))

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> FlatGraph:
        """Build the graph, inserting vectors in batches kept small relative to its current size."""
        graph = cls(points, np.full((len(points), degree), len(points)))
        order = np.random.default_rng(0).permutation(
            np.delete(np.arange(graph.size), graph.medoid)
        )
        n_inserted = 0
        while n_inserted < len(order):
            batch = order[
                n_inserted : n_inserted + min(n_inserted + 1, graph.size // 8 + 1)
            ]
            graph._insert(batch, beam)
            n_inserted += len(batch)
        return graph

    def greedy_search(
        self, queries: np.ndarray, beam: int, extra_seeds: np.ndarray | None = None
    ) -> np.ndarray:
        """Search best-first from the medoid and return a padded row of expanded nodes per query."""
        queries = queries.astype(np.float32)
        seen = np.zeros((len(queries), self.size + 1), bool)
        seen[:, self.size] = True
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam), _NO_ENTRY)
        candidates = np.full((len(queries), 2), [self.medoid, self.size])
        visited = []
        if extra_seeds is not None:
            candidates[:, 1] = np.where(
                extra_seeds == self.medoid, self.size, extra_seeds
            )
        while len(active):
            flat_idx = active[:, None] * (self.size + 1) + candidates
            cosines = (self._points.take(candidates, 0) @ queries[active, :, None])[
                :, :, 0
            ]
            entries = ((1 - cosines) * 2**28).astype(np.int64) << 32 | candidates << 1
            entries[seen.take(flat_idx)] = _NO_ENTRY
            seen.put(flat_idx, True)
            beams = np.sort(np.hstack([beams, entries]), axis=1)[:, :beam]

            best = np.arange(len(active)), (beams & 1).argmin(axis=1)
            selected = beams[best]
            beams[best] = selected | 1
            unexpanded = selected & 1 == 0
            active = active[unexpanded]
            beams = beams[unexpanded]
            nodes = (selected[unexpanded] & _NODE_BITS) >> 1
            candidates = self.neighbours[nodes]
            visited.append(np.full(len(queries), self.size))
            visited[-1][active] = nodes
        return np.column_stack(visited)

    def range_search(
        self, queries: np.ndarray | None, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of queries with in-range matches, and a mask of each one's matches.

        If ``queries`` is None, the graph's vectors are the queries, each also seeded at its own
        node. In-range edges are treated as undirected so all nodes of a dense cluster are reachable.
        """
        is_self_search = queries is None
        queries = self._points[:-1] if is_self_search else queries.astype(np.float32)
        visited = self.greedy_search(
            queries, beam, np.arange(self.size) if is_self_search else None
        )
        query_idx, cols = np.nonzero(visited < self.size)
        nodes = visited[query_idx, cols]
        is_match = self._cosines(queries, query_idx, nodes) >= min_cosine
        if is_self_search:
            is_match &= query_idx != nodes
        matched_queries, rows = np.unique(query_idx[is_match], return_inverse=True)

        adjacency = np.zeros((self.size, self.size + 1), np.float32)
        np.put_along_axis(adjacency, self.neighbours, 1, axis=1)
        adjacency = adjacency[:, :-1]
        matches = np.zeros((len(matched_queries), self.size), bool)
        matches[rows, nodes[is_match]] = True
        seen = matches.copy()
        frontier = matches.astype(np.float32)
        while frontier.any():
            rows, nodes = np.nonzero(
                (frontier @ adjacency + frontier @ adjacency.T > 0) & ~seen
            )
            seen[rows, nodes] = True
            frontier[:] = 0
            frontier[rows, nodes] = (
                self._cosines(queries, matched_queries[rows], nodes) >= min_cosine
            )
            matches |= frontier > 0
        return matched_queries, matches

    def robust_prune(
        self, nodes: np.ndarray, candidates: np.ndarray, most: int
    ) -> np.ndarray:
        """Select each node's nearest candidate and prune those it occludes, up to ``most`` times."""
        vectors = self._points.take(candidates, 0)
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - (vectors @ self._points[nodes, :, None])[:, :, 0]
        scaled_pairwise = ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
        distances[(candidates == self.size) | (candidates == nodes[:, None])] = np.inf
        row_idx = np.arange(len(nodes))
        selected = np.full_like(self.neighbours[nodes], self.size)
        for col in range(most):
            best = row_idx, distances.argmin(axis=1)
            selected[:, col] = np.where(
                distances[best] < np.inf, candidates[best], self.size
            )
            distances[scaled_pairwise[best] <= distances] = np.inf
            distances[best] = np.inf
        return selected

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        degree = self.neighbours.shape[1]
        # Prune below the maximum degree so some reverse edges fit before the next pruning.
        pruned_degree = degree - degree // 3
        visited = self.greedy_search(self._points[batch], beam)
        self.neighbours[batch] = self.robust_prune(batch, visited, pruned_degree)

        sources, cols = np.nonzero(self.neighbours[batch] < self.size)
        targets, target_idx = np.unique(
            self.neighbours[batch[sources], cols], return_inverse=True
        )
        reverse_edges = build_padded_lists(
            target_idx, batch[sources], len(targets), self.size
        )[:, :degree]
        merged = np.sort(np.hstack([self.neighbours[targets], reverse_edges]), axis=1)
        self.neighbours[targets] = merged[:, :degree]
        overflow = merged[:, degree] < self.size
        self.neighbours[targets[overflow]] = self.robust_prune(
            targets[overflow], merged[overflow], pruned_degree
        )

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            cosines[batch] = np.einsum(
                "pd,pd->p", queries[query_idx[batch]], self._points[nodes[batch]]
            )
        return cosines


def build_padded_lists(
    row_idx: np.ndarray, values: np.ndarray, n_rows: int, padding: int
) -> np.ndarray:
    """Group ``values`` by ``row_idx`` into a right-padded matrix with ``n_rows`` rows."""
    sizes = np.bincount(row_idx, minlength=n_rows)
    padded = np.full((n_rows, sizes.max(initial=1)), padding)
    padded.put(
        ranges(np.arange(n_rows) * padded.shape[1], sizes),
        values[row_idx.argsort(stable=True)],
    )
    return padded
