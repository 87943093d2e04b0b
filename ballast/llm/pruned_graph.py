"""NumPy implementation of a Vamana proximity graph for maximum inner product search.

A graph is stored as a matrix with one adjacency list per row. The node count is the sentinel for an
empty slot. The graph is built on normalized vectors, so that edges do not depend on vector norms, and
can then be searched with the original, unnormalized vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ballast.llm.arrays import is_run_start

# Searches are vectorized over batches of queries, and each search expands a few nodes per step.
_BATCH_SIZE = 128
_EXPANDED_PER_STEP = 4
_MAX_INSERT_BATCH_SIZE = 1024


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points in growing batches. Expects unit vectors in random order.

    For each new point, a greedy search finds candidates, pruning selects up to ``degree`` diverse
    neighbours, and reverse edges are added. A node is pruned again when it exceeds 1.5 times ``degree``
    edges. Finally, each node is linked to the next one so that every node is reachable.
    """
    n, n_inserted = len(points), 1
    graph = np.full((n, degree + degree // 2), n, np.int32)
    while n_inserted < n:
        new_nodes = np.arange(
            n_inserted,
            min(n, n_inserted + min(max(1, n_inserted // 2), _MAX_INSERT_BATCH_SIZE)),
        )
        candidates = beam_search(points, graph, points[new_nodes], beam_width)
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, graph, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    next_nodes = (np.arange(n, dtype=np.int32)[:, None] + 1) % n
    return np.hstack(
        [
            graph,
            np.where((graph == next_nodes).any(axis=1, keepdims=True), n, next_nodes),
        ]
    )


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    entry_nodes: Sequence[int] = (0,),
) -> np.ndarray:
    """Return the best ``beam_width`` visited nodes for each query, in no particular order.

    The search starts from ``entry_nodes``, which must be distinct, and ends once the whole beam is expanded.
    """
    padded = np.vstack([points, np.zeros_like(points[:1])]), np.vstack(
        [graph, np.full_like(graph[:1], len(graph))]
    )
    beam_width, offsets = max(beam_width, _EXPANDED_PER_STEP, len(entry_nodes)), range(
        0, len(queries), _BATCH_SIZE
    )
    return np.vstack(
        [
            _search_batch(
                *padded, queries[i : i + _BATCH_SIZE], beam_width, list(entry_nodes)
            )
            for i in offsets
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is pruned if an already selected neighbour is ``alpha`` times closer to it than the node
    is, because a search can reach the candidate through that neighbour.
    """
    sentinel = len(points)
    selected = np.full((len(nodes), degree), len(points), np.int32)
    for i in range(0, len(nodes), 2 * _BATCH_SIZE):
        node_vectors = points[nodes[i : i + 2 * _BATCH_SIZE], :, None]
        ids = candidates[i : i + 2 * _BATCH_SIZE]
        # For unit vectors, one minus the inner product is half the squared Euclidean distance.
        distances = np.where(
            ids < sentinel,
            1 - (points.take(ids, axis=0, mode="clip") @ node_vectors)[..., 0],
            np.inf,
        )
        order = np.argsort(distances, axis=1)
        ids = np.take_along_axis(ids, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        vectors = points.take(ids, axis=0, mode="clip")
        not_occluded = (
            alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1).copy())
            > distances[:, None, :]
        )
        keep_mask = ids < sentinel
        for rank in range(ids.shape[1] - 1):
            keep_mask[:, rank + 1 :] &= (
                not_occluded[:, rank, rank + 1 :] | ~keep_mask[:, rank, None]
            )
        slots = np.cumsum(keep_mask, axis=1) - 1
        rows, columns = np.nonzero(keep_mask & (slots < degree))
        selected[i + rows, slots[rows, columns]] = ids[rows, columns]
    return selected


def _search_batch(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    entry_nodes: list[int],
) -> np.ndarray:
    sentinel = len(graph) - 1
    visited = np.zeros((len(queries), len(graph)), bool)
    visited[:, [*entry_nodes, sentinel]] = True
    nodes = np.full((len(queries), beam_width), sentinel, np.int32)
    costs = np.full((len(queries), beam_width), np.inf, np.float32)
    nodes[:, : len(entry_nodes)], costs[:, : len(entry_nodes)] = (
        entry_nodes,
        -queries @ points[entry_nodes].T,
    )
    pending = nodes < sentinel
    visited = visited.ravel()
    while len(active := np.flatnonzero(pending.any(axis=1))):
        rows = active[:, None]
        best = np.argpartition(
            np.where(pending[active], costs[active], np.inf),
            _EXPANDED_PER_STEP - 1,
            axis=1,
        )
        best = best[:, :_EXPANDED_PER_STEP]
        expanded = np.where(pending[rows, best], nodes[rows, best], sentinel)
        pending[rows, best] = False
        new_nodes = []
        for neighbours in graph[expanded.T]:
            flat_idx = neighbours + rows * len(graph)
            new_nodes.append(np.where(visited[flat_idx], sentinel, neighbours))
            visited[flat_idx] = True
        # Visited nodes were replaced by the sentinel, so sorting moves them to the end to be trimmed.
        new_nodes = np.sort(np.hstack(new_nodes), axis=1)
        new_nodes = new_nodes[:, : (new_nodes < sentinel).sum(axis=1).max()]
        new_costs = np.where(
            new_nodes < sentinel,
            -(points.take(new_nodes, axis=0) @ queries[active, :, None])[..., 0],
            np.inf,
        )
        merged_costs = np.hstack([costs[active], new_costs])
        top_idx = (
            np.arange(len(active))[:, None],
            np.argpartition(merged_costs, beam_width - 1, axis=1)[:, :beam_width],
        )
        nodes[active], costs[active] = (
            np.hstack([nodes[active], new_nodes])[top_idx],
            merged_costs[top_idx],
        )
        pending[active] = np.hstack([pending[active], new_nodes < sentinel])[top_idx]
    return nodes


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Link each neighbour of the new nodes back to up to ``degree`` of them, nearest first, in place."""
    sentinel, width = len(points), graph.shape[1]
    rows, columns = np.nonzero(graph[new_nodes] < sentinel)
    sources = new_nodes[rows]
    targets = graph[new_nodes[rows], columns]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", points[sources], points[targets]), targets)
    )
    sources, targets, is_group_start = (
        sources[order],
        targets[order],
        is_run_start(targets[order]),
    )
    group_ids = np.cumsum(is_group_start) - 1
    ranks = np.arange(len(targets)) - np.flatnonzero(is_group_start)[group_ids]
    incoming = np.full((group_ids[-1] + 1, degree), sentinel, np.int32)
    incoming[group_ids[ranks < degree], ranks[ranks < degree]] = sources[ranks < degree]

    nodes = targets[is_group_start]
    merged = np.sort(np.hstack([graph[nodes], incoming]), axis=1)
    graph[nodes], overflows = merged[:, :width], merged[:, width] < sentinel
    graph[nodes[overflows], degree:] = sentinel
    graph[nodes[overflows], :degree] = robust_prune(
        points, nodes[overflows], merged[overflows], degree, alpha
    )
