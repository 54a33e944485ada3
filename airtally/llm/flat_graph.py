"""A flat proximity graph over one shard of unit vectors, based on DiskANN (Subramanya et al., 2019).

Each step is vectorised across all nodes or queries, so loops iterate over steps rather than vectors.
An adjacency table has one row per node, padded with -1.
"""

import numpy as np

_RANDOM_EDGES = 4
_QUERY_BATCH_SIZE = 512


def build_graph(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build the graph by pruning each node's nearest candidates, adding reverse edges and pruning again.

    A few random edges are added so that a search can escape a dense cluster of near-duplicates.
    """
    distances = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))
    forward = robust_prune(distances, ~np.eye(len(points), dtype=bool), degree, alpha)
    pruned = robust_prune(distances, _to_undirected(forward), degree, alpha)
    random_neighbours = np.random.default_rng(0).integers(
        len(points), size=(len(points), _RANDOM_EDGES)
    )
    return np.hstack([pruned, random_neighbours])


def robust_prune(
    distances: np.ndarray, candidate_mask: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly keep each node's nearest candidate and drop those `alpha` times closer to it than to the node."""
    nodes = np.arange(len(distances))
    candidate_distances = np.where(candidate_mask, distances, np.inf)
    candidates = _smallest_k_indices(candidate_distances, 3 * degree)
    candidate_distances = np.take_along_axis(candidate_distances, candidates, axis=1)
    adjacency = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        nearest = candidate_distances.argmin(axis=1)
        selected = candidates[nodes, nearest]
        adjacency[:, slot] = np.where(
            np.isfinite(candidate_distances[nodes, nearest]), selected, -1
        )
        candidate_distances[
            alpha * distances[selected[:, None], candidates] <= candidate_distances
        ] = np.inf
        candidate_distances[nodes, nearest] = np.inf
    return adjacency


def build_adjacency_table(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build an adjacency table for `n_nodes` nodes, deduplicating edges that occur in several graphs."""
    edges = np.zeros((n_nodes, n_nodes), bool)
    edges[sources, targets] = True
    sources, targets = np.divmod(np.flatnonzero(edges), n_nodes)
    degrees = np.bincount(sources, minlength=n_nodes)
    adjacency = np.full((n_nodes, degrees.max()), -1)
    adjacency[np.arange(degrees.max()) < degrees[:, None]] = targets
    return adjacency


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray | None,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a mask of the points found in range of each query. If `queries` is None, query every point.

    A greedy search with `beam` candidates starts at the medoid and, for self-queries, at the point itself.
    The results are then expanded through their neighbours until no new point is found in range.
    """
    medoid = (points @ points.mean(axis=0)).argmax()
    entry_points = np.full(
        (len(points if queries is None else queries), 2), [medoid, -1]
    )
    if queries is None:
        queries, entry_points[:, 1] = points, np.arange(len(points))
    edges = _to_undirected(adjacency).astype(np.float32)
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        matches = (
            _greedy_search(points, adjacency, queries[batch], entry_points[batch], beam)
            >= min_cosine
        )
        results.append(
            _expand_range(points, edges, queries[batch], matches, min_cosine)
        )
    return np.vstack(results)


def _greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's cosine similarity to the points it visited, with NaN for unvisited points."""
    # The extra first column is a sentinel for the -1 padding and counts as visited.
    similarities = np.full((len(queries), len(points) + 1), np.nan, np.float32)
    similarities[:, 0] = -np.inf
    active = np.arange(len(queries))
    neighbours = entry_points
    candidates, expanded = np.empty((len(queries), 0), int), np.empty(
        (len(queries), 0), bool
    )
    # Use `take` with flat indices, which is faster than indexing by row and column.
    while len(active):
        row_offsets = active[:, None] * similarities.shape[1] + 1
        is_new = np.isnan(similarities.take(row_offsets + neighbours))
        new_indices = np.flatnonzero(is_new)
        query_ids = active.take(new_indices // neighbours.shape[1])
        point_ids = neighbours.take(new_indices)
        similarities[query_ids, point_ids + 1] = np.einsum(
            "ij,ij->i", queries.take(query_ids, axis=0), points.take(point_ids, axis=0)
        )
        candidates, expanded = np.hstack(
            [candidates, np.where(is_new, neighbours, -1)]
        ), np.hstack([expanded, ~is_new])
        cosines = similarities.take(row_offsets + candidates)
        top_k = (
            _smallest_k_indices(-cosines, beam)
            + np.arange(len(active))[:, None] * candidates.shape[1]
        )
        is_active = ~expanded.take(top_k).all(axis=1)
        active = active[is_active]
        candidates, expanded, cosines = (
            table.take(top_k[is_active]) for table in (candidates, expanded, cosines)
        )
        to_expand = np.arange(len(active)), np.where(expanded, -np.inf, cosines).argmax(
            axis=1
        )
        expanded[to_expand] = True
        neighbours = adjacency.take(candidates[to_expand], axis=0)
    return similarities[:, 1:]


def _expand_range(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    matches: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    active = np.arange(len(queries))
    frontier = matches
    while (is_active := frontier.any(axis=1)).any():
        active = active[is_active]
        frontier = frontier[is_active]
        in_frontier = frontier.any(axis=0)
        frontier = (
            frontier[:, in_frontier].astype(np.float32) @ edges[in_frontier] > 0
        ) & ~matches[active]
        reached = frontier.any(axis=0)
        frontier[:, reached] &= queries[active] @ points[reached].T >= min_cosine
        matches[active] |= frontier
    return matches


def _to_undirected(adjacency: np.ndarray) -> np.ndarray:
    """Convert an adjacency table to a symmetric boolean matrix without self-loops."""
    edges = np.zeros((len(adjacency), len(adjacency) + 1), bool)
    np.put_along_axis(edges, adjacency, True, axis=1)
    return (edges[:, :-1] | edges[:, :-1].T) & ~np.eye(len(adjacency), dtype=bool)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values in each row."""
    k = min(k, values.shape[1])
    return np.argpartition(values, k - 1, axis=1)[:, :k]
