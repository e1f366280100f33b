"""A flat proximity graph over one shard of unit vectors, as in DiskANN (Subramanya et al., NeurIPS 2019).

The graph is stored as a matrix with one row of neighbours per point, padded with -1. Searches are vectorized
across queries.
"""

import numpy as np

_BATCH_SIZE = 256
# Points in one insert batch cannot find each other in the graph, so each gets its nearest in-batch points as candidates.
_IN_BATCH_NEIGHBOURS = 4
# Random edges that are never pruned. They let a search leave a dense cluster whose members only link to each other.
_ESCAPE_EDGES = 4
_MAX_VALUES_PER_CHUNK = 1 << 21


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point closest to the centroid."""
    return int(np.argmax(points @ points.mean(axis=0)))


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by searching for each point, pruning the results to its out-edges, and proposing reverse edges."""
    rng = np.random.default_rng(0)
    entry_point = find_medoid(points)
    escape_edges = rng.integers(len(points), size=(len(points), _ESCAPE_EDGES))
    graph = np.hstack([np.full((len(points), degree), -1), escape_edges])
    for batch in _split_into_batches(rng.permutation(len(points))):
        batch_neighbours = batch[
            np.argsort(-points[batch] @ points[batch].T)[:, : _IN_BATCH_NEIGHBOURS + 1]
        ]
        candidates = np.hstack(
            [
                greedy_search(points, graph, entry_point, points[batch], beam_width),
                batch_neighbours,
                graph[batch, :degree],
            ]
        )
        graph[batch, :degree] = robust_prune(points, batch, candidates, degree, alpha)

        targets, in_neighbours = _reverse_edges(points, batch, graph[batch, :degree])
        for target_batch in _split_into_batches(np.arange(len(targets))):
            candidates = np.hstack(
                [graph[targets[target_batch], :degree], in_neighbours[target_batch]]
            )
            graph[targets[target_batch], :degree] = robust_prune(
                points, targets[target_batch], candidates, degree, alpha
            )
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``alpha`` times closer to it than to the node."""
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    scaled_pair_distances = alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
    distances = 1 - np.matvec(vectors, points[nodes])
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    edges = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        edges[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), candidates[rows, nearest], -1
        )
        distances[
            (scaled_pair_distances[rows, nearest] <= distances)
            | (candidates == edges[:, slot, None])
        ] = np.inf
    return edges


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
    stop_cosine: float = np.inf,
) -> np.ndarray:
    """Return the ``beam_width`` nearest points found per query by always expanding the nearest unexpanded point.

    A search stops early once it finds a point with cosine similarity of at least ``stop_cosine``.
    """
    nodes = np.full((len(queries), beam_width), entry_point)
    cosines = np.full((len(queries), beam_width), -np.inf, points.dtype)
    cosines[:, 0] = queries @ points[entry_point]
    in_frontier = np.isfinite(cosines)
    is_visited = np.zeros((len(queries), len(points) + 1), bool)
    is_visited[:, [entry_point, -1]] = True
    while len(
        active := np.flatnonzero(
            in_frontier.any(axis=1) & (cosines[:, 0] < stop_cosine)
        )
    ):
        best = in_frontier[active].argmax(axis=1)
        in_frontier[active, best] = False
        neighbours = graph[nodes[active, best]]
        is_new = ~is_visited[active[:, None], neighbours]
        is_visited[active[:, None], neighbours] = True
        new_cosines = np.where(
            is_new, np.matvec(points[neighbours], queries[active]), -np.inf
        )
        order = np.argsort(
            -np.hstack([cosines[active], new_cosines]), axis=1, kind="stable"
        )[:, :beam_width]
        for beam_values, new_values in (
            (nodes, neighbours),
            (cosines, new_cosines),
            (in_frontier, is_new),
        ):
            beam_values[active] = np.take_along_axis(
                np.hstack([beam_values[active], new_values]), order, axis=1
            )
    return nodes


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a query-by-point mask of the points found with cosine similarity of at least ``min_cosine``.

    If ``queries`` is None, every point is used as a query. A greedy search from the medoid finds the first match.
    The search then follows the edges of every match in both directions until it finds no new ones, so the number
    of results is unbounded.
    """
    adjacency = np.zeros((len(points), len(points) + 1), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    adjacency = adjacency[:, :-1] | adjacency[:, :-1].T
    is_visited = (
        np.eye(len(points), dtype=bool)
        if queries is None
        else np.zeros((len(queries), len(points)), bool)
    )
    queries = points if queries is None else queries
    entry_point = find_medoid(points)
    in_range = np.zeros_like(is_visited)
    for batch in _split_into_batches(np.arange(len(queries))):
        is_visited[
            batch[:, None],
            greedy_search(
                points, graph, entry_point, queries[batch], beam_width, min_cosine
            ),
        ] = True
        is_new = is_visited[batch]
        while len(batch):
            is_match = filter_pairs_by_cosine(
                queries[batch], points, is_new, min_cosine
            )
            in_range[batch] |= is_match
            active = is_match.any(axis=1)
            matched_points = is_match.any(axis=0)
            batch = batch[active]
            is_new = (
                is_match[active][:, matched_points].astype(np.float32)
                @ adjacency[matched_points].astype(np.float32)
                > 0
            ) & ~is_visited[batch]
            is_visited[batch] |= is_new
    return in_range


def filter_pairs_by_cosine(
    queries: np.ndarray, points: np.ndarray, pair_mask: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Filter ``pair_mask`` to pairs with cosine similarity of at least ``min_cosine``, computed in the vectors' dtype."""
    flat_indices = np.flatnonzero(pair_mask)
    is_match = np.zeros_like(pair_mask)
    for chunk in _split_into_batches(
        flat_indices, _MAX_VALUES_PER_CHUNK // points.shape[1] + 1
    ):
        is_match.flat[chunk] = (
            np.vecdot(queries[chunk // len(points)], points[chunk % len(points)])
            >= min_cosine
        )
    return is_match


def _reverse_edges(
    points: np.ndarray, sources: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets and, for each, a row of its nearest in-neighbours."""
    sources = np.repeat(sources, (edges >= 0).sum(axis=1))
    targets = edges[edges >= 0]
    order = np.lexsort([-np.vecdot(points[sources], points[targets]), targets])
    unique_targets, first_indices, rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    ranks = np.arange(len(order)) - first_indices[rows]
    within_limit = ranks < edges.shape[1] // 2
    in_neighbours = np.full((len(unique_targets), edges.shape[1] // 2), -1)
    in_neighbours[rows[within_limit], ranks[within_limit]] = sources[order][
        within_limit
    ]
    return unique_targets, in_neighbours


def _split_into_batches(
    indices: np.ndarray, batch_size: int = _BATCH_SIZE
) -> list[np.ndarray]:
    return [
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    ]
