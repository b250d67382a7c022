"""Directed nearest-neighbour graph for one shard, with robust pruning (Subramanya et al., 2019).

Nodes are float32 unit vectors. Squared distances are computed from vector differences, because
``2 - 2 cos`` would round to zero for near-duplicates. Adjacency lists are padded with -1. Searches
run in batches so that each NumPy operation is vectorised across queries.
"""

from dataclasses import dataclass

import numpy as np

from courtform.llm.arrays import is_run_start

_N_ENTRY_POINTS = 16
_SEARCH_BATCH_SIZE = 256

# Each beam entry is packed into one sortable int64: the distance bits, the node id and an
# "expanded" flag.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree after pruning. A node may exceed it by 50% before re-pruning.
        build_beam: Beam width used to find candidate neighbours for a new node.
        alpha: An edge is pruned if a selected neighbour is closer to its target by this factor.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build(vectors: np.ndarray, config: GraphConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return adjacency lists and an entry point mask. All nodes are reachable from entry points."""
    edges = np.full(
        (len(vectors), config.degree + config.degree // 2 + 1), -1, np.int32
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    n_inserted = 1
    while n_inserted < len(vectors):
        new_nodes = order[
            n_inserted : n_inserted + min(n_inserted // 4 + 1, _SEARCH_BATCH_SIZE)
        ]
        entry_points = order[: min(n_inserted, _N_ENTRY_POINTS)]
        _, candidates = _beam_search(
            vectors, edges, entry_points, vectors[new_nodes], config.build_beam
        )
        edges[new_nodes, : config.degree] = robust_prune(
            vectors, new_nodes, candidates, config
        )
        _add_reverse_edges(vectors, edges, new_nodes, config)
        n_inserted += len(new_nodes)

    is_entry = ~_reachable(edges, order[:_N_ENTRY_POINTS])
    is_entry[order[:_N_ENTRY_POINTS]] = True
    return edges, is_entry


def search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found per query, sorted by distance and padded with -1."""
    batches = (
        queries[start : start + _SEARCH_BATCH_SIZE]
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE)
    )
    return np.vstack(
        [
            _beam_search(vectors, edges, entry_points, batch, beam)[0]
            for batch in batches
        ]
    )


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours by distance, skipping candidates occluded by a selected one.

    Candidates that pass the strict rule (alpha = 1) take priority. Members of a dense cluster
    rarely occlude each other under the relaxed rule, so they would otherwise fill every slot and
    leave no edges out of the cluster.
    """
    rows = np.arange(len(nodes))
    diffs = vectors[candidates]
    diffs -= vectors[nodes, None]
    distances = _squared_norms(diffs)
    gram = diffs @ diffs.transpose(0, 2, 1).copy()
    is_eligible = candidates >= 0
    dist_to_selected = np.full(distances.shape, np.inf, np.float32)
    selected = np.full((len(nodes), config.degree), -1, np.int32)
    for slot in range(config.degree):
        is_eligible &= config.alpha**2 * dist_to_selected > distances
        best = np.where(
            is_eligible, distances + 8.0 * (dist_to_selected <= distances), np.inf
        ).argmin(axis=1)
        selected[:, slot] = np.where(
            is_eligible[rows, best], candidates[rows, best], -1
        )
        is_eligible[rows, best] = False
        np.minimum(
            dist_to_selected,
            distances + distances[rows, best, None] - 2 * gram[rows, best],
            out=dist_to_selected,
        )
    return selected


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _pack_beam_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return beam_entries.astype(np.int32) >> 1


def _beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run greedy beam search and return each query's final beam and all its expanded nodes."""
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, [*entry_points, -1]] = True
    beams = _pack_beam_entries(
        np.column_stack(
            [_squared_norms(queries - row) for row in vectors[entry_points]]
        ),
        entry_points,
    )
    beams = np.sort(np.pad(beams, [(0, 0), (0, width)], constant_values=_EMPTY))[
        :, :width
    ].copy()

    active, expanded = np.arange(len(queries)), []
    while len(active):
        best = (beams[active] & 1).argmin(axis=1)
        nodes = _unpack_node_ids(beams[active, best])
        beams[active, best] |= 1
        expanded.append(np.full(len(queries), -1, np.int32))
        expanded[-1][active] = nodes

        neighbours = edges[nodes]
        rows, slots = np.nonzero(~visited[active[:, None], neighbours])
        neighbours = neighbours[rows, slots]
        query_ids = active[rows]
        visited[query_ids, neighbours] = True
        diffs = vectors.take(neighbours, 0)
        diffs -= queries.take(query_ids, 0)
        candidates = np.full((len(active), edges.shape[1]), _EMPTY)
        candidates[rows, slots] = _pack_beam_entries(_squared_norms(diffs), neighbours)

        merged = np.sort(np.hstack([beams[active], candidates]))[:, :width]
        beams[active] = merged
        active = active[~(merged & 1).all(axis=1)]
    return _unpack_node_ids(beams), np.column_stack(expanded)


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add reverse edges for ``new_nodes`` in place, and prune adjacency lists that overflow."""
    rows, slots = np.nonzero(edges[new_nodes] >= 0)
    order = np.argsort(edges[new_nodes[rows], slots], kind="stable")
    sources = new_nodes[rows][order]
    neighbours = edges[new_nodes[rows], slots][order]
    run_starts = np.flatnonzero(is_run_start(neighbours))
    targets = neighbours[run_starts]
    counts = np.diff(run_starts, append=len(neighbours))

    capacity = edges.shape[1]
    degrees = (edges[targets] >= 0).sum(axis=1)
    adjacency = np.pad(
        edges[targets], [(0, 0), (0, counts.max(initial=0))], constant_values=-1
    )
    target_rows = np.repeat(np.arange(len(targets)), counts)
    adjacency[
        target_rows, np.arange(len(neighbours)) + (degrees - run_starts)[target_rows]
    ] = sources
    edges[targets] = adjacency[:, :capacity]

    degrees += counts
    overflow_rows = np.flatnonzero(degrees > capacity)
    overflow_rows = overflow_rows[np.argsort(degrees[overflow_rows], kind="stable")]
    for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE // 2):
        batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE // 2]
        pruned = robust_prune(
            vectors, targets[batch], adjacency[batch, : degrees[batch].max()], config
        )
        edges[targets[batch]] = -1
        edges[targets[batch], : config.degree] = pruned


def _reachable(edges: np.ndarray, frontier: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges) + 1, bool)
    visited[-1] = True
    while len(frontier):
        visited[frontier] = True
        neighbours = edges[frontier].ravel()
        frontier = np.unique(neighbours[~visited[neighbours]])
    return visited[:-1]
