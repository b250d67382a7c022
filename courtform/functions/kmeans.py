"""Euclidean k-means on an array column, fitting one small model per row.

MLlib runs a series of jobs for each model, and a consistency score needs 31 models per player.
The helpers operate on matrices with one row per model. Missing centres are represented by infinity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit

from courtform.functions.point_sets import as_matrices, point_set_udf

CLUSTERS_TYPE = "array<struct<r2p:double,bpm:double,n_points:bigint,n_members:bigint,sq_cost:double>>"

# Lloyd's algorithm always converges. This limit only detects cycles caused by rounding error.
MAX_ITERATIONS = 10_000


def kmeans(
    points: Column | str,
    k: Column | int,
    seed: int | None,
    restarts: int = 1,
    places: int | None = None,
) -> Column:
    """Cluster each array of ``(r2p, bpm)`` structs, which may also have an integer ``weight``.

    Returns k clusters sorted by centre, or one per distinct point if there are fewer than k.
    ``n_points`` is a cluster's total weight and ``n_members`` is its number of entries.

    Without a seed, initialisation is farthest-first (Gonzalez, 1985), ties go to the centre chosen
    first and an empty cluster keeps its centre. With a seed, ``restarts`` k-means++ initialisations
    (Arthur and Vassilvitskii, 2007) are also tried and the lowest-cost fit is returned; ties go to
    the lowest centre and no cluster is empty. In both cases a fit depends only on its own points.

    If ``places`` is set, distances equal to that many decimal places are treated as ties.
    """

    def fit_kmeans(point_sets: pa.Array, k_values: pa.Array) -> pa.Array:
        k_values = k_values.to_numpy()
        clusters = np.full((len(k_values), k_values.max(initial=0), 5), np.inf)
        for n_clusters in np.unique(k_values):
            indices = np.flatnonzero(k_values == n_clusters)
            for rows, x, y, weight in as_matrices(point_sets.take(indices)):
                fits = _best_fit(x, y, weight, n_clusters, seed, restarts, places)
                clusters[indices[rows], :n_clusters] = fits
        return _to_arrow(clusters)

    return point_set_udf(fit_kmeans, CLUSTERS_TYPE)(points, lit(k))


def generate_init_draws(seed: int, k: int, restarts: int = 1) -> np.ndarray:
    """Generate the uniform random draws that select the centres for each k-means++ restart."""
    return np.random.RandomState(seed).random_sample((restarts, k))


def _best_fit(x, y, weight, k, seed, restarts, places):
    def fit(draws):
        initial_centres = _init_centres(x, y, weight, k, draws, places)
        return _lloyd(x, y, weight, initial_centres, seed is not None, places)

    if seed is None:
        clusters = fit(None)
        return _sort_by_centres(clusters, clusters.round(9))
    init_draws = [None, *generate_init_draws(seed, k, restarts)]
    fits = np.stack([fit(draws) for draws in init_draws])
    return fits[fits[..., 4].sum(axis=2).argmin(axis=0), np.arange(len(x))]


def _sort_by_centres(values, centres):
    order = np.lexsort((centres[..., 1], centres[..., 0]))
    return np.take_along_axis(values, order[..., None], axis=1)


def _squared_distance(x, y, centre, places):
    sq_dist = (x - centre[:, :1]) ** 2 + (y - centre[:, 1:]) ** 2
    return sq_dist if places is None else np.sqrt(sq_dist).round(places) ** 2


def _init_centres(x, y, weight, k, draws, places):
    """Select initial centres with k-means++, or farthest-first if ``draws`` is None."""
    rows = np.arange(len(x))
    centres = np.full((len(x), k, 2), np.inf)
    min_sq_dist = np.ones_like(x)
    for index in range(k):
        if draws is None:
            selected = min_sq_dist.argmax(axis=1)
        else:
            cum_weights = (min_sq_dist * weight).cumsum(axis=1)
            selected = (cum_weights > draws[index] * cum_weights[:, -1:]).argmax(axis=1)
        is_new = min_sq_dist[rows, selected] > 0
        centres[is_new, index] = np.column_stack(
            (x[rows, selected], y[rows, selected])
        )[is_new]
        sq_dist = _squared_distance(x, y, centres[:, index], places)
        min_sq_dist = np.minimum(min_sq_dist, sq_dist) if index else sq_dist
    return centres


def _assign_clusters(x, y, centres, places):
    """Return each point's nearest centre index and squared distance. Ties go to the first."""
    labels = np.zeros(x.shape, dtype=np.intp)
    min_sq_dist = _squared_distance(x, y, centres[:, 0], places)
    for index in range(1, centres.shape[1]):
        sq_dist = _squared_distance(x, y, centres[:, index], places)
        labels = np.maximum(labels, (sq_dist < min_sq_dist) * index)
        min_sq_dist = np.minimum(min_sq_dist, sq_dist)
    return labels, min_sq_dist


def _global_cluster_ids(labels, k):
    """Make cluster ids unique across rows so that a single ``bincount`` can aggregate them."""
    return labels + k * np.arange(len(labels))[:, None]


def _cluster_sums(cluster_ids, k, values):
    return np.bincount(
        cluster_ids.ravel(), values.ravel(), k * len(cluster_ids)
    ).reshape(-1, k)


def _cluster_means(cluster_ids, k, values, weight, total_weight):
    """Compute the weighted mean of each cluster.

    A second pass corrects rounding error, so the mean of identical values is exactly that value.
    """
    estimate = _cluster_sums(cluster_ids, k, weight * values) / total_weight
    return (
        estimate
        + _cluster_sums(cluster_ids, k, weight * (values - estimate.take(cluster_ids)))
        / total_weight
    )


def _lloyd(x, y, weight, centres, sort_and_reseed, places):
    """Run Lloyd's algorithm until no cluster assignment changes.

    With ``sort_and_reseed``, centres stay sorted and empty clusters move to the farthest point.
    """
    k = centres.shape[1]
    active, active_x, active_y, active_w, prev_labels = (
        np.arange(len(x)),
        x,
        y,
        weight,
        -1,
    )
    for _ in range(MAX_ITERATIONS):
        current = (
            _sort_by_centres(centres[active], centres[active])
            if sort_and_reseed
            else centres[active]
        )
        labels, sq_dist = _assign_clusters(active_x, active_y, current, places)
        cluster_ids = _global_cluster_ids(labels, k)
        total_weight = _cluster_sums(cluster_ids, k, active_w)
        means = np.dstack(
            [
                _cluster_means(
                    cluster_ids, k, axis, active_w, np.maximum(total_weight, 1)
                )
                for axis in (active_x, active_y)
            ]
        )
        current[total_weight > 0] = means[total_weight > 0]
        changed = (labels != prev_labels).any(axis=1)
        if sort_and_reseed:
            rows, empty = np.nonzero((total_weight == 0) & np.isfinite(current[..., 0]))
            farthest = sq_dist[rows].argmax(axis=1)
            current[rows, empty] = np.column_stack(
                (active_x[rows, farthest], active_y[rows, farthest])
            )
            changed[rows] = True
        centres[active] = current
        active, active_x, active_y, active_w, prev_labels = (
            arr[changed] for arr in (active, active_x, active_y, active_w, labels)
        )
        if not len(active):
            break
    else:
        raise RuntimeError(f"k-means did not settle within {MAX_ITERATIONS} steps")
    labels, sq_dist = _assign_clusters(x, y, centres, places)
    totals = (
        _cluster_sums(_global_cluster_ids(labels, k), k, arr)
        for arr in (weight, weight > 0, weight * sq_dist)
    )
    return np.dstack([centres, *totals])


def _to_arrow(clusters):
    exists = np.isfinite(clusters[..., 0])
    r2p, bpm, n_points, n_members, sq_cost = clusters[exists].T
    structs = pa.StructArray.from_arrays(
        [r2p, bpm, n_points.astype(np.int64), n_members.astype(np.int64), sq_cost],
        ["r2p", "bpm", "n_points", "n_members", "sq_cost"],
    )
    offsets = np.concatenate(([0], exists.sum(axis=1).cumsum()))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
