"""Distributed k-means for many groups at once, where any group may be too large for one task.

Each group is first aggregated to a bounded grid, which a single task clusters to get the initial
centres. Lloyd's algorithm then runs as Spark aggregations over all of the group's points until the
centres converge. Each pass covers all groups and all values of k. The grid is fine-grained, so few
iterations are needed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    asinh,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from courtform.functions import geometry
from courtform.functions.geometry import AXES
from courtform.functions.kmeans import kmeans
from courtform.operators.skew import Lookup, skew_safe_join, spread

# A model has converged once every centre is within this distance of its cluster's mean.
MAX_SHIFT = 5e-4
MAX_PASSES = 500

# Grid cells per axis. Events have few distinct bpm values, whereas the r2p ratio is continuous.
GRID_CELLS = {"r2p": 4096, "bpm": 256}


def with_unit_weights(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Convert performance points to the input schema of ``fit_groups``, each with weight 1."""
    return points.select(
        *keys,
        col("r2p_ratio").alias("r2p"),
        col("bpm_added").alias("bpm"),
        lit(1).cast("bigint").alias("weight"),
    )


def fit_groups(
    points: DataFrame,
    keys: Sequence[str],
    ks: Sequence[int],
    seed: int,
    restarts: int = 1,
    min_gain: float = 0.0,
) -> DataFrame:
    """Fit one model per group and ``k``, returning ``clusters`` in the same format as ``kmeans``.

    Args:
        points: Rows with non-null ``keys``, ``r2p``, ``bpm`` and an integer ``weight``. They are
            read several times, so they should be materialised with ``pin``.
        min_gain: Also treat a model as converged once another iteration would reduce its cost by
            less than this fraction.
    """
    cells = _aggregate_to_grid(
        skew_safe_join(points, _compute_bounds(points, keys), keys), keys
    )
    point_sets = cells.groupBy(*keys).agg(
        collect_list(struct(*AXES, "weight")).alias("points")
    )
    point_sets = spread(point_sets.withColumn("k", explode(lit(list(ks)))), *keys, "k")
    initial_models = point_sets.withColumn(
        "centres", kmeans("points", col("k"), seed, restarts)
    )

    models = _build_model_lookup(initial_models, keys)
    converged_fits = []
    for _ in range(MAX_PASSES):
        updated_models = _run_lloyd_iteration(
            _assign_clusters(points, models, max(ks)), keys, min_gain
        )
        models = Lookup(updated_models, keys, where="NOT settled")
        converged_fits.append(
            models.pinned.filter("settled").select(*keys, "k", "clusters")
        )
        if models.is_empty:
            return reduce(DataFrame.unionByName, converged_fits)
    raise RuntimeError(f"k-means did not settle within {MAX_PASSES} passes")


def _weighted_mean(axis: str) -> Column:
    """Return the weighted mean, rounded so that it does not depend on task completion order."""
    return F.round(F.sum(col(axis) * col("weight")) / F.sum("weight"), 10)


def _compute_bounds(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.groupBy(*keys).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _aggregate_to_grid(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate points by grid cell, using an asinh scale because ratios are long-tailed."""

    def cell_index(axis: str) -> Column:
        low = asinh(f"low_{axis}")
        high = asinh(f"high_{axis}")
        return floor(try_divide(asinh(axis) - low, high - low) * GRID_CELLS[axis])

    return points.groupBy(
        *keys, *(cell_index(axis).alias(f"{axis}_cell") for axis in AXES)
    ).agg(
        *(_weighted_mean(axis).alias(axis) for axis in AXES),
        F.sum("weight").alias("weight"),
    )


def _build_model_lookup(models: DataFrame, keys: Sequence[str]) -> Lookup:
    return Lookup(
        models.select(*keys, "k", geometry.centres_by_axis("centres").alias("axes")),
        keys,
    )


def _assign_clusters(points: DataFrame, models: Lookup, max_k: int) -> DataFrame:
    """Assign each point to its nearest centre, once for each model of its group."""
    return models.join(points).withColumns(geometry.nearest_centre("axes", max_k))


def _run_lloyd_iteration(
    assignments: DataFrame, keys: Sequence[str], min_gain: float
) -> DataFrame:
    """Run one iteration of Lloyd's algorithm for all models.

    Returns each model's ``clusters``, its convergence flag ``settled`` and the ``axes`` for the
    next iteration. Empty clusters are dropped. A model with fewer than k centres gains one at the
    edge of its highest-cost cluster whose points are not all identical.
    """
    weight = col("weight")
    centre_cols = [expr(f"axes.{axis}[cluster_no] AS centre_{axis}") for axis in AXES]
    mean_r2p, mean_bpm = map(_weighted_mean, AXES)
    edge_point = when(
        F.min("r2p") < F.max("r2p"), geometry.point(F.max("r2p"), mean_bpm)
    ).when(F.min("bpm") < F.max("bpm"), geometry.point(mean_r2p, F.max("bpm")))
    clusters = assignments.groupBy(*keys, "k", *centre_cols).agg(
        F.sum(weight).alias("n_points"),
        count("*").alias("n_members"),
        F.sum(weight * col("sq_distance")).alias("sq_cost"),
        geometry.point(mean_r2p, mean_bpm).alias("mean"),
        edge_point.alias("edge"),
    )

    sq_shift = expr("pow(mean.r2p - centre_r2p, 2) + pow(mean.bpm - centre_bpm, 2)")
    within_tolerance = F.max(sq_shift) <= MAX_SHIFT**2
    below_min_gain = F.sum(sq_shift * col("n_points")) < min_gain * F.sum("sq_cost")
    cluster_to_split = F.max(when(col("edge").isNotNull(), struct("sq_cost", "edge")))
    extra_centre = when(count("*") < col("k"), cluster_to_split.edge)
    cluster_struct = expr(
        "struct(centre_r2p AS r2p, centre_bpm AS bpm, n_points, n_members, sq_cost)"
    )
    next_centres = array_compact(array_append(collect_list("mean"), extra_centre))
    models = clusters.groupBy(*keys, "k").agg(
        sort_array(collect_list(cluster_struct)).alias("clusters"),
        (extra_centre.isNull() & (within_tolerance | below_min_gain)).alias("settled"),
        sort_array(next_centres).alias("centres"),
    )
    return models.withColumn("axes", geometry.centres_by_axis("centres")).drop(
        "centres"
    )


def compute_model_costs(
    points: DataFrame, models: DataFrame, keys: Sequence[str], max_k: int
) -> DataFrame:
    """Sum weighted squared distances to the nearest centre as ``sq_cost``, per group and ``k``."""
    cost = F.sum(col("weight") * col("sq_distance"))
    assignments = _assign_clusters(points, _build_model_lookup(models, keys), max_k)
    return assignments.groupBy(*keys, "k").agg(cost.alias("sq_cost"))


def compute_model_silhouettes(
    points: DataFrame, models: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Compute each group's mean ``silhouette`` score for its ``centres``, in two passes."""
    assignments = _assign_clusters(points, _build_model_lookup(models, keys), k)
    cluster_stats = assignments.groupBy(*keys, "cluster_no").agg(
        *(avg(axis).alias(axis) for axis in AXES),
        count("*").alias("n_points"),
        (count("*") * (var_pop("r2p") + var_pop("bpm"))).alias("sq_cost"),
    )
    stats_array = sort_array(
        collect_list(struct("cluster_no", *AXES, "n_points", "sq_cost"))
    )
    stats_by_group = cluster_stats.groupBy(*keys).agg(stats_array.alias("members"))
    score = geometry.silhouette_score("cluster_no", "members", k)
    return (
        skew_safe_join(assignments, stats_by_group, keys)
        .groupBy(*keys)
        .agg(avg(score).alias("silhouette"))
    )
