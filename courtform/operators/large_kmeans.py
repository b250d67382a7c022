"""Distributed version of the ``kmeans`` function, for point sets too large to fit in one row.

Each set is deduplicated into distinct points with integer weights. This is lossless, and sets from
several games can be merged by summing weights. The points are then range-partitioned in sort order.
Initial centres are selected in two stages, first a range and then a point within it, and each Lloyd
iteration is one aggregation. All sets and initialisations share each pass over the points.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from courtform.functions import geometry
from courtform.functions.geometry import AXES
from courtform.functions.kmeans import MAX_ITERATIONS, generate_init_draws
from courtform.functions.numeric import array_sum
from courtform.operators.ordering import partition_by_range, cumulative_frame
from courtform.operators.skew import Lookup
from courtform.sources.scratch import pin

_MODEL_KEY = ("set_no", "start_no")
_TOTAL_COLUMNS = ("n_points", "sq_cost")


def distinct_points(points: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate points per group, setting ``weight`` to their summed weights or their count."""
    weight = F.sum("weight") if "weight" in points.columns else count("*")
    return points.groupBy(*keys, *AXES).agg(weight.alias("weight"))


def fit_sets(
    points: DataFrame, seed: int | None, places: int | None = None
) -> DataFrame:
    """Fit ``clusters`` for each set, given rows with ``set_no``, ``k`` and a point's coordinates.

    ``seed`` and ``places`` behave as in ``kmeans``, and the results match up to rounding error.
    """
    points = pin(
        partition_by_range(distinct_points(points, "set_no", "k"), "set_no", *AXES)
    )
    max_k = points.agg(F.max("k")).first()[0] or 1
    init_draws = (
        [None] if seed is None else [None, *generate_init_draws(seed, max_k).tolist()]
    )
    starts = posexplode(
        array(*(lit(draws).cast("array<double>") for draws in init_draws))
    )
    models = (
        points.select("set_no", "k")
        .distinct()
        .select("*", starts.alias("start_no", "draws"))
    )
    models = models.withColumn("centres", array().cast(geometry.CENTRES_TYPE))

    points = points.drop("k")
    sq_distance = coalesce(
        geometry.nearest_centre("axes", max_k, places)["sq_distance"], lit(1.0)
    )
    for _ in range(max_k):
        models = _with_next_centre(points, models, sq_distance)
    fits = _iterate_until_converged(
        points, models, max_k, places, tidy=seed is not None
    )
    cost_order = struct(array_sum(col("clusters.sq_cost")), "start_no")
    return fits.groupBy("set_no").agg(min_by("clusters", cost_order).alias("clusters"))


def _with_next_centre(
    points: DataFrame, models: DataFrame, sq_distance: Column
) -> DataFrame:
    """Add one initial centre to each model with fewer than k, if an unused point remains."""
    models = models.withColumn("axes", geometry.centres_by_axis("centres"))
    incomplete_models = Lookup(models, ["set_no"], where="size(centres) < k")
    sampling_columns = {"gap": sq_distance, "odds": sq_distance * col("weight")}
    ranges = (
        incomplete_models.join(points)
        .withColumns(sampling_columns)
        .groupBy(*_MODEL_KEY, "range_no", expr("draws[size(centres)] AS draw"))
        .agg(F.max("gap").alias("gap"), F.sum("odds").alias("odds"))
        .withColumn(
            "target", col("draw") * F.sum("odds").over(Window.partitionBy(*_MODEL_KEY))
        )
    )
    selected_ranges = _select_weighted_candidate(ranges, "range_no").join(
        incomplete_models.table.select(*_MODEL_KEY, "axes"), list(_MODEL_KEY)
    )
    candidates = (
        Lookup(selected_ranges, ["set_no", "range_no"])
        .join(points)
        .withColumns(sampling_columns)
    )
    new_centres = _select_weighted_candidate(candidates, *AXES).select(
        *_MODEL_KEY, array(struct(*AXES)).alias("pick")
    )
    centres_expr = "coalesce(concat(centres, pick), centres) AS centres"
    joined = incomplete_models.pinned.join(new_centres, list(_MODEL_KEY), "left")
    return joined.selectExpr(*_MODEL_KEY, "k", "draws", centres_expr)


def _select_weighted_candidate(candidates: DataFrame, *order_by: str) -> DataFrame:
    """Select each model's first candidate whose cumulative weight (``odds``) exceeds ``target``.

    A model without a target takes the first candidate with the largest squared distance (``gap``).
    The returned ``target`` is reduced by the total weight of the preceding candidates.
    """
    model_window = Window.partitionBy(*_MODEL_KEY)
    # If rounding keeps every cumulative weight from exceeding the target, fall back to the closest.
    priority = expr(
        "CASE WHEN target IS NULL THEN -gap WHEN passed > target THEN -1 END"
    )
    rank = row_number().over(
        model_window.orderBy(coalesce(priority, expr("target - passed")), *order_by)
    )
    return (
        candidates.filter("gap > 0")
        .withColumn(
            "passed",
            F.sum("odds").over(cumulative_frame(model_window.orderBy(*order_by))),
        )
        .withColumn("place", rank)
        .filter("place = 1")
        .selectExpr(*_MODEL_KEY, *order_by, "target - (passed - odds) AS target")
    )


def _iterate_until_converged(
    points: DataFrame, models: DataFrame, max_k: int, places: int | None, tidy: bool
) -> DataFrame:
    """Run Lloyd iterations until no cluster assignment changes.

    With ``tidy``, centres are kept sorted and empty clusters are reseeded at the farthest point.
    """
    nearest = geometry.nearest_centre("axes", max_k, places)
    previous_cluster = geometry.nearest_centre("previous_axes", max_k, places)[
        "cluster_no"
    ]
    axes = geometry.centres_by_axis("sort_array(centres)" if tidy else "centres").alias(
        "axes"
    )
    models = models.withColumn(
        "previous_axes", geometry.centres_by_axis("slice(centres, 1, 0)")
    )
    fits = []
    active_models = Lookup(
        models.select(*_MODEL_KEY, "previous_axes", axes), ["set_no"]
    )
    for _ in range(MAX_ITERATIONS):
        assignments = active_models.join(points).withColumns(
            nearest | {"was_nearest": previous_cluster}
        )
        updated_models = _update_centres(
            _summarise_clusters(assignments).join(
                active_models.table, list(_MODEL_KEY)
            ),
            tidy,
        )
        active_models = Lookup(
            updated_models.select("*", axes).drop("centres"),
            ["set_no"],
            where="NOT settled",
        )
        fits.append(
            active_models.pinned.filter("settled").select(*_MODEL_KEY, "clusters")
        )
        if active_models.is_empty:
            return reduce(DataFrame.unionByName, fits)
    raise RuntimeError(f"k-means did not settle within {MAX_ITERATIONS} steps")


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    """Aggregate each model's cluster statistics, ``unchanged`` flag and ``farthest`` point."""
    mean_exprs = (
        f"IF(min({axis}) = max({axis}), min({axis}), sum(weight * {axis}) / sum(weight)) AS {axis}"
        for axis in AXES
    )
    clusters = assignments.groupBy(*_MODEL_KEY, "cluster_no").agg(
        struct(*map(expr, mean_exprs)).alias("mean"),
        F.sum("weight").alias("n_points"),
        expr("sum(weight * sq_distance) AS sq_cost"),
        expr("bool_and(cluster_no <=> was_nearest) AS unchanged"),
        expr(
            "min(struct(-sq_distance AS nearness, struct(r2p, bpm) AS point)) AS edge"
        ),
    )
    summary = struct("cluster_no", struct("mean", "n_points", "sq_cost"))
    return clusters.groupBy(*_MODEL_KEY).agg(
        map_from_entries(collect_list(summary)).alias("members"),
        bool_and("unchanged").alias("unchanged"),
        F.min("edge").point.alias("farthest"),
    )


def _update_centres(models: DataFrame, tidy: bool) -> DataFrame:
    """Return the current ``clusters``, the ``settled`` convergence flag and the next ``centres``."""
    cluster_stats = col("members")
    centres = geometry.extract_centres("axes")

    def build_sortable_cluster(centre: Column, cluster_no: Column) -> Column:
        n_points, sq_cost = (
            coalesce(cluster_stats[cluster_no][name], lit(0)) for name in _TOTAL_COLUMNS
        )
        totals = (
            n_points.alias("n_points"),
            n_points.alias("n_members"),
            sq_cost.alias("sq_cost"),
        )
        cluster = struct(*(centre[axis].alias(axis) for axis in AXES), *totals)
        sort_key = (
            [cluster_no]
            if tidy
            else [*(rint(centre[axis] * 1e9) for axis in AXES), cluster_no]
        )
        return struct(array(*sort_key).alias("place"), cluster.alias("cluster"))

    def get_next_centre(centre: Column, cluster_no: Column) -> Column:
        return coalesce(
            cluster_stats[cluster_no]["mean"], col("farthest") if tidy else centre
        )

    needs_reseeding = lit(tidy) & (size(cluster_stats) < size(centres))
    return models.select(
        *_MODEL_KEY,
        sort_array(transform(centres, build_sortable_cluster)).cluster.alias(
            "clusters"
        ),
        (col("unchanged") & ~needs_reseeding).alias("settled"),
        col("axes").alias("previous_axes"),
        transform(centres, get_next_centre).alias("centres"),
    )
