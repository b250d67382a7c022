"""Clustering at season, career and league level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    min_by,
    row_number,
    size,
    stddev_samp,
    try_divide,
    when,
)

from courtform.functions import geometry
from courtform.functions.geometry import AXES
from courtform.functions.numeric import array_sum
from courtform.operators import profiles
from courtform.operators.grouped_kmeans import (
    with_unit_weights,
    fit_groups,
    compute_model_costs,
    compute_model_silhouettes,
)
from courtform.operators.points import is_sampled
from courtform.operators.skew import skew_safe_join
from courtform.operators.trends import is_typical
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import pin

ELBOW_KS = range(2, 20)

# There are few league models and every pass scans all points, so use more restarts and stop earlier.
_LEAGUE_FIT_OPTIONS = {"restarts": 4, "min_gain": 0.002}


def compute_season_drift(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit centres per player and season, and measure their drift from the player's prior season."""
    keys = ["player_id", "season"]
    fits = fit_groups(
        pin(with_unit_weights(points, *keys)), keys, [settings.k], settings.seed
    )
    season_window = Window.partitionBy("player_id").orderBy("season")
    seasons = fits.select(
        *keys,
        array_sum(col("clusters.n_points")).cast("bigint").alias("fit_points"),
        size("clusters").alias("n_clusters"),
        geometry.extract_centres("clusters").alias("centres"),
        lag("season").over(season_window).alias("previous_season"),
        lag("clusters").over(season_window).alias("previous_clusters"),
    )
    drift = geometry.matching_distance("previous_clusters", "centres", settings.k)
    return seasons.withColumn("drift", drift).drop("previous_clusters")


def fit_core_clusters(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit each player's core ``clusters`` and return them with ``n_games``.

    Each game is clustered separately. Centres that are outliers for the player are dropped,
    and the rest are clustered again, each weighted by its point count.
    """
    game_fits = profiles.fit_games(points, settings)
    centres = pin(
        profiles.explode_clusters(game_fits).select(
            "player_id", "cluster_no", *AXES, col("n_points").alias("weight")
        )
    )
    player_stats = centres.groupBy("player_id").agg(
        count_if(col("cluster_no") == 0).alias("n_games"),
        *(avg(axis).alias(f"mean_{axis}") for axis in AXES),
        *(coalesce(stddev_samp(axis), lit(0.0)).alias(f"sd_{axis}") for axis in AXES),
    )
    inliers = skew_safe_join(centres, player_stats, ["player_id"])
    for axis in AXES:
        inliers = inliers.filter(
            is_typical(col(axis), col(f"mean_{axis}"), col(f"sd_{axis}"))
        )
    keys = ["player_id", "n_games"]
    inliers = inliers.select(*keys, *AXES, "weight")
    return fit_groups(inliers, keys, [settings.k], settings.seed).drop("k")


def fit_league_model(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit one model to all points and return its ``clusters``, ``fit_points`` and ``silhouette``."""
    keys = ["league"]
    league_points = pin(with_unit_weights(points, lit(0).alias("league")))
    model = pin(
        fit_groups(
            league_points, keys, [settings.k], settings.seed, **_LEAGUE_FIT_OPTIONS
        )
    )
    fit_points = array_sum(col("clusters.n_points")).cast("bigint")
    centres = model.withColumn("centres", geometry.extract_centres("clusters"))
    scored = model.join(
        compute_model_silhouettes(league_points, centres, keys, settings.k), keys
    )
    return scored.select("clusters", fit_points.alias("fit_points"), "silhouette")


def _compute_cost_curves(
    points: DataFrame, key: str, ks: Sequence[int], seed: int, **fit_options
) -> DataFrame:
    all_points = pin(with_unit_weights(points, key, is_sampled().alias("sampled")))
    fits = fit_groups(all_points.filter("sampled"), [key], ks, seed, **fit_options)
    models = pin(
        fits.select(key, "k", geometry.extract_centres("clusters").alias("centres"))
    )
    counts = all_points.groupBy(key).agg(
        count("*").alias("n_points"), count_if("sampled").alias("n_sampled")
    )
    return (
        counts.withColumn("k", explode(lit(list(ks))))
        .join(models, [key, "k"], "left")
        .join(
            compute_model_costs(all_points, models, [key], max(ks)), [key, "k"], "left"
        )
        .withColumn("centres", geometry.extract_centres("centres"))
    )


def compute_player_cost_curves(
    points: DataFrame, ks: Sequence[int] = ELBOW_KS, seed: int = DEFAULT.seed
) -> DataFrame:
    """Fit centres to the sampled points per player and k, and evaluate their cost on all points."""
    return _compute_cost_curves(points, "player_id", ks, seed)


def compute_league_cost_curve(
    points: DataFrame, ks: Sequence[int] = ELBOW_KS, seed: int = DEFAULT.seed
) -> DataFrame:
    """Compute a cost curve as in ``compute_player_cost_curves``, pooling all players."""
    league_points = points.withColumn("league", lit(0))
    return _compute_cost_curves(
        league_points, "league", ks, seed, **_LEAGUE_FIT_OPTIONS
    ).drop("league")


def choose_cluster_counts(curves: DataFrame) -> DataFrame:
    """Choose each player's elbow k from ``compute_player_cost_curves``, or null without a curve.

    With k and cost both scaled to [0, 1], the elbow is the point farthest below the descending
    diagonal (Satopää et al., 2011), and ``bend`` is that distance. A flat curve gives the smallest k.
    Only values of k for which the sample has enough distinct points are considered, and
    ``chosen_k`` is the number of centres actually fitted.
    """
    player_window = Window.partitionBy("player_id")
    is_candidate = (size("centres") == col("k")) | (
        col("k") == F.min("k").over(player_window)
    )
    candidates = curves.withColumn("is_candidate", is_candidate).filter("is_candidate")

    def min_max_scale(column: str):
        low = F.min(column).over(player_window)
        high = F.max(column).over(player_window)
        return try_divide(col(column) - low, high - low)

    elbow_score = F.round(
        coalesce(1 - min_max_scale("k") - min_max_scale("sq_cost"), lit(0.0)), 9
    )
    cost_reduction = 1 - try_divide(
        "sq_cost", min_by("sq_cost", "k").over(player_window)
    )
    has_curve = col("sq_cost").isNotNull()
    return (
        candidates.withColumns(
            {"bend": elbow_score, "cost_saved": coalesce(cost_reduction, lit(0.0))}
        )
        .withColumn(
            "place", row_number().over(player_window.orderBy(desc("bend"), "k"))
        )
        .filter("place = 1")
        .select(
            "player_id",
            "n_points",
            "n_sampled",
            when(has_curve, size("centres")).alias("chosen_k"),
            "sq_cost",
            when(has_curve, col("cost_saved")).alias("cost_saved"),
            when(has_curve, col("bend")).alias("bend"),
        )
    )
