"""Summarise each baseline and each game by its cluster centres, and describe those clusters.

A *fits* DataFrame has one row per model: ``player_id``, ``game_pos``, ``game_id``, the set of
``game_points`` that was clustered, and its ``clusters``. Nearly all point sets are fitted within a
single row. Sets containing an oversized game are fitted by ``large_kmeans``, with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    lit,
    posexplode,
    size,
    transform,
)

from courtform.functions import geometry
from courtform.functions.geometry import AXES
from courtform.functions.kmeans import kmeans
from courtform.operators import cohorts, large_kmeans
from courtform.operators.game_points import POINT_ARRAY_COLUMNS, GamePoints
from courtform.settings import DEFAULT, Settings

AXIS_UNIT_COLUMNS = {axis: f"{axis}_unit" for axis in AXES}


def with_clusters(
    games: GamePoints, point_sets: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Fit k-means to each point set from ``games`` using ``settings``, adding ``clusters``.

    A set may specify its own ``k``, and ``AXIS_UNIT_COLUMNS`` by which to scale its axes.
    """
    k = col("k") if "k" in point_sets.columns else lit(settings.k)
    units = {
        axis: unit
        for axis, unit in AXIS_UNIT_COLUMNS.items()
        if unit in point_sets.columns
    }
    seed = None if settings.repeatable else settings.seed
    tie_places = settings.tie_places

    def rescale(point: Column) -> Column:
        return geometry.point(*(point[axis] / col(units[axis]) for axis in AXES))

    def fit_distributed(points: DataFrame) -> DataFrame:
        rescaled = {axis: col(axis) / col(unit) for axis, unit in units.items()}
        return large_kmeans.fit_sets(
            points.withColumns({"k": k, **rescaled}), seed, tie_places
        )

    in_row_fit = kmeans(
        transform("points", rescale) if units else "points", k, seed, places=tie_places
    )
    extra_columns = (
        column for column in ("k", *units.values()) if column in point_sets.columns
    )
    return games.with_summary(
        point_sets, "clusters", in_row_fit, fit_distributed, *extra_columns
    )


def build_cohort_sets(games: GamePoints, settings: Settings = DEFAULT) -> DataFrame:
    """Build a point set for each player's baseline and each of their comparison games."""
    cohort_games = cohorts.select_cohort_games(games.sets, settings, *games.within)
    return cohorts.merge_baseline_games(cohort_games, settings, *games.within)


def fit_games(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit one model per player and game. The result has no ``game_pos`` column."""
    games = GamePoints(points)
    return with_clusters(games, games.sets, settings)


def fit_cohorts(
    points: DataFrame, settings: Settings = DEFAULT, *group_columns: str
) -> DataFrame:
    """Fit a model to each player's baseline and each of their comparison games."""
    games = GamePoints(points, within=group_columns)
    return with_clusters(games, build_cohort_sets(games, settings), settings)


def fit_baseline_games(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit a model to each player's baseline."""
    games = GamePoints(points)
    baseline_games = cohorts.select_first_games(games.sets, settings.baseline_games)
    return with_clusters(
        games, cohorts.merge_baseline_games(baseline_games, settings), settings
    )


def fit_comparison_games(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit one model per player and comparison game."""
    games = GamePoints(points)
    comparison_games = cohorts.select_cohort_games(games.sets, settings).filter(
        "cohort = 'comparison'"
    )
    return with_clusters(games, comparison_games, settings)


def career_fits(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fit a model to each player's baseline and each game of their career."""
    games = GamePoints(points)
    all_games = cohorts.number_games(games.sets)
    baseline_games = all_games.filter(col("game_pos") < settings.baseline_games)
    point_sets = all_games.unionByName(
        cohorts.merge_baseline_games(baseline_games, settings)
    )
    return with_clusters(games, point_sets, settings)


def explode_clusters(fits: DataFrame) -> DataFrame:
    """Return one row per fit and cluster, with ``cluster_no`` and the cluster's fields as columns."""
    exploded = fits.select("*", posexplode("clusters").alias("cluster_no", "cluster"))
    return exploded.select("*", "cluster.*").drop(
        *POINT_ARRAY_COLUMNS, "clusters", "cluster"
    )


def label_points(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Label each baseline and comparison point with its cohort and nearest cluster centre.

    Points keep their keys through the fit, which avoids joining the centres back on.
    """

    def with_game_fields(point: Column) -> Column:
        return point.withField("game_id", col("game_id")).withField(
            "game_pos", col("game_pos")
        )

    games = GamePoints(points, "event_num")
    point_sets = cohorts.select_cohort_games(games.sets, settings)
    point_sets = point_sets.withColumns(
        {name: transform(name, with_game_fields) for name in POINT_ARRAY_COLUMNS}
    )
    fits = with_clusters(
        games, cohorts.merge_baseline_games(point_sets, settings), settings
    )

    centre = col("clusters")[col("cluster_no")]
    return _assign_points_to_clusters(
        games, fits.select("player_id", "clusters", *POINT_ARRAY_COLUMNS), settings.k
    ).select(
        "player_id",
        "game_id",
        "event_num",
        "game_pos",
        cohorts.cohort(col("game_pos"), settings).alias("cohort"),
        col("r2p").alias("r2p_ratio"),
        col("bpm").alias("bpm_added"),
        "cluster_no",
        centre.r2p.alias("centre_r2p"),
        centre.bpm.alias("centre_bpm"),
    )


def _assign_points_to_clusters(games: GamePoints, fits: DataFrame, k: int) -> DataFrame:
    """Return one row per fit and point, with the point's fields and its nearest ``cluster_no``."""
    members = games.members(
        fits.withColumn("axes", geometry.centres_by_axis("clusters"))
    )
    return members.withColumns(geometry.nearest_centre("axes", k))


def silhouettes(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Compute the silhouette score (-1 to 1) of each cohort fit, or null for a single cluster."""
    games, k = GamePoints(points), settings.k
    return (
        _assign_points_to_clusters(
            games, with_clusters(games, build_cohort_sets(games, settings), settings), k
        )
        .groupBy(
            "player_id", "game_pos", "fit_points", size("clusters").alias("n_clusters")
        )
        .agg(
            avg(geometry.silhouette_score("cluster_no", "clusters", k)).alias(
                "silhouette"
            )
        )
    )


def find_dominant_centres(fits: DataFrame) -> DataFrame:
    """Return each fit's cluster sizes and largest cluster's centre. Ties go to the lowest index."""
    sizes = col("clusters.n_points")
    largest_index = (array_position(sizes, array_max(sizes)) - 1).cast("int")
    centre = col("clusters")[largest_index]
    return fits.select(
        "player_id",
        "game_pos",
        "fit_points",
        size("clusters").alias("n_clusters"),
        sizes.alias("cluster_sizes"),
        largest_index.alias("cluster_no"),
        centre.r2p.alias("r2p"),
        centre.bpm.alias("bpm"),
    )
