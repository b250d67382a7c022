"""Score player consistency by comparing each game with the player's baseline.

A game's *deviation* is the matching distance between its cluster centres and the baseline's. It is
defined only when both have all k centres. A player's ``variance_metric`` is their mean deviation;
higher values indicate a less consistent player.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    lit,
    min_by,
    percentile,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from courtform.functions import geometry
from courtform.functions.geometry import AXES
from courtform.functions.numeric import (
    array_stddev,
    array_sum,
    snap_to_zero,
    uniform_draw,
)
from courtform.operators import cohorts, profiles
from courtform.operators.directory import get_player_names, select_display_names
from courtform.operators.game_points import POINT_ARRAY_COLUMNS, GamePoints
from courtform.operators.ordering import with_offsets
from courtform.operators.points import (
    build_career_points,
    build_cohort_points,
    prepare_log_and_careers,
)
from courtform.operators.scoring import get_career_spellings
from courtform.operators.skew import Lookup, spread
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import pin

REPORT_COLUMNS = ("player_id", "player_name", "n_games", "variance_metric")


def _with_deviation(fits: DataFrame, k: int | str) -> DataFrame:
    """Add the ``deviation`` between ``clusters`` and ``baseline_clusters``."""
    return (
        fits.withColumn("baseline_set", geometry.extract_centres("baseline_clusters"))
        .withColumn("game_set", geometry.extract_centres("clusters"))
        .withColumn(
            "comparable", expr(f"size(baseline_set) = {k} AND size(game_set) = {k}")
        )
        .withColumn(
            "deviation", geometry.matching_distance("baseline_set", "game_set", k)
        )
        .drop("baseline_clusters")
    )


def _is_baseline() -> Column:
    return col("game_pos") == cohorts.BASELINE_POS


def _with_player_baseline(fits: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the player's baseline to each game. A window partition holds at most one cohort's fits."""
    baseline = first(when(_is_baseline(), col("clusters")), ignorenulls=True)
    player_baseline = baseline.over(Window.partitionBy("player_id", *partition_cols))
    return fits.drop(*POINT_ARRAY_COLUMNS).withColumn(
        "baseline_clusters", when(~_is_baseline(), player_baseline)
    )


def _deterministic_mean(deviations: Column) -> Column:
    """Average an array of deviations, summing in sorted order for exact reproducibility."""
    total = array_sum(sort_array(deviations))
    return snap_to_zero(try_divide(total, size(deviations)))


def _score_aggregates() -> list[Column]:
    return [
        count("deviation").alias("n_games"),
        _deterministic_mean(collect_list("deviation")).alias("variance_metric"),
    ]


def compare_fits(
    points: DataFrame, settings: Settings = DEFAULT, *partition_cols: str
) -> DataFrame:
    """Return baseline and game fits with ``baseline_set``, ``game_set`` and ``deviation``.

    Baseline rows are kept with a null deviation, so players with no compared games still appear.
    ``partition_cols`` must be constant for each player. Input that is already partitioned by these
    columns is not shuffled.
    """
    fits = profiles.fit_cohorts(points, settings, *partition_cols)
    return _with_deviation(_with_player_baseline(fits, *partition_cols), settings.k)


def compute_game_deviations(
    points: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Return the output of ``compare_fits`` without the baseline rows."""
    return compare_fits(points, settings).filter(~_is_baseline())


def compute_centre_distances(deviations: DataFrame) -> DataFrame:
    """Compute pairwise Manhattan distances between each game's k centres and its baseline's."""
    baseline, game = col("baseline"), col("game")
    return (
        deviations.select(
            "*", posexplode("baseline_set").alias("baseline_no", "baseline")
        )
        .select("*", posexplode("game_set").alias("game_no", "game"))
        .select(
            "player_id",
            "game_id",
            col("baseline_no").alias("baseline_cluster_no"),
            col("game_no").alias("game_cluster_no"),
            baseline.r2p.alias("baseline_r2p"),
            baseline.bpm.alias("baseline_bpm"),
            game.r2p.alias("game_r2p"),
            game.bpm.alias("game_bpm"),
            expr(geometry.manhattan_sql("baseline", "game")).alias("distance"),
        )
    )


def with_player_scores(deviations: DataFrame) -> DataFrame:
    """Add the player's ``n_games`` and ``variance_metric`` to each compared game."""
    player_window = Window.partitionBy("player_id")
    return deviations.withColumns(
        {
            "n_games": count("deviation").over(player_window),
            "variance_metric": _deterministic_mean(
                collect_list("deviation").over(player_window)
            ),
        }
    )


def compute_player_scores(comparisons: DataFrame) -> DataFrame:
    """Aggregate ``compare_fits`` output into ``n_games`` and ``variance_metric`` per player."""
    return comparisons.groupBy("player_id").agg(*_score_aggregates())


def build_report(comparisons: DataFrame, player_names: DataFrame) -> DataFrame:
    """Build the report by joining ``compute_player_scores`` output with ``player_names``."""
    return _join_player_names(compute_player_scores(comparisons), player_names)


def _join_player_names(scores: DataFrame, player_names: DataFrame) -> DataFrame:
    return scores.join(player_names, "player_id", "left").select(*REPORT_COLUMNS)


def report(
    log: DataFrame, settings: Settings = DEFAULT, players: DataFrame | None = None
) -> DataFrame:
    """Score every player with at least one performance point, optionally limited to ``players``."""
    log, careers = prepare_log_and_careers(log, settings, players)
    return _join_player_names(
        compute_career_scores(log, careers, settings),
        select_display_names(get_career_spellings(careers)),
    )


def compute_career_scores(
    log: DataFrame, careers: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Score the players in ``careers``, using two more scans: stat credits and game clocks."""
    points = build_career_points(
        log, careers, settings, first_games=settings.compared_positions.stop
    )
    return compute_player_scores(compare_fits(points, settings))


def rank_players(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rank scored players (``place`` 1 is most consistent) and add their highest-deviation game."""
    comparable_games = compute_game_deviations(
        build_cohort_points(log, settings), settings
    ).filter("comparable")
    scores = comparable_games.groupBy("player_id").agg(
        *_score_aggregates(),
        min_by("game_id", struct(-col("deviation"), "game_id")).alias("worst_game_id"),
        F.max("deviation").alias("worst_deviation"),
    )
    scores_with_names = pin(scores.join(get_player_names(log), "player_id", "left"))
    return with_offsets(
        scores_with_names, [], ["variance_metric", "player_id"], "ahead"
    ).select(
        *REPORT_COLUMNS,
        (col("ahead") + 1).alias("place"),
        "worst_game_id",
        "worst_deviation",
    )


def bootstrap_score_intervals(
    deviations: DataFrame, confidence_level: float = 0.9, n_resamples: int = 400
) -> DataFrame:
    """Return each score with percentile bootstrap bounds ``low`` and ``high`` (Efron, 1979).

    ``deviations`` is the output of ``compute_game_deviations``. Each player's sample is small and
    long-tailed, so an interval based on the standard error would be misleading. Sampling is
    hash-based and deterministic across runs.
    """
    sorted_deviations = sort_array(collect_list("deviation")).alias("deviations")
    player_scores = (
        deviations.filter("comparable")
        .groupBy("player_id")
        .agg(*_score_aggregates(), sorted_deviations)
    )
    sample_index = floor(
        uniform_draw("player_id", "resample", "draw") * col("n_games")
    ).cast("int")
    score_cols = ["player_id", "n_games", "variance_metric"]
    return (
        spread(player_scores, "player_id")
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("draw", explode(sequence(lit(1), "n_games")))
        .groupBy(*score_cols, "resample")
        .agg(avg(get("deviations", sample_index)).alias("resampled"))
        .groupBy(*score_cols)
        .agg(
            percentile("resampled", (1 - confidence_level) / 2).alias("low"),
            percentile("resampled", (1 + confidence_level) / 2).alias("high"),
        )
    )


def standardised_fits(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Like ``compare_fits``, but scale each axis by its standard deviation in the player's baseline.

    Without scaling, bench players' large ratios dominate the value axis and make them all appear
    inconsistent. An axis that is constant in the baseline is not scaled.
    """

    def compute_row_stddevs(members: DataFrame) -> DataFrame:
        return members.groupBy("set_no").agg(geometry.point(*map(stddev_pop, AXES)))

    def baseline_scale(axis: str) -> Column:
        stddev = col("spread")[axis]
        scale = when(_is_baseline(), when(stddev > 1e-9, stddev).otherwise(1.0))
        return F.max(scale).over(Window.partitionBy("player_id"))

    game_points = GamePoints(points)
    array_stddevs = geometry.point(
        *(array_stddev(col("points")[axis]) for axis in AXES)
    )
    point_sets = game_points.with_summary(
        profiles.build_cohort_sets(game_points, settings),
        "spread",
        array_stddevs,
        compute_row_stddevs,
    )
    point_sets = point_sets.withColumns(
        {
            scale_col: baseline_scale(axis)
            for axis, scale_col in profiles.AXIS_UNIT_COLUMNS.items()
        }
    )
    fits = profiles.with_clusters(game_points, point_sets.drop("spread"), settings)
    return _with_deviation(_with_player_baseline(fits), settings.k)


def scores_by_cluster_count(
    points: DataFrame, ks: Iterable[int], settings: Settings = DEFAULT
) -> DataFrame:
    """Score each player for every cluster count in ``ks``, in a single pass over the points."""
    game_points = GamePoints(points)
    point_sets = profiles.build_cohort_sets(game_points, settings).withColumn(
        "k", explode(lit(list(ks)))
    )
    fits = profiles.with_clusters(game_points, point_sets, settings)
    comparisons = _with_deviation(_with_player_baseline(fits, "k"), "k")
    return comparisons.groupBy("player_id", "k").agg(*_score_aggregates())


def rolling_deviations(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Compare each game in a career with a rolling baseline of the immediately preceding games."""
    game_points = GamePoints(points)
    game_cols = ["player_id", "game_id", "game_pos"]
    point_sets = cohorts.with_trailing_points(
        cohorts.number_games(game_points.sets), settings.baseline_games
    )
    baselines = profiles.with_clusters(game_points, point_sets, settings).selectExpr(
        *game_cols,
        "fit_points AS game_points",
        "clusters AS game_clusters",
        "trailing.*",
    )
    fits = profiles.with_clusters(game_points, baselines, settings).selectExpr(
        *game_cols,
        "fit_points AS baseline_points",
        "game_points",
        "clusters AS baseline_clusters",
        "game_clusters AS clusters",
    )
    return _with_deviation(fits, settings.k)


def compare_to_baselines(
    baselines: Lookup, points: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Compare each game in ``points`` with a previously fitted baseline.

    ``baselines`` holds ``baseline_points`` and ``baseline_clusters`` per player. Games of players
    without a baseline are kept, with an empty ``baseline_set``.
    """
    fits = profiles.fit_games(points, settings).drop(*POINT_ARRAY_COLUMNS)
    return _with_deviation(baselines.join(fits, "left"), settings.k).select(
        "player_id",
        "game_id",
        coalesce("baseline_points", lit(0)).alias("baseline_points"),
        col("fit_points").alias("game_points"),
        "comparable",
        "baseline_set",
        "game_set",
        "deviation",
    )
