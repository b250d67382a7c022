"""Queries that score how far players' games deviate from their baselines.

Queries that persist tables write to ``output_dir``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.player_index import PlayerIndex
from courtform.jobs.report import publish_report, publish_requested
from courtform.jobs.study import run_study
from courtform.operators import consistency, teams
from courtform.operators.directory import get_player_names
from courtform.operators.points import build_points, build_cohort_points
from courtform.settings import IN_GAME, REPEATABLE, Settings
from courtform.sources.scratch import create_scratch_folder
from courtform.sources.tables import read_event_log, read_table

_GAME_COLUMNS = ("player_id", "game_id", "game_pos")
_COMPARISON_COLUMNS = ("comparable", "baseline_set", "game_set", "deviation")


def consistency_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each player's mean distance between their game clusters and baseline clusters."""
    return publish_report(
        read_event_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    )


def consistency_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Publish consistency scores for the players named in ``player_requests``.

    ``index_dir`` optionally points to a ``PlayerIndex`` of the log.
    """
    index = PlayerIndex(spark, index_dir) if index_dir else None
    log = read_event_log(spark, data_dir)
    requests = read_table(spark, data_dir, "player_requests")
    return publish_requested(
        log, requests, output_dir or create_scratch_folder(spark), index=index
    )


def repeatable_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic consistency scores for publishing and audits."""
    return consistency.report(read_event_log(spark, data_dir), REPEATABLE)


def custom_settings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis for each of ``weight_sets``, with in-game rest and net free throws."""
    settings = Settings(
        scope="game", net_free_throws=True, repeatable=True, tie_places=9
    )
    log = read_event_log(spark, data_dir)
    weight_sets = read_table(spark, data_dir, "weight_sets")
    report = run_study(
        log, output_dir or create_scratch_folder(spark), settings, weight_sets
    )
    return report.drop("weights", "settings")


def consistency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players from most to least consistent, with each player's highest-deviation game."""
    return consistency.rank_players(read_event_log(spark, data_dir))


def consistency_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval per score to separate real differences from noise."""
    return consistency.bootstrap_score_intervals(game_deviation(spark, data_dir))


def standardised_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores standardised per player, so that reserves and starters are comparable."""
    log = read_event_log(spark, data_dir)
    fits = consistency.standardised_fits(build_cohort_points(log), REPEATABLE)
    return consistency.build_report(fits, get_player_names(log))


def consistency_by_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deterministic score for each cluster count from 2 to 6."""
    points = build_cohort_points(read_event_log(spark, data_dir))
    return consistency.scores_by_cluster_count(points, range(2, 7), REPEATABLE)


def game_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compared game's deviation from baseline by minimum-cost matching of centres."""
    deviations = consistency.compute_game_deviations(
        build_cohort_points(read_event_log(spark, data_dir))
    )
    return deviations.select(*_GAME_COLUMNS, *_COMPARISON_COLUMNS)


def centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between each compared game's centres and the baseline centres."""
    return consistency.compute_centre_distances(game_deviation(spark, data_dir))


def in_game_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games and players using in-game rest, so no compared game leaks into the baseline."""
    deviations = consistency.compute_game_deviations(
        build_points(read_event_log(spark, data_dir), IN_GAME), IN_GAME
    )
    return consistency.with_player_scores(deviations).select(
        *_GAME_COLUMNS, "fit_points", *_COMPARISON_COLUMNS, "n_games", "variance_metric"
    )


def rolling_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game of a player's career with a rolling baseline of the previous 30 games."""
    deviations = consistency.rolling_deviations(
        build_points(read_event_log(spark, data_dir))
    )
    return deviations.select(
        *_GAME_COLUMNS, "baseline_points", "game_points", *_COMPARISON_COLUMNS
    )


def team_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season results with its players' mean deviation from their baselines."""
    log = read_event_log(spark, data_dir)
    deviations = consistency.rolling_deviations(build_points(log))
    return teams.compute_season_records(
        log, read_table(spark, data_dir, "game_teams"), deviations
    )
