"""Queries on five-player lineups."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import lineups
from courtform.operators.long_run import fit_core_clusters
from courtform.operators.plus_minus import compute_adjusted_ratings
from courtform.operators.points import build_points
from courtform.sources.tables import read_event_log, read_table


def lineup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playing time and plus/minus for each five-player lineup."""
    return lineups.compute_unit_totals(read_event_log(spark, data_dir))


def lineup_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lineup by how much its players' core clusters differ from each other."""
    event_log = read_event_log(spark, data_dir)
    return lineups.diversity(
        lineups.compute_unit_totals(event_log),
        fit_core_clusters(build_points(event_log)),
    )


def lineup_optimisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lineups with the most diverse core clusters per team and season."""
    event_log = read_event_log(spark, data_dir)
    rosters = lineups.build_rosters(
        event_log, read_table(spark, data_dir, "game_teams")
    )
    return lineups.select_most_diverse_lineups(
        rosters, fit_core_clusters(build_points(event_log))
    )


def lineup_phase_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lineups per team and season that contribute most across rest phases."""
    event_log = read_event_log(spark, data_dir)
    rosters = lineups.build_rosters(
        event_log, read_table(spark, data_dir, "game_teams")
    )
    return lineups.propose_lineups(
        rosters,
        fit_core_clusters(build_points(event_log)),
        lineups.compute_unit_totals(event_log),
    )


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's plus/minus per 48 minutes, adjusted for teammates and opponents."""
    return compute_adjusted_ratings(read_event_log(spark, data_dir))
