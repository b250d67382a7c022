"""Queries over the full event log: event ordering, game context and data quality."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import events, quality
from courtform.schema import EVENT_KEY
from courtform.sources.tables import read_event_log, read_table


def event_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ten on-floor players and six credited players, preserving nulls."""
    return events.get_event_participants(read_event_log(spark, data_dir))


def event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log in event order, with global and per-game row numbers."""
    return events.number_events(read_event_log(spark, data_dir))


def score_margin_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's score margin, with the derived multiplier and close-game weights."""
    return events.events_with_margin(read_event_log(spark, data_dir)).select(
        *EVENT_KEY, "margin", "score_multiplier", "close_weight", "very_close_weight"
    )


def scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw scoring columns for ``game_requests``, to audit how points were recorded."""
    requests = read_table(spark, data_dir, "game_requests")
    return quality.select_scoring_columns(read_event_log(spark, data_dir), requests)


def game_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality errors per game that would distort floor time and credits."""
    return quality.count_game_errors(read_event_log(spark, data_dir))


def season_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each season's size and scoring columns from the SQL view ``all_seasons``."""
    return quality.summarise_seasons(read_event_log(spark, data_dir))


def approx_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct games, players and lineups per season, to size a full run cheaply."""
    return quality.estimate_season_sizes(read_event_log(spark, data_dir))
