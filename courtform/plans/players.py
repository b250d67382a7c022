"""Queries on player identities and game participation."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import directory
from courtform.sources.tables import read_event_log, read_table


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ID, name and game combinations for events' named primary players."""
    return directory.entries(read_event_log(spark, data_dir))


def full_player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's participants, including those who are never an event's primary player."""
    return directory.get_game_participants(read_event_log(spark, data_dir))


def directory_slices(
    spark: SparkSession, data_dir: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Number the player directory's rows and split them into slices of 500 to process by range."""
    return directory.slice_directory(
        read_event_log(spark, data_dir), start=start, stop=stop
    )


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names in ``player_requests`` to IDs, flagging unknown and ambiguous names."""
    requests = read_table(spark, data_dir, "player_requests")
    return directory.look_up_players(read_event_log(spark, data_dir), requests)


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple IDs and IDs with multiple names, which break lookups by name."""
    return directory.conflicts(read_event_log(spark, data_dir))
