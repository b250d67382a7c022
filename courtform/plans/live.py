"""Streaming queries that process all available input and return the stored result.

Tables and checkpoints are stored under ``output_dir``, which defaults to a new scratch directory.
Rerunning with the same directory processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.baselines import GameScorer, save_baselines
from courtform.jobs.event_table import EventTable
from courtform.schema import EVENT_KEY
from courtform.sources.scratch import create_scratch_folder
from courtform.sources.stored import StoredTable
from courtform.sources.tables import read_event_log, stream_table
from courtform.streaming.events import (
    follow_box_scores,
    stream_points,
    stream_rest_and_play,
)
from courtform.streaming.revisions import stream_new_game_scores, stream_revisions


def stream_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each player's box score from an event stream that may contain duplicates."""
    output_dir = output_dir or create_scratch_folder(spark)
    follow_box_scores(
        stream_table(spark, data_dir, "play_by_play"), output_dir
    ).awaitTermination()
    return StoredTable(spark, f"{output_dir}/box_scores").read()


def stream_rest_play(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update rest time, playing time and their ratio per player and game from the event stream."""
    output_dir = output_dir or create_scratch_folder(spark)
    events = stream_table(spark, data_dir, "play_by_play")
    stream_rest_and_play(events, output_dir).awaitTermination()
    return StoredTable(spark, f"{output_dir}/rest_play").read()


def stream_in_game_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write in-game performance points from the event stream, recomputing them on late events."""
    output_dir = output_dir or create_scratch_folder(spark)
    stream_points(
        stream_table(spark, data_dir, "play_by_play"), output_dir
    ).awaitTermination()
    return StoredTable(spark, f"{output_dir}/points").read()


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revision stream into the event table and return each revised event's outcome."""
    event_log = read_event_log(spark, data_dir)
    event_table = EventTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/events"
    )
    event_table.create(event_log)
    stream_revisions(
        stream_table(spark, data_dir, "event_revisions"), event_table
    ).awaitTermination()
    return event_table.outcomes(event_log).select(
        *EVENT_KEY,
        "revision_id",
        "outcome",
        "game_time",
        "player1_id",
        "assist_player_id",
        "block_player_id",
        "rebound_player_id",
        "steal_player_id",
    )


def stream_game_deviation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score in-progress games against stored baselines as events and corrections arrive."""
    output_dir = output_dir or create_scratch_folder(spark)
    save_baselines(read_event_log(spark, data_dir), output_dir)
    revisions = stream_table(spark, data_dir, "event_revisions")
    stream_new_game_scores(
        revisions, GameScorer(spark, output_dir), output_dir
    ).awaitTermination()
    return StoredTable(spark, f"{output_dir}/scores").read().drop("baseline_points")
