"""Queries on timelines, event values and the performance points derived from them."""

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.export import features
from courtform.operators import scoring, timeline
from courtform.operators.cohorts import assign_cohorts
from courtform.operators.directory import with_player_names
from courtform.operators.points import (
    build_points,
    is_sampled,
    compute_point_values,
    split_points,
)
from courtform.schema import CREDITS, POINT_KEY
from courtform.settings import IN_GAME
from courtform.sources.tables import read_event_log


def player_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's on-floor status and cumulative rest and playing time at every event."""
    return timeline.build_pooled_timeline(read_event_log(spark, data_dir)).select(
        *POINT_KEY,
        "game_time",
        "on_floor",
        "duration",
        "total_rest",
        "total_play",
        "net_play",
        "r2p_ratio",
    )


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's floor and bench stints, with preceding rest time and BPM added."""
    return timeline.build_stints(read_event_log(spark, data_dir))


def event_bpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box-score credits and BPM added for each player involved in each event."""
    event_credits = scoring.compute_event_credits(read_event_log(spark, data_dir))
    return event_credits.select(*POINT_KEY, *CREDITS, "bpm_added")


def net_free_throw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event values computed with and without free throws in the running points total."""
    return scoring.compute_net_and_plain_credits(
        read_event_log(spark, data_dir)
    ).select(
        *POINT_KEY, "pts", "three_made", "bpm_added", "plain_pts", "plain_bpm_added"
    )


def performance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per contribution: the player's pooled rest-to-play ratio and BPM added."""
    event_log = read_event_log(spark, data_dir)
    return with_player_names(build_points(event_log), event_log).select(
        "player_id",
        "player_name",
        "game_id",
        "event_num",
        "game_time",
        "r2p_ratio",
        "bpm_added",
    )


def performance_points_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide feature table: each point with playing time, credits and score context."""
    return features(read_event_log(spark, data_dir), wide=True)


def in_game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance points with rest and playing time accumulated separately per game."""
    return build_points(read_event_log(spark, data_dir), IN_GAME)


def game_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each player's games and assign the baseline and comparison cohorts."""
    return assign_cohorts(compute_point_values(read_event_log(spark, data_dir)))


def point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the performance points for fast model fitting."""
    points = build_points(read_event_log(spark, data_dir))
    return points.filter(is_sampled()).select(*POINT_KEY, "r2p_ratio", "bpm_added")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the performance points deterministically into 70% training and 30% test sets."""
    return split_points(build_points(read_event_log(spark, data_dir)))
