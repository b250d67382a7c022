"""Performance points: the player's rest-to-play ratio and BPM added for each contribution."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from courtform.functions.numeric import uniform_draw
from courtform.operators import directory, scoring, timeline
from courtform.operators.events import (
    deduplicate_events,
    events_with_margin,
    with_size_metadata,
)
from courtform.operators.picking import filter_by_keys
from courtform.operators.pooling import BLOCK_COLUMNS
from courtform.schema import CREDIT_SOURCES, CREDITS, LINEUP, POINT_KEY
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import pin

POINT_COLUMNS = (
    *POINT_KEY,
    "game_time",
    "total_rest",
    "total_play",
    "r2p_ratio",
    "bpm_added",
)
_FLOOR_TIME_COLUMNS = ("on_floor", "duration", "rest_duration", "play_duration")
DETAIL_COLUMNS = (*_FLOOR_TIME_COLUMNS, *CREDITS, "margin", "score_multiplier")

IS_POINT = "bpm_added != 0"
HAS_CREDIT = f"{' + '.join(CREDITS)} > 0"


def _filter_to_players(
    log: DataFrame, players: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    if players is None:
        return log, None
    player_ids = pin(players.select("player_id"))
    return directory.filter_to_player_games(log, player_ids), player_ids


def prepare_log_and_careers(
    log: DataFrame, settings: Settings = DEFAULT, players: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the log with size metadata and its ``career_games``, filtered to ``players`` if given."""
    log, player_ids = _filter_to_players(log, players)
    return with_size_metadata(log), scoring.career_games(
        log, settings.net_free_throws, player_ids
    )


def build_points(
    log: DataFrame, settings: Settings = DEFAULT, players: DataFrame | None = None
) -> DataFrame:
    """Build one row of ``POINT_COLUMNS`` per player and event with non-zero BPM added.

    If ``players``, a DataFrame with a ``player_id`` column, is given, only their games are
    processed. A player's points do not depend on which other players are selected.
    """
    if settings.scope == "pooled":
        return build_career_points(
            *prepare_log_and_careers(log, settings, players), settings
        )
    log, player_ids = _filter_to_players(log, players)
    games = directory.get_player_games(log)
    games = (
        games if player_ids is None else filter_by_keys(games, player_ids, "player_id")
    )
    return build_career_points(log, games, settings)


def build_cohort_points(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Build points for the baseline and comparison games. Later games may be omitted."""
    first_games = settings.compared_positions.stop
    return build_career_points(
        *prepare_log_and_careers(log, settings), settings, first_games=first_games
    )


def build_career_points(
    log: DataFrame,
    careers: DataFrame,
    settings: Settings = DEFAULT,
    extra_columns: Sequence[str] = (),
    first_games: int | None = None,
) -> DataFrame:
    """Build points for the players in ``careers``, passing through their events' ``extra_columns``.

    If ``first_games`` is set, points after a player's first that many games with points may be
    omitted.
    """
    if settings.scope == "game":
        scored_events = compute_in_game_credits(log, careers, settings, extra_columns)
        return scored_events.filter(IS_POINT).select(*POINT_COLUMNS, *extra_columns)
    events = deduplicate_events(log, *extra_columns, *CREDIT_SOURCES)
    credited_events = scoring.credit_events(events, careers, settings)
    return _pooled(credited_events, log, careers, extra_columns, first_games)


def compute_in_game_credits(
    log: DataFrame,
    games: DataFrame,
    settings: Settings,
    extra_columns: Sequence[str] = (),
    with_margin: bool = False,
) -> DataFrame:
    """Compute in-game rest and value at the key events of each player in ``games``."""
    key_events = timeline.select_key_events(
        log, games, *extra_columns, with_margin=with_margin
    )
    return scoring.with_value(
        timeline.with_game_rest(key_events), replace(settings, scope="game")
    )


def _pooled(
    credited_events: DataFrame,
    log: DataFrame,
    careers: DataFrame,
    extra_columns: Sequence[str],
    first_games: int | None = None,
    wanted: str = IS_POINT,
) -> DataFrame:
    marks = credited_events.filter(wanted).select(
        *POINT_KEY, *BLOCK_COLUMNS, "game_time", "bpm_added", *extra_columns
    )
    return timeline.with_pooled_rest(marks, log, careers, first_games).select(
        *POINT_COLUMNS, *extra_columns
    )


def build_seasonal_points(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Build points that include the ``season`` of each event."""
    return build_career_points(
        *prepare_log_and_careers(log, settings), settings, ["season"]
    )


def detailed_points(
    log: DataFrame,
    settings: Settings = DEFAULT,
    players: DataFrame | None = None,
    wanted: str = IS_POINT,
) -> DataFrame:
    """Like ``build_points``, but add ``DETAIL_COLUMNS``: floor time, credits and score context.

    Pass ``wanted=HAS_CREDIT`` to also keep events whose weighted credits sum to zero.
    """
    log, careers = prepare_log_and_careers(log, settings, players)
    if settings.scope == "game":
        scored_events = compute_in_game_credits(
            log, careers, settings, with_margin=True
        )
        timed_events = timeline.with_durations(
            scored_events.withColumn("next_start", col("game_time"))
        )
        return timed_events.filter(wanted).select(*POINT_COLUMNS, *DETAIL_COLUMNS)
    events = events_with_margin(log, *LINEUP, *CREDIT_SOURCES)
    credited_events = timeline.with_durations(
        scoring.credit_events(events, careers, settings)
    )
    return _pooled(credited_events, log, careers, DETAIL_COLUMNS, wanted=wanted)


def compute_point_values(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Compute points without the rest-to-play ratio, which avoids building the timeline."""
    return (
        scoring.compute_event_credits(log, settings)
        .filter(IS_POINT)
        .select(*POINT_KEY, "bpm_added")
    )


def compute_point_values_with_margin(
    log: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Like ``compute_point_values``, but add the current score margin and its derived weights."""
    events = events_with_margin(log, *CREDIT_SOURCES)
    careers = scoring.career_games(log, settings.net_free_throws)
    return scoring.credit_events(events, careers, settings).filter(IS_POINT)


def is_sampled(fraction: float = 0.1, seed: int = 42) -> Column:
    """Return a sampling predicate based on the point key, so it is stable across retries and reruns."""
    return uniform_draw(lit(f"sample {seed}"), *POINT_KEY) < fraction


def is_training(fraction: float = 0.7, seed: int = 42) -> Column:
    """Return whether a point is in the training split, independently of ``is_sampled``."""
    return uniform_draw(lit(f"split {seed}"), *POINT_KEY) < fraction


def split_points(points: DataFrame) -> DataFrame:
    """Return each point's key, coordinates and ``split_name`` (``train`` or ``test``)."""
    split_name = when(is_training(), "train").otherwise("test").alias("split_name")
    return points.select(*POINT_KEY, "r2p_ratio", "bpm_added", split_name)
