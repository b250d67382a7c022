"""Build per-player timelines of play and rest durations.

An event lasts until the next one. Its duration counts as play for the players in its lineup and as
rest for the game's other players. The rest-to-play ratio is cumulative rest over cumulative play.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from courtform.functions.credits import box_score_flags
from courtform.functions.numeric import sum_bpm
from courtform.functions.players import is_credited, is_on_floor, players_on_floor
from courtform.operators import pooling
from courtform.operators.directory import get_player_games
from courtform.operators.events import (
    events_with_margin,
    has_no_oversized_games,
    with_size_metadata,
    sequenced_events,
    ticks,
    with_player_running_aggregates,
)
from courtform.operators.ordering import Recap
from courtform.operators.scoring import career_games, with_value
from courtform.schema import CREDIT_SOURCES, LINEUP, PLAYER_GAME_KEY, POINT_KEY
from courtform.settings import DEFAULT, Settings


def _with_ratio(df: DataFrame) -> DataFrame:
    ratio = coalesce(try_divide("total_rest", "total_play"), lit(0.0))
    return df.withColumn("r2p_ratio", ratio)


def with_durations(events: DataFrame) -> DataFrame:
    """Add ``on_floor``, ``duration`` and its split into ``rest_duration`` and ``play_duration``.

    Expects sequenced events joined to ``career_games``. A game's last event lasts until the start
    time of the player's next game, clamped at zero. In their last game its duration is null.
    """
    elapsed = coalesce("next_time", "next_start") - col("game_time")
    return events.withColumns(
        {"on_floor": is_on_floor(), "duration": when(elapsed < 0, 0).otherwise(elapsed)}
    ).withColumns(
        {
            "rest_duration": expr("IF(on_floor, 0, duration)"),
            "play_duration": expr("IF(on_floor, duration, 0)"),
        }
    )


def with_pooled_rest(
    player_events: DataFrame,
    log: DataFrame,
    careers: DataFrame,
    max_games: int | None = None,
) -> DataFrame:
    """Apply ``pooling.with_totals`` and add the rest-to-play ratio."""
    return _with_ratio(pooling.with_totals(player_events, log, careers, max_games))


def build_pooled_timeline(log: DataFrame) -> DataFrame:
    """Return one row per player and event in their games, with pooled totals and their ratio."""
    log, careers = with_size_metadata(log), career_games(log)
    if has_no_oversized_games(log):
        totals = _with_ratio(pooling.compute_event_totals(log, careers))
    else:
        player_events = with_durations(
            sequenced_events(log, *LINEUP, players=careers)
        ).select(
            *POINT_KEY, *pooling.BLOCK_COLUMNS, "game_time", "on_floor", "duration"
        )
        totals = with_pooled_rest(player_events, log, careers)
    return totals.withColumn("net_play", col("total_play") - col("total_rest"))


def select_key_events(
    log: DataFrame, player_games: DataFrame, *columns: str, with_margin: bool = False
) -> DataFrame:
    """Select key events for each player in ``player_games``, with ``columns`` and credit flags.

    Key events are the game's first and last events, the player's substitutions, and events credited
    to the player. The player's state does not change between consecutive key events.
    """
    lag_columns = {"previous_lineup": players_on_floor()}
    was_on_floor = expr("array_contains(previous_lineup, player_id) IS TRUE")
    sequence_fn = events_with_margin if with_margin else sequenced_events
    return (
        sequence_fn(
            log,
            *columns,
            *LINEUP,
            *CREDIT_SOURCES,
            previous=lag_columns,
            players=player_games
        )
        .withColumns({"on_floor": is_on_floor(), "was_on_floor": was_on_floor})
        .withColumn(
            "opens_stint", expr("previous_lineup IS NULL OR on_floor != was_on_floor")
        )
        .filter(expr("opens_stint OR next_time IS NULL") | is_credited())
        .withColumns(box_score_flags())
    )


def with_game_rest(key_events: DataFrame) -> DataFrame:
    """Add cumulative in-game rest, play and their ratio to the output of ``select_key_events``.

    Play time is the sum of a player's sub-out times minus the sum of their sub-in times. A stint
    still in progress is counted up to the end of the current event.
    """
    event_end = coalesce("next_time", "game_time")
    signed_sub_time = expr("(INT(was_on_floor) - INT(on_floor)) * game_time")
    open_stint_end = when(col("on_floor"), event_end).otherwise(0)
    aggregates = {
        "crossed": Recap.total(signed_sub_time),
        "opened": Recap.least(col("game_time")),
    }
    play_time = col("crossed") + signed_sub_time + open_stint_end
    rest_time = event_end - coalesce("opened", "game_time") - play_time
    totals = {"total_rest": rest_time, "total_play": play_time}
    return _with_ratio(
        with_player_running_aggregates(key_events, **aggregates)
        .withColumns(totals)
        .drop(*aggregates)
    )


def game_totals(log: DataFrame) -> DataFrame:
    """Return rest and play totals per player and game, with ``on_floor`` as of the latest event."""
    duration = coalesce(col("next_time") - col("game_time"), lit(0))
    on_floor = col("on_floor")
    totals = (
        ticks(log)
        .join(get_player_games(log), "game_id")
        .withColumn("on_floor", is_on_floor())
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            F.sum(when(~on_floor, duration).otherwise(0)).alias("total_rest"),
            F.sum(when(on_floor, duration).otherwise(0)).alias("total_play"),
            bool_or(on_floor & col("next_time").isNull()).alias("on_floor"),
        )
    )
    return _with_ratio(totals).select(
        *PLAYER_GAME_KEY, "total_rest", "total_play", "r2p_ratio", "on_floor"
    )


def build_stints(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sessionise each player's games into alternating on-floor and bench stints.

    The event that starts a stint also ends the previous one, so it is duplicated into both and
    flagged with ``closes``. Each stint is then a plain aggregate, with no window over other stints.
    """
    opens_stint = col("opens_stint")
    game_time = col("game_time")
    key_events = with_player_running_aggregates(
        with_value(
            select_key_events(log, career_games(log, settings.net_free_throws)),
            settings,
        ),
        earlier_stints=Recap.total(opens_stint.cast("int")),
        previous_start=Recap.latest(when(opens_stint, game_time)),
    )
    is_substitution = opens_stint & (col("earlier_stints") > 0)
    is_in_stint = ~col("closes")
    closes_flags = when(is_substitution, lit([False, True])).otherwise(lit([False]))
    enters_floor = is_in_stint & opens_stint & col("on_floor")
    credited_bpm = when(is_in_stint & is_credited(), col("bpm_added")).otherwise(0)
    return (
        key_events.withColumn("closes", explode(closes_flags))
        .withColumn(
            "stint_no", expr("INT(earlier_stints + INT(opens_stint) - INT(closes))")
        )
        .groupBy(*PLAYER_GAME_KEY, "stint_no")
        .agg(
            bool_or(is_in_stint & col("on_floor")).alias("on_floor"),
            F.min(game_time).alias("start_time"),
            F.max(game_time).alias("end_time"),
            (
                F.max(col("position") + is_in_stint.cast("int")) - F.min("position")
            ).alias("n_events"),
            F.max(when(enters_floor, game_time - col("previous_start"))).alias(
                "rest_before"
            ),
            sum_bpm(credited_bpm).alias("bpm_total"),
        )
    )
