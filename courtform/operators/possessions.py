"""Possessions: consecutive events in a game during which one side has the ball."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    nullif,
    sort_array,
    try_divide,
)

from courtform.functions.numeric import sum_bpm
from courtform.functions.players import players_on_floor, side_sign
from courtform.operators.directory import get_player_games
from courtform.operators.events import (
    deduplicate_events,
    has_no_oversized_games,
    with_size_metadata,
    sequenced_events,
)
from courtform.operators.ordering import Recap, with_running_aggregates
from courtform.operators.scoring import credit_events
from courtform.schema import CREDIT_SOURCES, LINEUP, PLAYER_GAME_KEY, ROLES
from courtform.settings import IN_GAME
from courtform.sources.scratch import pin

# Player columns that identify the side in possession, most reliable first.
_BALL_HANDLER_COLUMNS = tuple(ROLES[credit] for credit in ("fga", "fta", "tov", "reb"))


def with_possessions(log: DataFrame) -> DataFrame:
    """Return each event's lineup and ``possession``: the possession's first event number, or null.

    A side has possession when the event's ball handler appears only in its lineup. Otherwise the
    previous possession is forward-filled. The value is null until either side has had the ball.
    """
    side = nullif(side_sign("handler"), lit(0))
    plays = log.withColumn("handler", coalesce(*_BALL_HANDLER_COLUMNS)).withColumn(
        "side", side
    )
    events = sequenced_events(
        plays, "side", *LINEUP, previous={"last_side": col("side")}
    )
    possession_start = expr(
        "IF(side != coalesce(last_side, 0), event_num, NULL) AS opens"
    )
    flagged_events = events.select(
        "game_id", "event_num", "game_time", *LINEUP, possession_start
    )
    aggregates = {"opened": Recap.latest(col("opens"))}
    order = ("game_time", "event_num")
    filled_events = with_running_aggregates(
        flagged_events,
        ["game_id"],
        order,
        aggregates,
        has_no_oversized_games(flagged_events),
    )
    return filled_events.withColumn("possession", coalesce("opens", "opened"))


def compute_value_per_possession(log: DataFrame) -> DataFrame:
    """Compute game possessions, on-floor possessions and BPM added per player and game.

    Sides alternate, so 100 possessions per side is 200 in total.
    """
    log = with_size_metadata(log)
    lineups = with_possessions(log).filter("possession IS NOT NULL")
    player_ids = flatten(collect_set(sort_array(players_on_floor())))
    # Add a null sentinel player to every possession; its count is the game's possession total.
    ids_with_sentinel = array_union(player_ids, array(lit(None).cast("bigint")))
    possessions = lineups.groupBy("game_id", "possession").agg(
        ids_with_sentinel.alias("seated")
    )
    player_possessions = possessions.withColumn("player_id", explode("seated"))
    player_counts = pin(
        player_possessions.groupBy(*PLAYER_GAME_KEY).agg(
            count("*").alias("n_possessions")
        )
    )
    game_counts = player_counts.filter("player_id IS NULL")
    game_counts = game_counts.selectExpr("game_id", "n_possessions AS game_possessions")

    games = get_player_games(log)
    credited_events = credit_events(
        deduplicate_events(log, *CREDIT_SOURCES), games, IN_GAME
    )
    bpm_totals = credited_events.groupBy(*PLAYER_GAME_KEY).agg(
        sum_bpm(col("bpm_added")).alias("bpm_total")
    )
    return (
        games.join(game_counts, "game_id", "left")
        .join(player_counts, list(PLAYER_GAME_KEY), "left")
        .join(bpm_totals, list(PLAYER_GAME_KEY), "left")
        .fillna(0)
        .withColumn("bpm_per_100", try_divide(200 * col("bpm_total"), "n_possessions"))
    )
