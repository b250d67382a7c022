"""Attribute events to players and weight their credits to compute box plus/minus (BPM) added.

The log records only the scorer's running total (``tally``), not the value of each shot, so points
are the difference between consecutive tallies. Under the pooled scope a player's games form one
sequence, so a game's first event is compared with the final tally of the player's previous game.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
)

from courtform.functions.credits import (
    box_plus_minus,
    box_score_flags,
    valid_points_or_zero,
)
from courtform.functions.players import distinct_ids, is_credited, primary_player_id
from courtform.operators.events import (
    deduplicate_events,
    has_no_oversized_games,
    with_size_metadata,
    with_player_running_aggregates,
)
from courtform.operators.ordering import Recap, partition_by_range, with_neighbours
from courtform.operators.picking import filter_by_keys
from courtform.operators.pooling import BLOCK_COLUMNS, assign_blocks
from courtform.operators.sizes import most_events, with_max_events_metadata
from courtform.schema import (
    CREDIT_SOURCES,
    EVENT_KEY,
    PLAYER_GAME_KEY,
    POINT_KEY,
    ROLES,
)
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import pin


def explode_player_roles(
    events: DataFrame, roles: Iterable[str] = ROLES.values()
) -> DataFrame:
    """Return one row per event and distinct ``player_id`` in ``roles``, with the credit flags."""
    exploded = events.withColumn("player_id", explode_outer(distinct_ids(roles)))
    return exploded.filter("player_id IS NOT NULL").withColumns(box_score_flags())


def _with_net_tally(rows: DataFrame) -> DataFrame:
    with_ftm = with_player_running_aggregates(rows, earlier_ftm=Recap.total(col("ftm")))
    return with_ftm.withColumn("net_tally", expr("tally - ftm - earlier_ftm")).drop(
        "earlier_ftm"
    )


def _last_non_null(column: str) -> Column:
    """Return an aggregate for the column's last non-null value in event order."""
    return expr(
        f"max_by({column}, IF({column} IS NULL, NULL, struct(game_time, event_num)))"
    )


def _get_final_net_tallies(log: DataFrame) -> DataFrame:
    scoring_events = with_size_metadata(log).filter("shot_made OR free_throw_made")
    scores = explode_player_roles(scoring_events, (ROLES["fga"], ROLES["fta"]))
    scores = _with_net_tally(
        scores.select(*POINT_KEY, "game_time", "tally", "ftm").distinct()
    )
    return scores.groupBy(*PLAYER_GAME_KEY).agg(
        _last_non_null("net_tally").alias("net_tally")
    )


def _summarise_player_games(log: DataFrame) -> DataFrame:
    """Aggregate names and final tally per player and game, with the game's first event and size.

    To need only one scan, each event is grouped under its primary player (or null), and each made
    shot is also grouped under its scorer.
    """
    is_score = expr("shot_made AND total_points_scored IS NOT NULL")
    roles = explode(when(is_score, lit([True, False])).otherwise(lit([True])))
    is_primary = col("leads")
    game_window = Window.partitionBy("game_id")
    return (
        log.withColumn("leads", roles)
        .select(
            *EVENT_KEY,
            "game_time",
            is_primary,
            when(is_primary, primary_player_id())
            .otherwise(col(ROLES["fga"]))
            .alias("player_id"),
            when(is_primary, col("player1_name")).alias("player_name"),
            when(~is_primary, col("total_points_scored").cast("bigint")).alias("tally"),
        )
        .groupBy("game_id", "player_id")
        .agg(
            collect_set(expr("IF(player_id IS NULL, NULL, player_name)")).alias(
                "spellings"
            ),
            _last_non_null("tally").alias("tally"),
            F.min(struct("game_time", "event_num")).alias("first"),
            count_if(is_primary).alias("n_rows"),
        )
        .withColumns(
            {
                "first": F.min("first").over(game_window),
                "n_rows": F.sum("n_rows").over(game_window),
            }
        )
        .filter("size(spellings) > 0")
        .selectExpr(
            "*", "first.game_time AS first_time", "first.event_num AS first_event"
        )
    )


def career_games(
    log: DataFrame, net_free_throws: bool = False, players: DataFrame | None = None
) -> DataFrame:
    """Return one row per player and game, with the state carried between consecutive games.

    ``first_event`` is the game's first event, ``carried_tally`` (and optionally
    ``carried_net_tally``) is the final tally of the player's previous game, and ``next_start`` is
    the start time of their next game. With these columns, no window over events has to span more
    than one game. ``spellings`` lists the player's name variants in the game, and ``n_rows`` is the
    game's row count. The result includes blocks from ``pooling.assign_blocks`` and ``most_events``
    column metadata.
    """
    games = _summarise_player_games(log)
    tally_columns = ["tally"]
    if players is not None:
        games = filter_by_keys(games, players, "player_id")
    if net_free_throws:
        games = games.join(_get_final_net_tallies(log), list(PLAYER_GAME_KEY), "left")
        tally_columns.append("net_tally")
    lag_columns = {f"carried_{column}": column for column in tally_columns}
    lead_columns = {"next_start": "first_time"}
    blocks = assign_blocks(
        partition_by_range(games.fillna(0, tally_columns), *PLAYER_GAME_KEY)
    )
    linked_games = with_neighbours(blocks, *PLAYER_GAME_KEY, lag_columns, lead_columns)
    observation = Observation()
    columns = [
        "spellings",
        "n_rows",
        "first_event",
        *lead_columns,
        *lag_columns,
        *BLOCK_COLUMNS,
        "keeps_ledger",
    ]
    careers = linked_games.select(*PLAYER_GAME_KEY, *columns).observe(
        observation, F.max("n_rows").alias("most")
    )
    return with_max_events_metadata(pin(careers), observation.get["most"] or 0)


def get_career_spellings(careers: DataFrame) -> DataFrame:
    """Derive ``directory.spellings`` from ``career_games`` without rescanning the log."""
    return careers.select(
        "player_id", explode("spellings").alias("player_name")
    ).distinct()


def with_value(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``pts``, ``three_made`` and ``bpm_added`` to rows that have the credit flags.

    The rows must include all of a player's scoring events in a game and, under the pooled scope,
    have the columns of ``career_games``.
    """
    tally_column = "net_tally" if settings.net_free_throws else "tally"
    if settings.net_free_throws:
        rows = _with_net_tally(rows)

    points_delta = expr(
        f"coalesce({tally_column} - coalesce(previous_tally, 0), 0) + ftm"
    )
    if settings.scope == "pooled":
        # A player's first game has no carried tally, so its first event scores no points.
        points_delta -= expr(f"IF(event_num = first_event, carried_{tally_column}, 0)")

    return (
        with_player_running_aggregates(
            rows, previous_tally=Recap.latest(col(tally_column))
        )
        .withColumn("pts", points_delta)
        .drop("previous_tally")
        .withColumn("pts", valid_points_or_zero(col("pts")))
        .withColumn("three_made", expr("IF(fga = 1 AND pts = 3, 1, 0)"))
        .withColumn("bpm_added", box_plus_minus(settings.weights.by_credit()))
    )


def credit_events(
    events: DataFrame, careers: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Return one row per event and credited player in ``careers``, with credits and BPM added."""
    if has_no_oversized_games(events):
        # Use game_id as the only join key to preserve the events' partitioning.
        credited = events.join(careers, "game_id").filter(is_credited())
        return with_value(credited.withColumns(box_score_flags()), settings)
    credited = explode_player_roles(events).join(careers, ["game_id", "player_id"])
    return with_value(
        with_max_events_metadata(credited, most_events(careers)), settings
    )


def compute_event_credits(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Deduplicate the full log and apply ``credit_events``."""
    careers = career_games(log, settings.net_free_throws)
    return credit_events(deduplicate_events(log, *CREDIT_SOURCES), careers, settings)


def compute_net_and_plain_credits(log: DataFrame) -> DataFrame:
    """Compute credits net of free throws, ``plain_pts`` and ``plain_bpm_added`` in one pass."""
    careers = career_games(log, net_free_throws=True)
    plain_credits = credit_events(deduplicate_events(log, *CREDIT_SOURCES), careers)
    plain_credits = plain_credits.withColumnsRenamed(
        {"pts": "plain_pts", "bpm_added": "plain_bpm_added"}
    )
    return with_value(plain_credits, Settings(net_free_throws=True))
