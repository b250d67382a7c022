"""Event log operators that run before any per-player processing.

A ``log`` is unordered and may contain duplicate rows. ``events`` are deduplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from courtform import limits
from courtform.functions import margins
from courtform.functions.players import players_on_floor, stat_actors
from courtform.operators.ordering import (
    Recap,
    preceding_frame,
    with_offsets,
    with_running_aggregates,
)
from courtform.operators.picking import filter_by_keys
from courtform.operators.sizes import (
    log_rows,
    most_events,
    with_row_count_metadata,
    with_max_events_metadata,
)
from courtform.operators.skew import (
    Lookup,
    skew_safe_join,
    estimate_partition_count,
    estimate_partitions_for_rows,
    splittable_join,
    spread,
)
from courtform.schema import EVENT_KEY, LINEUP
from courtform.sources.scratch import pin

_PLAYING_ORDER = ("game_time", "event_num")


def with_player_running_aggregates(rows: DataFrame, **aggregates: Recap) -> DataFrame:
    """Add running aggregates over the player's preceding rows in the same game, of any size."""
    has_bounded_groups = has_no_oversized_games(rows)
    return with_running_aggregates(
        rows, ("game_id", "player_id"), _PLAYING_ORDER, aggregates, has_bounded_groups
    )


def _find_oversized_games(log: DataFrame) -> DataFrame:
    return log.groupBy("game_id").count().filter(col("count") > limits.GAME_ROWS)


def with_size_metadata(log: DataFrame) -> DataFrame:
    """Attach ``most_events`` and ``log_rows`` metadata to the log if no game is oversized."""
    if has_no_oversized_games(log):
        return log
    max_game_rows, n_rows = (
        log.groupBy("game_id").count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_game_rows or 0) > limits.GAME_ROWS:
        return log
    return with_row_count_metadata(
        with_max_events_metadata(log, limits.GAME_ROWS), n_rows or 0
    )


def has_no_oversized_games(rows: DataFrame) -> bool:
    """Return whether the size metadata guarantees that no game is oversized."""
    return most_events(rows) <= limits.GAME_ROWS


def repartition_by_game(log: DataFrame) -> DataFrame:
    """Repartition the log by game into small partitions.

    Later per-game steps then need no shuffle, and none has to hold an entire input split.
    The log is returned unchanged unless ``with_size_metadata`` has ruled out oversized games.
    """
    if not has_no_oversized_games(log):
        return log
    return log.repartition(estimate_partitions_for_rows(log, log_rows(log)), "game_id")


def deduplicate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event with its key, ``game_time``, ``columns`` and a ``copies`` count.

    If a game may be oversized, duplicates are aggregated before the shuffle, so a heavily
    duplicated row cannot skew later steps.
    """
    return (
        repartition_by_game(log)
        .groupBy(*EVENT_KEY, "game_time", *columns)
        .agg(count("*").alias("copies"))
    )


def sequenced_events(
    log: DataFrame,
    *columns: str,
    previous: Mapping[str, Column] | None = None,
    order: Sequence[str] = _PLAYING_ORDER,
    players: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate events and add their one-based ``position`` in the game and ``next_time``.

    Args:
        previous: Extra columns to add, each an expression's last non-null value on earlier events.
        order: Sort columns for the events within a game.
        players: Rows to join on ``game_id``. A game's events are repeated for each matching row.

    Normally this uses one window per game, and the result stays partitioned by game. An oversized
    game (e.g. from a placeholder id) is range-partitioned, with state carried across boundaries.
    """
    log, previous = with_size_metadata(log), previous or {}
    events = deduplicate_events(log, *columns)

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return {
            "position": row_number().over(window).cast("bigint"),
            "next_time": lead("game_time").over(window),
            **{
                name: last(expr, True).over(preceding_frame(window))
                for name, expr in previous.items()
            },
        }

    if has_no_oversized_games(log):
        sequenced = events.withColumns(build_window_columns("game_id"))
        return sequenced if players is None else sequenced.join(players, "game_id")

    # Range-partition on the full sort key to stay balanced even if game_time is erratic or constant.
    oversized_games = Lookup(_find_oversized_games(log), ["game_id"])
    n_partitions = max(estimate_partition_count(log), limits.GAME_STRETCHES)
    range_partitioned = oversized_games.join(events, "left_semi").repartitionByRange(
        n_partitions, "game_id", *order
    )
    oversized_game_events = pin(
        range_partitioned.withColumn("stretch", spark_partition_id())
    )
    hash_partition_id = pmod(F.hash("game_id"), lit(n_partitions))
    locally_sequenced = (
        oversized_game_events.unionByName(
            oversized_games.join(events, "left_anti").withColumn(
                "stretch", hash_partition_id
            )
        )
        .repartitionById(n_partitions, "stretch")
        .withColumns(build_window_columns("game_id", "stretch"))
    )
    boundary_context = _get_range_boundary_context(
        oversized_game_events, previous, order
    )
    globally_sequenced = skew_safe_join(
        locally_sequenced, boundary_context, ["game_id", "stretch"], "left"
    ).select(
        *events.columns,
        F.expr("position + coalesce(outside.position, 0) AS position"),
        *(
            coalesce(name, f"outside.{name}").alias(name)
            for name in ("next_time", *previous)
        ),
    )
    return (
        globally_sequenced
        if players is None
        else splittable_join(globally_sequenced, players, ["game_id"])
    )


def _get_range_boundary_context(
    events: DataFrame, previous: Mapping[str, Column], order: Sequence[str]
) -> DataFrame:
    """Return each range's row offset, next time and carried values as the struct ``outside``."""
    sort_key = struct(*order)
    range_summaries = events.groupBy("game_id", "stretch").agg(
        count("*").alias("n_events"),
        min_by("game_time", sort_key).alias("first_time"),
        *(
            max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
            for name, expr in previous.items()
        ),
    )
    game_window = Window.partitionBy("game_id").orderBy("stretch")
    boundary_context = struct(
        F.sum("n_events").over(preceding_frame(game_window)).alias("position"),
        lead("first_time").over(game_window).alias("next_time"),
        *(
            last(name, True).over(preceding_frame(game_window)).alias(name)
            for name in previous
        ),
    )
    return range_summaries.select(
        "game_id", "stretch", boundary_context.alias("outside")
    )


def ticks(log: DataFrame) -> DataFrame:
    """Return the last event of each game second (a *tick*), with its lineup and ``next_time``.

    If a game may be oversized, Spark also drops each second's other rows, including duplicates,
    before the shuffle. A game has at most one tick per second, regardless of its row count.
    """
    latest_first = Window.partitionBy("game_id", "game_time").orderBy(desc("event_num"))
    latest_events = (
        repartition_by_game(log.select(*EVENT_KEY, "game_time", *LINEUP))
        .withColumn("place", row_number().over(latest_first))
        .filter("place = 1")
        .drop("place")
    )
    partitioned_ticks = (
        latest_events
        if has_no_oversized_games(log)
        else spread(latest_events, "game_id")
    )
    return partitioned_ticks.withColumn(
        "next_time", lead("game_time").over(tick_window())
    )


def tick_window() -> WindowSpec:
    """Return the window that orders each game's ticks by ``game_time``."""
    return Window.partitionBy("game_id").orderBy("game_time")


def filter_to_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the rows whose ``game_id`` occurs in ``games``, allowing data skipping in the scan."""
    return filter_by_keys(rows, games, "game_id")


def get_event_participants(log: DataFrame) -> DataFrame:
    """Return each event with arrays of the players on the floor and those credited with a stat."""
    participants = with_size_metadata(log).select(
        *EVENT_KEY,
        players_on_floor().alias("players_on_floor"),
        stat_actors().alias("stat_actors"),
    )
    return repartition_by_game(participants).distinct()


def events_with_margin(
    log: DataFrame,
    *columns: str,
    previous: Mapping[str, Column] | None = None,
    players: DataFrame | None = None,
) -> DataFrame:
    """Sequence events and add the forward-filled ``margin``, its weights and ``previous_margin``."""
    log = log.withColumn("recorded_margin", margins.parse_margin(col("scoremargin")))
    previous = {"previous_margin": col("recorded_margin"), **(previous or {})}
    events = sequenced_events(
        log, "recorded_margin", *columns, previous=previous, players=players
    )
    events = events.withColumn("margin", coalesce("recorded_margin", "previous_margin"))
    return events.withColumns(margins.score_context(col("margin")))


def number_events(log: DataFrame) -> DataFrame:
    """Return events in playing order, with one-based positions in the log and in each game."""
    event_counts = (
        deduplicate_events(log).groupBy("game_id").agg(count("*").alias("n_events"))
    )
    game_offsets = with_offsets(
        event_counts, [], ["game_id"], "earlier_events", col("n_events")
    )
    return (
        sequenced_events(log)
        .join(game_offsets, "game_id")
        .selectExpr(
            *EVENT_KEY,
            "game_time",
            "earlier_events + position AS log_pos",
            "position AS game_event_pos",
        )
        .orderBy("log_pos")
    )
