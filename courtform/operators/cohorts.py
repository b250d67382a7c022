"""Number each player's games and group their points by baseline or individual game.

A player's games that have points are numbered from 0 by ascending id. The first games form the
baseline, followed by a gap and then the comparison games. A *fit* is the set of points that one
model is fitted to: either a player's whole baseline, which has ``game_pos`` -1, or a single game.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    row_number,
    sequence,
    struct,
    when,
)

from courtform import limits
from courtform.functions.numeric import integer_divide
from courtform.operators.game_points import set_union_columns
from courtform.operators.ordering import with_offsets
from courtform.operators.skew import spread
from courtform.schema import PLAYER_GAME_KEY
from courtform.settings import DEFAULT, Settings

BASELINE_POS = -1


def cohort(game_pos: Column, settings: Settings = DEFAULT) -> Column:
    """Label a game position as ``baseline``, ``comparison`` or ``unused``."""
    comparison_range = settings.compared_positions
    return (
        when(game_pos < settings.baseline_games, "baseline")
        .when(
            game_pos.between(comparison_range.start, comparison_range.stop - 1),
            "comparison",
        )
        .otherwise("unused")
    )


def number_games(games: DataFrame) -> DataFrame:
    """Add ``game_pos`` to a table with one row per player and game. Scales to any career length."""
    numbered = with_offsets(games, ["player_id"], ["game_id"], "game_pos")
    return numbered.withColumn("game_pos", col("game_pos").cast("int"))


def select_first_games(games: DataFrame, n_games: int, *group_cols: str) -> DataFrame:
    """Return each player's first ``n_games`` games, with ``game_pos``.

    Spark also applies a row-number limit before the shuffle, so each task shuffles at most
    ``n_games`` rows per window partition, regardless of career length.
    """
    game_pos = row_number().over(
        Window.partitionBy(*group_cols, "player_id").orderBy("game_id")
    )
    first_games = games.withColumn("game_pos", game_pos).filter(
        col("game_pos") <= n_games
    )
    return first_games.withColumn("game_pos", col("game_pos") - 1)


def select_cohort_games(
    games: DataFrame, settings: Settings = DEFAULT, *group_cols: str
) -> DataFrame:
    """Return the baseline and comparison games, with ``game_pos`` and ``cohort``."""
    first_games = select_first_games(
        games, settings.compared_positions.stop, *group_cols
    )
    return first_games.withColumn("cohort", cohort(col("game_pos"), settings)).filter(
        "cohort != 'unused'"
    )


def merge_baseline_games(
    games: DataFrame, settings: Settings = DEFAULT, *group_cols: str
) -> DataFrame:
    """Aggregate numbered games into fits, merging each baseline into one row with a null game id."""
    is_after_baseline = col("game_pos") >= settings.baseline_games
    return games.groupBy(
        *group_cols,
        "player_id",
        when(is_after_baseline, col("game_pos"))
        .otherwise(BASELINE_POS)
        .alias("game_pos"),
        when(is_after_baseline, col("game_id")).alias("game_id"),
    ).agg(*(expr.alias(name) for name, expr in set_union_columns().items()))


def with_trailing_points(games: DataFrame, window_size: int) -> DataFrame:
    """Add ``trailing``, the union of the point sets of the previous ``window_size`` numbered games.

    Games without a full window are dropped. Each player's games are partitioned into blocks, and
    the ``window_size`` games before each block are replicated into it, so the sliding window never
    crosses a partition boundary.
    """
    game_pos = col("game_pos")
    primary_block = integer_divide(game_pos, limits.ROLLING_GAMES)
    last_block = integer_divide(game_pos + window_size, limits.ROLLING_GAMES)
    replicated = games.withColumn("block", explode(sequence(primary_block, last_block)))
    window = (
        Window.partitionBy("player_id", "block")
        .orderBy(game_pos)
        .rowsBetween(-window_size, -1)
    )
    trailing = struct(
        *(expr.alias(name) for name, expr in set_union_columns(window).items())
    )
    return (
        spread(replicated, "player_id", "block")
        .withColumn("trailing", trailing)
        .filter((col("block") == primary_block) & (game_pos >= window_size))
        .drop("block")
    )


def assign_cohorts(points: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Return ``game_pos``, ``cohort`` and ``n_points`` for each player and game that has points."""
    games = number_games(
        points.groupBy(*PLAYER_GAME_KEY).agg(count("*").alias("n_points"))
    )
    return games.select(
        *PLAYER_GAME_KEY,
        "game_pos",
        cohort(col("game_pos"), settings).alias("cohort"),
        "n_points",
    )
