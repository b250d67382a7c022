"""Compare team results with players' deviations from their baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from courtform.functions.margins import parse_margin
from courtform.schema import HOME, LINEUP


def get_lineup_players(log: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct lineup players per game and side (``at_home``), with ``columns``."""
    lineup = posexplode(array(*LINEUP)).alias("slot", "player_id")
    slots = log.select("game_id", *columns, lineup)
    players = slots.withColumn("at_home", col("slot") < len(HOME)).drop("slot")
    return players.filter("player_id IS NOT NULL").distinct()


def get_team_appearances(log: DataFrame, game_teams: DataFrame) -> DataFrame:
    """Return one row per logged game and known team, with its ``season`` and final ``margin``.

    Both are taken as of the game's last event, using aggregates to avoid sorting each game.
    """
    event_order = struct("game_time", "event_num")
    margin = col("margin")
    game_results = (
        log.withColumn("margin", parse_margin(col("scoremargin")))
        .groupBy("game_id")
        .agg(
            max_by("season", event_order).alias("season"),
            max_by(margin, when(margin.isNotNull(), event_order)).alias("margin"),
        )
    )
    unpivot_expr = "stack(2, true, home_team_id, margin, false, away_team_id, -margin)"
    return (
        game_results.join(game_teams.distinct(), "game_id")
        .selectExpr(
            "game_id", "season", f"{unpivot_expr} AS (at_home, team_id, margin)"
        )
        .filter("team_id IS NOT NULL")
    )


def compute_season_records(
    log: DataFrame, game_teams: DataFrame, deviations: DataFrame
) -> DataFrame:
    """Aggregate wins, losses and mean deviation (overall and by outcome) per team and season.

    ``deviations`` has one ``deviation`` per player and game. A team's deviation in a game is the
    mean over its lineup players. An appearance is *rated* if it has both a deviation and a margin.
    ``margin_correlation`` is negative if a team does better when players stay near their baselines.
    """
    team_deviations = (
        get_lineup_players(log)
        .join(
            deviations.select("player_id", "game_id", "deviation"),
            ["player_id", "game_id"],
        )
        .groupBy("game_id", "at_home")
        .agg(avg("deviation").alias("deviation"))
    )
    margin = col("margin")
    deviation = col("deviation")
    is_rated = margin.isNotNull() & deviation.isNotNull()
    rated_columns = when(is_rated, deviation), when(is_rated, margin)
    return (
        get_team_appearances(log, game_teams)
        .join(team_deviations, ["game_id", "at_home"], "left")
        .groupBy("team_id", "season")
        .agg(
            count("*").alias("n_games"),
            count_if(margin > 0).alias("n_wins"),
            count_if(margin < 0).alias("n_losses"),
            count_if(is_rated).alias("n_rated"),
            avg(when(is_rated, deviation)).alias("mean_deviation"),
            avg(when(margin > 0, deviation)).alias("win_deviation"),
            avg(when(margin < 0, deviation)).alias("loss_deviation"),
            _correlation(*rated_columns).alias("margin_correlation"),
        )
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either input is constant to nine decimals."""
    x_varies, y_varies = (
        F.round(F.min(column), 9) < F.round(F.max(column), 9) for column in (x, y)
    )
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(x_varies & y_varies, greatest(lit(-1.0), least(correlation, lit(1.0))))
