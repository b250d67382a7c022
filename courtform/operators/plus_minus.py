"""Adjusted plus/minus: jointly rate all players by how the score margin changes while they play.

The margin's rate of change in a matchup is modelled as the home lineup's ratings minus the away
lineup's, and fitted by ridge regression (Sill, 2010). With one coefficient per player the system
may not fit on one machine, so the normal equations are solved by conjugate gradients, with vectors
as DataFrames and products as joins. Only a few sums per iteration are collected to the driver.
"""

import math

from pyspark.sql import DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from courtform.functions.players import distinct_ids
from courtform.operators.lineups import aggregate_matchups
from courtform.operators.skew import Lookup
from courtform.schema import AWAY, HOME, LINEUP
from courtform.sources.scratch import pin, create_scratch_folder, scratch_scope

GAME_SECONDS = 48 * 60
MAX_ITERATIONS = 1000

_PLAYER_STAT_COLUMNS = ("player_id", "floor_time", "plus_minus")


def compute_adjusted_ratings(
    events: DataFrame, penalty: float = 30, tolerance: float = 0.005
) -> DataFrame:
    """Compute each player's ``floor_time``, raw ``plus_minus`` and ``rating`` (points per 48 min).

    Only events with ten distinct players on the floor are used. Zero-duration matchups have no
    defined rate and are excluded from the ratings.

    Args:
        penalty: L2 regularisation strength, equivalent to this many zero-margin games per player.
        tolerance: Maximum absolute difference between a rating and the exact solution.
    """
    home, away = (sort_array(array(*slots)) for slots in (HOME, AWAY))
    matchups = pin(
        aggregate_matchups(events)
        .filter(size(distinct_ids(LINEUP)) == len(LINEUP))
        .groupBy(concat(home, away).alias("players"))
        .agg(F.sum("floor_time").alias("seconds"), F.sum("swing").alias("swing"))
        .withColumn("meeting", monotonically_increasing_id())
    )
    player_totals = (
        _explode_matchup_players(matchups)
        .groupBy("player_id")
        .agg(
            F.sum("seconds").alias("floor_time"),
            expr("sum(sign * swing) AS plus_minus"),
            expr("double(sum(IF(seconds > 0, sign * swing, 0))) AS residual"),
        )
    )
    return _solve_conjugate_gradient(player_totals, matchups, penalty, tolerance)


def _explode_matchup_players(matchups: DataFrame) -> DataFrame:
    """Explode to one row per matchup and player, with ``sign`` 1 for home and -1 for away."""
    player_slots = matchups.select(
        "*", posexplode("players").alias("seat", "player_id")
    )
    return player_slots.withColumn("sign", expr(f"IF(seat < {len(HOME)}, 1, -1)"))


def _solve_conjugate_gradient(
    player_totals: DataFrame, matchups: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the ratings using conjugate gradients with a diagonal (Jacobi) preconditioner.

    The diagonal is each player's floor time in games plus the penalty. No eigenvalue of the system
    is below the penalty, so the error is bounded by the residual norm divided by the penalty.
    """
    diagonal = col("floor_time") / GAME_SECONDS + penalty
    residual, direction, product = map(col, ("residual", "direction", "product"))
    state = pin(
        player_totals.withColumns(
            {"rating": lit(0.0), "direction": residual / diagonal}
        )
    )
    terms = (residual * residual, residual * product, product * product)
    metrics = (
        F.sum(direction * product).alias("curvature"),
        array(*map(F.sum, terms)).alias("plain"),
        array(*(F.sum(term / diagonal) for term in terms)).alias("scaled"),
    )

    for _ in range(MAX_ITERATIONS):
        scratch_folder = create_scratch_folder(state.sparkSession)
        observation = Observation()
        with scratch_scope():
            state = state.join(_matrix_vector_product(matchups, state), "player_id")
            state = state.withColumn("product", col("interplay") + penalty * direction)
            state = pin(state.observe(observation, *metrics), scratch_folder)
        inner_products = Row(**observation.get)
        if not inner_products.curvature:
            return state.select(*_PLAYER_STAT_COLUMNS, "rating")

        step_size = inner_products.scaled[0] / inner_products.curvature
        state = state.withColumns(
            {
                "rating": col("rating") + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
        if (
            math.sqrt(_next_squared_residual(inner_products.plain, step_size))
            <= penalty * tolerance
        ):
            return state.select(*_PLAYER_STAT_COLUMNS, "rating")
        beta = (
            _next_squared_residual(inner_products.scaled, step_size)
            / inner_products.scaled[0]
        )
        state = state.withColumn("direction", residual / diagonal + beta * direction)
        state = state.drop("interplay", "product")
    raise RuntimeError(f"the ratings did not settle within {MAX_ITERATIONS} steps")


def _matrix_vector_product(matchups: DataFrame, state: DataFrame) -> DataFrame:
    """Compute each player's predicted plus/minus, using ``direction`` as the rating vector.

    If the directions can be broadcast, they are joined once per slot to avoid shuffling matchups.
    """
    directions = Lookup(state.select("player_id", "direction"), ["player_id"])
    if directions.is_broadcast:
        for slot in range(len(LINEUP)):
            keyed_matchups = matchups.withColumn("player_id", col("players")[slot])
            matchups = directions.join(keyed_matchups, "left").withColumnRenamed(
                "direction", LINEUP[slot]
            )
        weighted_rating_diff = expr(
            f"({' + '.join(HOME)} - {' - '.join(AWAY)}) * seconds"
        )
        predictions = _explode_matchup_players(
            matchups.select(
                "players", (weighted_rating_diff / GAME_SECONDS).alias("expected")
            )
        )
    else:
        weighted_rating_diff = expr("sum(sign * direction * seconds)").over(
            Window.partitionBy("meeting")
        )
        predictions = directions.join(_explode_matchup_players(matchups)).withColumn(
            "expected", weighted_rating_diff / GAME_SECONDS
        )
    return predictions.groupBy("player_id").agg(
        expr("sum(sign * expected) AS interplay")
    )


def _next_squared_residual(inner_products: list[float], step_size: float) -> float:
    """Compute the squared norm of ``residual - step_size * product`` from their inner products."""
    return max(
        inner_products[0]
        - 2 * step_size * inner_products[1]
        + step_size * step_size * inner_products[2],
        0,
    )
