"""Box-score credit expressions for rows that pair an event with a ``player_id``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from courtform.functions.numeric import BPM_PLACES
from courtform.schema import CREDITS, ROLES


def box_score_flags() -> dict[str, Column]:
    """Return 0/1 flags for each role, made shots and made free throws, plus ``tally``.

    ``tally`` is the player's running point total in the game and is set only for made shots.
    A null made flag is treated as a miss.
    """
    made_shot = "player_id = shot_player_id AND shot_made"
    conditions = {
        credit: f"player_id = {column}" for credit, column in ROLES.items()
    } | {
        "fgm": made_shot,
        "ftm": "player_id = free_throw_player_id AND free_throw_made",
    }
    flags = {
        credit: expr(f"IF({condition}, 1, 0)")
        for credit, condition in conditions.items()
    }
    return flags | {
        "tally": expr(f"IF({made_shot}, BIGINT(total_points_scored), NULL)")
    }


def valid_points_or_zero(points: Column) -> Column:
    """Return ``points`` if it is valid for a single event (0 to 3), otherwise 0."""
    return when(points.between(0, 3), points).otherwise(0).cast("int")


def box_plus_minus(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the row's credits, rounded to five decimal places.

    Uses ``rint`` because ``round`` allocates a decimal per row. Adding 0 normalises negative zero.
    """
    terms = (f"{credit} * {float(weights[credit])!r}D" for credit in CREDITS)
    scale = 10**BPM_PLACES
    return expr(f"rint(({' + '.join(terms)}) * {scale}) / {scale} + 0")


def max_recorded_points() -> Column:
    """Aggregate the maximum running total over the player's scoring events, defaulting to 0."""
    return expr("coalesce(max(IF(fgm + ftm > 0, total_points_scored, NULL)), 0)")
