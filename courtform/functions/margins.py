"""Expressions for the score margin (home minus away) and the weights derived from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, try_divide, when

# A game is close or very close while its margin is below these thresholds. Both use CLOSE_WEIGHT.
CLOSE_MARGIN = 10
VERY_CLOSE_MARGIN = 5
CLOSE_WEIGHT = 1.05


def parse_margin(text: Column) -> Column:
    """Parse a signed integer margin, treating ``TIE`` as 0. Any other value becomes null."""
    trimmed = trim(text)
    is_number = trimmed.rlike(r"\A[+-]?[0-9]{1,9}\z")
    return when(trimmed == "TIE", 0).when(is_number, trimmed.try_cast("int"))


def score_multiplier(margin: Column) -> Column:
    """Return 10 divided by the signed margin, 1 if the margin is null, or null if it is 0."""
    return when(margin.isNull(), 1.0).otherwise(try_divide(lit(10.0), margin))


def closeness_weight(margin: Column, threshold: int) -> Column:
    """Return ``CLOSE_WEIGHT`` if the absolute margin is below ``threshold``, otherwise 1."""
    return when(F.abs(margin) < threshold, CLOSE_WEIGHT).otherwise(1.0)


def score_context(margin: Column) -> dict[str, Column]:
    """Return the score multiplier and both close-game weights, keyed by column name."""
    return {
        "score_multiplier": score_multiplier(margin),
        "close_weight": closeness_weight(margin, CLOSE_MARGIN),
        "very_close_weight": closeness_weight(margin, VERY_CLOSE_MARGIN),
    }
