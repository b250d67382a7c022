"""Separate groups that can be collected into a single row from oversized groups.

Counting group sizes requires materialising the rows first. This is skipped when an upstream step
has recorded in the ``game_id`` column metadata that no game is oversized. Without the metadata, any
game may be oversized. It only selects an execution path and is not persisted in stored tables.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtform import limits
from courtform.operators.skew import Lookup
from courtform.sources.scratch import pin

_NOTE, _ROWS_NOTE = "most_events", "log_rows"


def with_max_events_metadata(df: DataFrame, max_events: float) -> DataFrame:
    """Record an upper bound on events per game in the ``game_id`` column metadata."""
    return df.withMetadata(
        "game_id", {_NOTE: max_events} if max_events < math.inf else {}
    )


def with_row_count_metadata(log: DataFrame, n_rows: int) -> DataFrame:
    """Add the log's total row count to the existing ``game_id`` column metadata."""
    return log.withMetadata(
        "game_id", log.schema["game_id"].metadata | {_ROWS_NOTE: n_rows}
    )


def log_rows(df: DataFrame) -> int:
    """Return the log's total row count from column metadata, or 0 if unset."""
    return df.schema["game_id"].metadata.get(_ROWS_NOTE, 0)


def most_events(df: DataFrame) -> float:
    """Return the upper bound on events per game from column metadata, or infinity if unset."""
    return df.schema["game_id"].metadata.get(_NOTE, math.inf)


class SizeSplit(NamedTuple):
    """Rows split by group size. ``large`` is None if no group is oversized."""

    small: DataFrame
    large: DataFrame | None


def split_by_size(points: DataFrame, keys: Sequence[str]) -> SizeSplit:
    """Split out groups with more than ``limits.LISTED_POINTS`` rows. ``keys`` must be non-null."""
    if {"player_id", "game_id"} <= set(keys) and most_events(
        points
    ) <= limits.LISTED_POINTS:
        return SizeSplit(points, None)
    points = pin(points)
    counts = points.groupBy(*keys).count()
    oversized = Lookup(counts.filter(col("count") > limits.LISTED_POINTS), keys)
    if oversized.is_empty:
        return SizeSplit(points, None)
    return SizeSplit(
        oversized.join(points, "left_anti"), oversized.join(points, "left_semi")
    )
