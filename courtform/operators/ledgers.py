"""Ledgers: a player's rest and play time per game-clock second, summed over a set of games.

A ledger has one row per second regardless of how many games it covers, and ledgers merge by
addition. Each block of a career therefore needs only the ledgers of the other blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    flatten,
    inline,
    zip_with,
)

from courtform.operators.ordering import with_running_sums

SIDES = ("rest", "play")


def keep(clocks: DataFrame, block_columns: Sequence[str] = ()) -> DataFrame:
    """Sum ``rest`` and ``play`` per player, block and second from ``pooling.build_player_clocks``.

    Each duration is attributed to the second in which it starts.
    """
    on_floor = flatten(zip_with("on_floor", "spell_ticks", array_repeat)).alias(
        "on_floor"
    )
    ticks = inline(arrays_zip(col("game_time").alias("second"), on_floor, "duration"))
    duration_exprs = (
        "IF(on_floor, 0, duration) AS rest",
        "IF(on_floor, duration, 0) AS play",
    )
    return merge(
        clocks.select("player_id", *block_columns, ticks).selectExpr(
            "*", *duration_exprs
        ),
        block_columns,
    )


def merge(ledgers: DataFrame, block_columns: Sequence[str] = ()) -> DataFrame:
    """Sum ledgers per player and second, also grouping by ``block_columns`` if given."""
    totals = (F.sum(column).alias(column) for column in SIDES)
    return ledgers.groupBy("player_id", *block_columns, "second").agg(*totals)


def with_opening_balances(ledgers: DataFrame, block_column: str) -> DataFrame:
    """Add ``rest_before`` and ``play_before``: running career totals excluding the current row.

    They cover earlier seconds of all blocks and the same second of earlier blocks. For each career,
    a task processes at most one second of each block, or the merged ledger.
    """
    amounts = {f"{column}_before": col(column) for column in SIDES}
    running_totals = with_running_sums(
        ledgers, ["player_id"], "second", [block_column], amounts
    )
    return running_totals.withColumns(
        {name: col(name) - amount for name, amount in amounts.items()}
    )
