"""Column expressions for the players referenced by an event."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from courtform.schema import AWAY, HOME, LINEUP, ROLES

LINEUP_MEMBER_COLUMNS = ("player_a", "player_b", "player_c", "player_d", "player_e")


def primary_player_id() -> Column:
    """Return the primary player's id, or null for team and period events (no player name)."""
    return when(col("player1_name").isNotNull(), col("player1_id"))


def is_among(player_col: str, columns: Iterable[str]) -> Column:
    """Return whether any of ``columns`` equals the id in ``player_col``. Never returns null."""
    return expr(f"({player_col} IN ({', '.join(columns)})) IS TRUE")


def is_on_floor(player_col: str = "player_id") -> Column:
    """Return whether the player is in the event's lineup."""
    return is_among(player_col, LINEUP)


def side_sign(player_col: str) -> Column:
    """Return 1 if the player is only in the home lineup, -1 if only in the away lineup, else 0."""
    return is_among(player_col, HOME).cast("int") - is_among(player_col, AWAY).cast(
        "int"
    )


def is_credited() -> Column:
    """Return whether ``player_id`` has a role in the event that earns a box-score credit."""
    return is_among("player_id", ROLES.values())


def players_on_floor() -> Column:
    """Return the ten lineup ids as an array, home then away, preserving nulls."""
    return array(*LINEUP)


def stat_actors() -> Column:
    """Return the assist, block, rebound, shot, steal and turnover player ids, in that order."""
    return array(
        *(ROLES[credit] for credit in ("ast", "blk", "reb", "fga", "stl", "tov"))
    )


def distinct_ids(columns: Iterable[str]) -> Column:
    """Return the distinct non-null ids in ``columns``."""
    return array_except(array(*columns), array(lit(None).cast("bigint")))


def explode_sides() -> Column:
    """Explode an event into one row per side: sorted ``members`` and ``sign`` (1 home, -1 away)."""
    home, away = (
        struct(
            sort_array(distinct_ids(columns)).alias("members"), lit(sign).alias("sign")
        )
        for columns, sign in ((HOME, 1), (AWAY, -1))
    )
    return inline(array(home, away))


def is_full_lineup(members_col: str = "members") -> Column:
    """Return whether a side has five distinct players."""
    return size(members_col) == len(LINEUP_MEMBER_COLUMNS)


def lineup_member_columns(members: Column) -> list[Column]:
    """Expand a lineup's five ids into the columns ``player_a`` to ``player_e``."""
    return [
        members[index].alias(name) for index, name in enumerate(LINEUP_MEMBER_COLUMNS)
    ]
