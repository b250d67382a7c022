"""Schema definitions for the event log and related tables."""

from collections.abc import Mapping

EVENT_KEY = ("game_id", "event_num")
PLAYER_GAME_KEY = ("player_id", "game_id")
POINT_KEY = ("player_id", "game_id", "event_num")

HOME = tuple(f"home_player_id_{slot}" for slot in range(1, 6))
AWAY = tuple(f"away_player_id_{slot}" for slot in range(1, 6))
LINEUP = HOME + AWAY

# Maps each box-score stat to the column holding the credited player's ID.
ROLES = {
    "ast": "assist_player_id",
    "tov": "turnover_player_id",
    "reb": "rebound_player_id",
    "stl": "steal_player_id",
    "blk": "block_player_id",
    "pf": "fouled_by_player_id",
    "fga": "shot_player_id",
    "fta": "free_throw_player_id",
}
CREDITS = ("pts", "three_made", *ROLES)
CREDIT_SOURCES = (
    *ROLES.values(),
    "shot_made",
    "free_throw_made",
    "total_points_scored",
)

EVENT_TYPES = {
    "game_id": "bigint",
    "event_num": "bigint",
    "season": "string",
    "period_no": "int",
    "game_time": "bigint",
    "player1_id": "bigint",
    "player1_name": "string",
    **dict.fromkeys(LINEUP, "bigint"),
    "assist_player_id": "bigint",
    "block_player_id": "bigint",
    "rebound_player_id": "bigint",
    "shot_player_id": "bigint",
    "shot_made": "boolean",
    "total_points_scored": "int",
    "free_throw_player_id": "bigint",
    "free_throw_made": "boolean",
    "steal_player_id": "bigint",
    "turnover_player_id": "bigint",
    "fouled_by_player_id": "bigint",
    "scoremargin": "string",
    "play_text": "string",
}

REVISION_TYPES = {
    "revision_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_type": "string",
    **EVENT_TYPES,
}

# Maps each event column to its CSV header name. Season files have no season column.
CSV_NAMES = {
    column: "TIME" if column == "game_time" else column.upper()
    for column in EVENT_TYPES
    if column != "season"
}
CSV_COLUMNS_BY_TYPE = {
    sql_type: [column for column in CSV_NAMES if EVENT_TYPES[column] == sql_type]
    for sql_type in EVENT_TYPES.values()
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in column_types.items()
    )
