"""DuckDB SQL reference implementations of the player queries, used in tests."""

from courtform.plans.events_sql import LINEUP_LIST, ROLE_LIST

PLAYER_DIRECTORY = """
SELECT DISTINCT player1_id AS player_id, player1_name AS player_name, game_id
FROM play_by_play
WHERE player1_id IS NOT NULL AND player1_name IS NOT NULL
"""

PLAYER_GAMES = f"SELECT DISTINCT player_id, game_id FROM ({PLAYER_DIRECTORY})"

PLAYER_NAMES = f"""
SELECT player_id, min(player_name) AS player_name FROM ({PLAYER_DIRECTORY}) GROUP BY player_id
"""

FULL_PLAYER_DIRECTORY = f"""
WITH sightings AS (
    SELECT player_id, game_id, 'lead' AS seen_as FROM ({PLAYER_GAMES})
    UNION ALL SELECT unnest({LINEUP_LIST}), game_id, 'lineup' FROM play_by_play
    UNION ALL SELECT unnest({ROLE_LIST}), game_id, 'role' FROM play_by_play
)
SELECT player_id, game_id, player_name, bool_or(seen_as = 'lead') AS in_directory,
       bool_or(seen_as = 'lineup') AS in_lineup, bool_or(seen_as = 'role') AS has_credit
FROM sightings LEFT JOIN ({PLAYER_NAMES}) USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY ALL
"""

DIRECTORY_SLICES = f"""
SELECT row_number() OVER (ORDER BY player_id, game_id, player_name) - 1 AS row_pos,
       row_pos // 500 AS slice_no, player_id, player_name, game_id
FROM ({PLAYER_DIRECTORY})
"""

PLAYER_LOOKUP = f"""
WITH known AS (
    SELECT player_name, list(DISTINCT player_id ORDER BY player_id) AS ids,
           count(DISTINCT game_id) AS games
    FROM ({PLAYER_DIRECTORY})
    GROUP BY player_name
)
SELECT request_id, player_name,
       CASE WHEN player_name IS NULL THEN 'missing' WHEN ids IS NULL THEN 'unknown'
            WHEN len(ids) = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       coalesce(ids, []) AS player_ids, coalesce(games, 0) AS n_games
FROM player_requests LEFT JOIN known USING (player_name)
"""

NAME_CONFLICTS = f"""
SELECT player_id, player_name,
       count(*) OVER (PARTITION BY player_name) AS ids_with_name,
       count(*) OVER (PARTITION BY player_id) AS names_of_id,
       count(*) AS n_games, min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM ({PLAYER_DIRECTORY})
GROUP BY player_id, player_name
QUALIFY ids_with_name > 1 OR names_of_id > 1
"""
