"""DuckDB reference SQL for the event-log queries, used to verify results in tests."""

from courtform.schema import LINEUP, ROLES

LINEUP_LIST = f"[{', '.join(LINEUP)}]"
ROLE_LIST = f"[{', '.join(ROLES.values())}]"

DISTINCT_EVENTS = "SELECT DISTINCT * FROM play_by_play"

EVENT_PARTICIPANTS = f"""
SELECT game_id, event_num, {LINEUP_LIST} AS players_on_floor,
       [assist_player_id, block_player_id, rebound_player_id, shot_player_id, steal_player_id,
        turnover_player_id] AS stat_actors
FROM ({DISTINCT_EVENTS})
"""

EVENT_ORDER = f"""
SELECT game_id, event_num, game_time,
       row_number() OVER (ORDER BY game_id, game_time, event_num) AS log_pos,
       row_number() OVER (PARTITION BY game_id ORDER BY game_time, event_num) AS game_event_pos
FROM ({DISTINCT_EVENTS})
ORDER BY log_pos
"""

_RECORDED_MARGIN = """
CASE WHEN trim(scoremargin, ' ') = 'TIE' THEN 0
     WHEN regexp_full_match(scoremargin, ' *[+-]?[0-9]{1,9} *') THEN scoremargin::INT END
"""

SCORE_MARGIN_CONTEXT = f"""
SELECT game_id, event_num,
       last_value({_RECORDED_MARGIN} IGNORE NULLS)
           OVER (PARTITION BY game_id ORDER BY game_time, event_num) AS margin,
       CASE WHEN margin IS NULL THEN 1 WHEN margin <> 0 THEN 10 / margin END AS score_multiplier,
       IF(abs(margin) < 10, 1.05, 1)::DOUBLE AS close_weight,
       IF(abs(margin) < 5, 1.05, 1)::DOUBLE AS very_close_weight
FROM ({DISTINCT_EVENTS})
"""

SCORING_AUDIT = """
SELECT game_id, event_num, game_time, free_throw_player_id, free_throw_made, shot_player_id,
       total_points_scored, shot_made
FROM play_by_play
WHERE game_id IN (SELECT game_id FROM game_requests)
"""

GAME_LOG_VALIDATION = f"""
WITH counted AS (SELECT *, count(*) AS copies FROM play_by_play GROUP BY ALL),
entered AS (
    SELECT *, lag(game_time) OVER (PARTITION BY game_id ORDER BY event_num) AS previous_time
    FROM counted
)
SELECT game_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_events,
       count(*) - count(DISTINCT game_time) AS n_clock_ties,
       count(*) FILTER (game_time < previous_time) AS n_clock_reversals,
       count(*) FILTER (list_unique({LINEUP_LIST}) < 10) AS n_bad_lineups,
       count(*) FILTER (NOT list_has_all({LINEUP_LIST}, {ROLE_LIST})) AS n_actors_off_floor,
       count(*) FILTER (shot_made AND total_points_scored IS NULL) AS n_missing_totals,
       count(*) FILTER (scoremargin IS NOT NULL AND {_RECORDED_MARGIN} IS NULL) AS n_bad_margins
FROM entered
GROUP BY game_id
"""

SEASON_SQL_SUMMARY = """
SELECT season, count(*) AS n_rows, count(DISTINCT (game_id, event_num)) AS n_events,
       count(DISTINCT game_id) AS n_games,
       count(DISTINCT player1_id) FILTER (player1_name IS NOT NULL) AS n_players,
       count(shot_player_id) AS n_shots, count(*) FILTER (shot_made) AS n_shots_made,
       count(free_throw_player_id) AS n_free_throws,
       count(*) FILTER (free_throw_made) AS n_free_throws_made,
       count(total_points_scored) AS n_totals
FROM play_by_play
GROUP BY season
"""
