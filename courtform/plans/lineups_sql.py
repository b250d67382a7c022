"""DuckDB SQL reference implementation of the lineup totals query, used in tests."""

from courtform.plans.events_sql import DISTINCT_EVENTS, SCORE_MARGIN_CONTEXT
from courtform.schema import AWAY, HOME

LINEUP_TOTALS = f"""
WITH timed AS (
    SELECT *, coalesce(lead(game_time) OVER game - game_time, 0) AS duration,
           coalesce(margin, 0)::BIGINT - coalesce(lag(margin) OVER game, 0) AS swing
    FROM ({DISTINCT_EVENTS}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)
    WINDOW game AS (PARTITION BY game_id ORDER BY game_time, event_num)
),
sides AS (
    SELECT game_id, duration, swing, list_sort([{", ".join(HOME)}]) AS unit FROM timed
    UNION ALL
    SELECT game_id, duration, -swing, list_sort([{", ".join(AWAY)}]) FROM timed
)
SELECT unit[1] AS player_a, unit[2] AS player_b, unit[3] AS player_c, unit[4] AS player_d,
       unit[5] AS player_e, count(*) AS n_events, count(DISTINCT game_id) AS n_games,
       sum(duration)::BIGINT AS floor_time, sum(swing)::BIGINT AS plus_minus
FROM sides
WHERE list_unique(unit) = 5
GROUP BY unit
"""
