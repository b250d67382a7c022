"""DuckDB reference SQL for the parts of the consistency queries that need no clustering."""

from courtform.plans.events_sql import DISTINCT_EVENTS, SCORE_MARGIN_CONTEXT
from courtform.schema import AWAY, HOME

TEAM_APPEARANCES = f"""
WITH games AS (
    SELECT game_id, last(season ORDER BY game_time, event_num) AS season,
           last(margin ORDER BY game_time, event_num) AS margin,
           list_distinct(flatten(list([{", ".join(HOME)}]))) AS home_players,
           list_distinct(flatten(list([{", ".join(AWAY)}]))) AS away_players
    FROM ({DISTINCT_EVENTS}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)
    GROUP BY game_id
)
SELECT IF(at_home, home_team_id, away_team_id) AS team_id, season, game_id,
       IF(at_home, margin, -margin) AS margin, IF(at_home, home_players, away_players) AS players
FROM games JOIN (SELECT DISTINCT * FROM game_teams) USING (game_id),
     (VALUES (true), (false)) sides (at_home)
WHERE team_id IS NOT NULL
"""
