"""DuckDB SQL reference implementations of the timeline and point queries, used in tests.

For simplicity, these queries build each player's full timeline and apply a single window over it.
The Spark operators deliberately avoid that approach.
"""

from courtform.plans.events_sql import (
    DISTINCT_EVENTS,
    LINEUP_LIST,
    ROLE_LIST,
    SCORE_MARGIN_CONTEXT,
)
from courtform.plans.players_sql import PLAYER_GAMES, PLAYER_NAMES
from courtform.schema import ROLES

_CAREER_WINDOW = "PARTITION BY player_id ORDER BY game_id, game_time, event_num"
_POOLED_WINDOW = "PARTITION BY player_id ORDER BY game_time, game_id, event_num"
_GAME_WINDOW = "PARTITION BY player_id, game_id ORDER BY game_time, event_num"

PLAYER_GAME_EVENTS = f"""
SELECT *, list_contains({LINEUP_LIST}, player_id) AS on_floor,
       coalesce(lead(game_time) OVER ({_GAME_WINDOW}) - game_time, 0) AS game_duration
FROM ({DISTINCT_EVENTS}) JOIN ({PLAYER_GAMES}) USING (game_id)
"""

RATIO = "IF(total_play = 0, 0, total_rest / total_play)"

PLAYER_TIMELINE = f"""
WITH timed AS (
    SELECT *, lead(game_time) OVER ({_CAREER_WINDOW}) - game_time AS step,
           IF(step < 0, 0, step) AS duration
    FROM ({PLAYER_GAME_EVENTS})
)
SELECT player_id, game_id, event_num, game_time, on_floor, duration,
       sum(IF(on_floor, 0, coalesce(duration, 0))) OVER ({_POOLED_WINDOW})::BIGINT AS total_rest,
       sum(IF(on_floor, coalesce(duration, 0), 0)) OVER ({_POOLED_WINDOW})::BIGINT AS total_play,
       total_play - total_rest AS net_play, {RATIO} AS r2p_ratio
FROM timed
"""

_CREDIT_FLAGS = ", ".join(
    f"IF({column} = player_id, 1, 0) AS {name}" for name, column in ROLES.items()
)

_CREDITS_TEMPLATE = f"""
WITH flagged AS (
    SELECT *, {_CREDIT_FLAGS}, IF(fta = 1 AND free_throw_made, 1, 0) AS ftm,
           sum(ftm) OVER ({_GAME_WINDOW}) AS free_throws
    FROM ({PLAYER_GAME_EVENTS})
),
tallied AS (
    SELECT *, coalesce(last_value(IF(fga = 1 AND shot_made, {{total}}, NULL) IGNORE NULLS)
                           OVER ({_GAME_WINDOW}), 0)::BIGINT AS tally
    FROM flagged
)
SELECT player_id, game_id, event_num,
       IF(tally - {{previous}} + ftm BETWEEN 0 AND 3, tally - {{previous}} + ftm, 0)::INT AS pts,
       IF(fga = 1 AND pts = 3, 1, 0) AS three_made, ast, tov, reb, stl, blk, pf, fga, fta,
       (0.86 * pts + 0.389 * three_made + 0.807 * ast - 0.964 * tov + 0.5455 * reb + 1.1885 * stl
        + 1.015 * blk - 0.367 * pf - 0.67 * fga - 0.2945 * fta)::DOUBLE AS bpm_added
FROM tallied
QUALIFY list_contains({ROLE_LIST}, player_id)
"""

EVENT_BPM = _CREDITS_TEMPLATE.format(
    total="total_points_scored", previous=f"lag(tally) OVER ({_CAREER_WINDOW})"
)

_NET_BPM = _CREDITS_TEMPLATE.format(
    total="total_points_scored - free_throws",
    previous=f"lag(tally) OVER ({_CAREER_WINDOW})",
)

_IN_GAME_BPM = _CREDITS_TEMPLATE.format(
    total="total_points_scored", previous=f"lag(tally, 1, 0) OVER ({_GAME_WINDOW})"
)

IN_GAME_NET_CREDITS = _CREDITS_TEMPLATE.format(
    total="total_points_scored - free_throws",
    previous=f"lag(tally, 1, 0) OVER ({_GAME_WINDOW})",
)

NET_FREE_THROW_POINTS = f"""
SELECT player_id, game_id, event_num, net.pts, net.three_made, net.bpm_added,
       plain.pts AS plain_pts, plain.bpm_added AS plain_bpm_added
FROM ({_NET_BPM}) net JOIN ({EVENT_BPM}) plain USING (player_id, game_id, event_num)
"""

ENRICHED_POINTS = f"""
SELECT *
FROM ({PLAYER_TIMELINE})
JOIN ({EVENT_BPM}) USING (player_id, game_id, event_num)
JOIN ({PLAYER_NAMES}) USING (player_id)
WHERE bpm_added <> 0
"""

PERFORMANCE_POINTS = f"""
SELECT player_id, player_name, game_id, event_num, game_time, r2p_ratio, bpm_added
FROM ({ENRICHED_POINTS})
"""

PERFORMANCE_POINTS_WIDE = f"""
SELECT player_id, game_id, event_num, player_name, game_time, on_floor, duration,
       IF(on_floor, 0, duration) AS rest_duration, IF(on_floor, duration, 0) AS play_duration,
       total_rest, total_play, r2p_ratio, pts, three_made, ast, tov, reb, stl, blk, pf, fga, fta,
       margin, score_multiplier, bpm_added
FROM ({ENRICHED_POINTS}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)
"""

IN_GAME_TIMELINE = f"""
SELECT player_id, game_id, event_num, game_time,
       sum(IF(on_floor, 0, game_duration)) OVER ({_GAME_WINDOW})::BIGINT AS total_rest,
       sum(IF(on_floor, game_duration, 0)) OVER ({_GAME_WINDOW})::BIGINT AS total_play,
       {RATIO} AS r2p_ratio
FROM ({PLAYER_GAME_EVENTS})
"""

IN_GAME_POINTS = f"""
SELECT totals.*, bpm_added
FROM ({IN_GAME_TIMELINE}) totals JOIN ({_IN_GAME_BPM}) USING (player_id, game_id, event_num)
WHERE bpm_added <> 0
"""

PLAYER_STINTS = f"""
WITH marked AS (
    SELECT *, on_floor IS DISTINCT FROM lag(on_floor) OVER ({_GAME_WINDOW}) AS is_change
    FROM ({PLAYER_GAME_EVENTS}) LEFT JOIN ({EVENT_BPM}) USING (player_id, game_id, event_num)
),
numbered AS (SELECT *, sum(is_change::INT) OVER ({_GAME_WINDOW})::INT AS stint_no FROM marked),
stints AS (
    SELECT player_id, game_id, stint_no, on_floor, min(game_time) AS start_time,
           max(game_time) AS last_time, count(*) AS n_events,
           round(coalesce(sum(bpm_added), 0), 5) AS bpm_total
    FROM numbered
    GROUP BY ALL
)
SELECT player_id, game_id, stint_no, on_floor, start_time,
       coalesce(lead(start_time) OVER in_turn, last_time) AS end_time, n_events,
       IF(on_floor, start_time - lag(start_time) OVER in_turn, NULL) AS rest_before, bpm_total
FROM stints
WINDOW in_turn AS (PARTITION BY player_id, game_id ORDER BY stint_no)
"""

GAME_COHORTS = f"""
SELECT player_id, game_id,
       (row_number() OVER (PARTITION BY player_id ORDER BY game_id) - 1)::INT AS game_pos,
       CASE WHEN game_pos < 30 THEN 'baseline' WHEN game_pos BETWEEN 31 AND 60 THEN 'comparison'
            ELSE 'unused' END AS cohort,
       count(*) AS n_points
FROM ({EVENT_BPM})
WHERE bpm_added <> 0
GROUP BY player_id, game_id
"""
