"""DuckDB SQL reference implementations of box scores and per-player totals, used in tests."""

from courtform.plans.events_sql import DISTINCT_EVENTS, ROLE_LIST, SCORE_MARGIN_CONTEXT
from courtform.plans.players_sql import PLAYER_GAMES, PLAYER_NAMES
from courtform.plans.points_sql import (
    EVENT_BPM,
    PLAYER_GAME_EVENTS,
    IN_GAME_POINTS,
    NET_FREE_THROW_POINTS,
    PLAYER_STINTS,
    ENRICHED_POINTS,
)
from courtform.schema import AWAY, HOME, ROLES

_ROLE_COUNTS = ", ".join(
    f"count(*) FILTER ({column} = player_id) AS {name}"
    for name, column in ROLES.items()
)

PLAYER_BOX_SCORES = f"""
WITH named AS (SELECT *, unnest(list_distinct({ROLE_LIST})) AS player_id FROM ({DISTINCT_EVENTS})),
scored AS (
    SELECT *, shot_player_id = player_id AND shot_made AS hit,
           free_throw_player_id = player_id AND free_throw_made AS converted
    FROM named
)
SELECT player_id, game_id, {_ROLE_COUNTS},
       count(*) FILTER (hit) AS fgm, count(*) FILTER (converted) AS ftm,
       coalesce(max(total_points_scored) FILTER (hit OR converted), 0) AS points_scored
FROM scored
GROUP BY player_id, game_id
"""

_SIDE_TEMPLATE = f"""
(list_contains([{", ".join(HOME)}], {{0}})::INT - list_contains([{", ".join(AWAY)}], {{0}})::INT)
"""

REBOUND_SPLIT = f"""
WITH attempts AS (
    SELECT game_id, (game_time, event_num) AS moment,
           coalesce(shot_player_id, free_throw_player_id) AS shooter,
           IF(IF(shot_player_id IS NULL, free_throw_made, shot_made), 0, {_SIDE_TEMPLATE.format("shooter")})
               AS side
    FROM ({DISTINCT_EVENTS})
    WHERE shooter IS NOT NULL
),
rebounds AS (
    SELECT rebound_player_id AS player_id, {_SIDE_TEMPLATE.format("rebound_player_id")} * (
        SELECT arg_max(side, moment) FROM attempts
        WHERE game_id = e.game_id AND moment <= (e.game_time, e.event_num)
    ) AS agreement
    FROM ({DISTINCT_EVENTS}) e
    WHERE player_id IS NOT NULL
)
SELECT player_id, count(*) FILTER (agreement = 1) AS n_offensive,
       count(*) FILTER (agreement = -1) AS n_defensive,
       count(*) - n_offensive - n_defensive AS n_unclear,
       (0.1485 * n_offensive + 0.397 * n_defensive)::DOUBLE AS bpm_excess
FROM rebounds
GROUP BY player_id
"""

PERIOD_SCORING_PROFILE = f"""
WITH scores AS (
    SELECT *, coalesce(IF(shot_made, shot_player_id, NULL),
                       IF(free_throw_made, free_throw_player_id, NULL)) AS player_id
    FROM ({DISTINCT_EVENTS})
    WHERE total_points_scored IS NOT NULL AND player_id IS NOT NULL
),
valued AS (
    SELECT *, total_points_scored::BIGINT - lag(total_points_scored, 1, 0)
                  OVER (PARTITION BY player_id, game_id ORDER BY game_time, event_num) AS worth
    FROM scores
)
SELECT player_id, game_id,
       sum(IF(period_no = 1, worth, 0))::BIGINT AS q1,
       sum(IF(period_no = 2, worth, 0))::BIGINT AS q2,
       sum(IF(period_no = 3, worth, 0))::BIGINT AS q3,
       sum(IF(period_no = 4, worth, 0))::BIGINT AS q4,
       sum(IF(period_no BETWEEN 1 AND 4, 0, worth))::BIGINT AS other_periods,
       sum(worth)::BIGINT AS points_scored
FROM valued
GROUP BY player_id, game_id
"""

SAME_TOTAL_DIFFERENT_TIMING = f"""
WITH games AS ({PERIOD_SCORING_PROFILE}),
pairs AS (
    SELECT player_id, points_scored, a.game_id AS id_a, b.game_id AS id_b,
           abs(a.q1 - b.q1) + abs(a.q2 - b.q2) + abs(a.q3 - b.q3) + abs(a.q4 - b.q4)
           + abs(a.other_periods - b.other_periods) AS gap
    FROM games a JOIN games b USING (player_id, points_scored)
    WHERE a.game_id < b.game_id
)
SELECT player_id, points_scored, count(DISTINCT id_a) + 1 AS n_games, avg(gap) AS mean_gap,
       max(gap) AS max_gap, first(id_a ORDER BY gap DESC, id_a, id_b) AS game_id_a,
       first(id_b ORDER BY gap DESC, id_a, id_b) AS game_id_b
FROM pairs
GROUP BY player_id, points_scored
"""

SCORING_RECONCILIATION = f"""
SELECT player_id, game_id, points_scored AS recorded_pts, sum(plain_pts)::BIGINT AS derived_pts,
       sum(pts)::BIGINT AS net_pts,
       count(*) FILTER (shot_player_id = player_id AND shot_made AND plain_pts = 0) AS n_lost_shots,
       derived_pts = points_scored AS derived_agrees, net_pts = points_scored AS net_agrees
FROM ({NET_FREE_THROW_POINTS})
JOIN ({DISTINCT_EVENTS}) USING (game_id, event_num)
JOIN ({PLAYER_BOX_SCORES}) USING (player_id, game_id)
GROUP BY player_id, game_id, points_scored
"""

_GAME_TOTALS = f"""
SELECT player_id, game_id, coalesce(any_value(points_scored), 0) AS scored,
       coalesce(sum(bpm_added), 0) AS bpm, count(*) FILTER (bpm_added <> 0) AS points
FROM ({PLAYER_GAMES})
LEFT JOIN ({EVENT_BPM}) USING (player_id, game_id)
LEFT JOIN ({PLAYER_BOX_SCORES}) USING (player_id, game_id)
GROUP BY player_id, game_id
"""

PLAYER_COVERAGE = f"""
SELECT player_id, player_name, count(*) AS n_games, sum(points)::BIGINT AS n_points,
       count(*) FILTER (points > 0) AS n_games_with_points,
       n_games_with_points >= 61 AS has_full_history
FROM ({_GAME_TOTALS}) JOIN ({PLAYER_NAMES}) USING (player_id)
GROUP BY player_id, player_name
"""

CONVENTIONAL_CONSISTENCY = f"""
SELECT player_id, count(*) AS n_games, avg(scored) AS mean_scored, stddev_samp(scored) AS sd_scored,
       avg(bpm) AS mean_bpm, stddev_samp(bpm) AS sd_bpm
FROM ({_GAME_TOTALS})
GROUP BY player_id
"""

CLOSE_GAME_BPM = f"""
SELECT player_id, count(*) AS n_points, count(*) FILTER (abs(margin) < 10) AS n_close,
       count(*) FILTER (abs(margin) < 5) AS n_very_close, round(sum(bpm_added), 5) AS bpm_total,
       sum(bpm_added * close_weight * very_close_weight) AS weighted_bpm,
       coalesce(sum(bpm_added * score_multiplier), 0) AS multiplied_bpm
FROM ({EVENT_BPM}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)
WHERE bpm_added <> 0
GROUP BY player_id
"""

POSSESSION_BPM = f"""
WITH handled AS (
    SELECT game_id, event_num, game_time,
           coalesce(shot_player_id, free_throw_player_id, turnover_player_id, rebound_player_id) h,
           nullif(list_contains([{", ".join(HOME)}], h)::INT
                  - list_contains([{", ".join(AWAY)}], h)::INT, 0) AS side
    FROM ({DISTINCT_EVENTS})
),
held AS (
    SELECT *, last_value(side IGNORE NULLS) OVER game AS ball
    FROM handled WINDOW game AS (PARTITION BY game_id ORDER BY game_time, event_num)
),
runs AS (
    SELECT game_id, event_num, IF(ball IS NULL, NULL, [ball,
           row_number() OVER (PARTITION BY game_id ORDER BY game_time, event_num)
           - row_number() OVER (PARTITION BY game_id, ball ORDER BY game_time, event_num)]) AS run
    FROM held
),
counted AS (
    SELECT player_id, game_id, count(DISTINCT run) AS game_possessions,
           count(DISTINCT run) FILTER (on_floor) AS n_possessions
    FROM ({PLAYER_GAME_EVENTS}) JOIN runs USING (game_id, event_num)
    GROUP BY player_id, game_id
),
added AS (SELECT player_id, game_id, sum(bpm_added) AS bpm FROM ({IN_GAME_POINTS}) GROUP BY ALL)
SELECT counted.*, coalesce(round(bpm, 5), 0) AS bpm_total,
       200 * bpm_total / nullif(n_possessions, 0) AS bpm_per_100
FROM counted LEFT JOIN added USING (player_id, game_id)
"""

WEIGHT_SET_TOTALS = f"""
WITH finite AS (
    SELECT set_id, set_name, IF(isfinite(COLUMNS('^w_.*')), COLUMNS('^w_.*'), NULL) FROM weight_sets
),
valued AS (
    SELECT *, round(pts * coalesce(w_pts, 0.86) + three_made * coalesce(w_three_made, 0.389)
                    + ast * coalesce(w_ast, 0.807) + tov * coalesce(w_tov, -0.964)
                    + reb * (coalesce(w_orb, 0.397) + coalesce(w_drb, 0.1485))
                    + stl * coalesce(w_stl, 1.1885) + blk * coalesce(w_blk, 1.015)
                    + pf * coalesce(w_pf, -0.367) + fga * coalesce(w_fga, -0.67)
                    + fta * coalesce(w_fta, -0.2945), 5) AS worth
    FROM ({EVENT_BPM}), finite
)
SELECT set_id, player_id, set_name, count(*) FILTER (worth <> 0) AS n_points,
       round(sum(worth), 5) AS bpm_total, round(sum(worth - bpm_added), 5) AS bpm_change
FROM valued
GROUP BY set_id, player_id, set_name
"""

REST_RATIO_CURVE = f"""
SELECT player_id, least(IF(total_play = 0, 0, 10 * total_rest // total_play), 50)::INT AS ratio_bin,
       count(*) AS n_points, count(*) FILTER (bpm_added > 0) AS n_positive,
       count(DISTINCT game_id) AS n_games, avg(bpm_added) AS mean_bpm
FROM ({ENRICHED_POINTS})
GROUP BY player_id, ratio_bin
"""

REST_RECOVERY = f"""
SELECT player_id, least(rest_before // 120 * 2, 20)::INT AS rest_minutes, count(*) AS n_stints,
       sum(end_time - start_time)::BIGINT AS floor_time, round(sum(bpm_total), 5) AS bpm_total,
       sum(bpm_total) * 2160 / nullif(floor_time, 0) AS bpm_per_36
FROM ({PLAYER_STINTS})
WHERE rest_before IS NOT NULL
GROUP BY player_id, rest_minutes
"""
