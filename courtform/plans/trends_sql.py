"""DuckDB SQL reference implementations of the trend queries, used in tests."""

from courtform.plans.events_sql import SCORE_MARGIN_CONTEXT
from courtform.plans.points_sql import EVENT_BPM, PERFORMANCE_POINTS

OUTLIER_TRIM = f"""
SELECT player_id, game_id, event_num, r2p_ratio, bpm_added
FROM ({PERFORMANCE_POINTS})
WINDOW game AS (PARTITION BY player_id, game_id)
QUALIFY abs(bpm_added - avg(bpm_added) OVER game) <= 2 * stddev_samp(bpm_added) OVER game + 1e-9
"""

_REGRESSION_TEMPLATE = """
count(*) AS n_points,
IF(count(DISTINCT {x}) > 1, regr_slope(bpm_added, {x}), NULL) AS slope,
IF(count(DISTINCT {x}) > 1, regr_intercept(bpm_added, {x}), NULL) AS intercept
"""

REST_TREND = f"""
SELECT player_id, {_REGRESSION_TEMPLATE.format(x="r2p_ratio")} FROM ({PERFORMANCE_POINTS}) GROUP BY player_id
"""

MARGIN_TREND = f"""
SELECT player_id, game_id, {_REGRESSION_TEMPLATE.format(x="margin")}
FROM ({EVENT_BPM}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)
WHERE bpm_added <> 0 AND margin IS NOT NULL
GROUP BY player_id, game_id
"""

# Trend lines that have a confidence band, with each band's x range. The confidence limits are
# omitted because they depend on random sampling that this SQL cannot reproduce.
BANDED_LINES = f"""
WITH pairs AS (
    SELECT 'rest' AS trend, player_id, -1 AS game_id, r2p_ratio AS x FROM ({PERFORMANCE_POINTS})
    UNION ALL
    SELECT 'margin', player_id, game_id, margin
    FROM ({EVENT_BPM}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num) WHERE bpm_added <> 0
    UNION ALL
    SELECT 'robust', player_id, game_id, r2p_ratio FROM ({OUTLIER_TRIM})
)
SELECT trend, player_id, game_id, count(x) AS n_points, min(x) AS x_min, max(x) AS x_max
FROM pairs GROUP BY ALL HAVING x_min < x_max
"""

LEAGUE_ELASTIC_NET = f"""
WITH points AS (SELECT r2p_ratio AS x, bpm_added AS y FROM ({PERFORMANCE_POINTS})),
penalties (penalty_no, penalty) AS (VALUES (1, 3e-1), (2, 3e-2), (3, 3e-3), (4, 0e0)),
moments AS (
    SELECT avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
           covar_pop(x, y) AS c
    FROM points
),
models AS (
    SELECT *, IF(sx = 0 OR sy = 0, 0, sign(c) * greatest(abs(c) / sx - 0.8 * penalty, 0)
                                      / (sx * (1 + 0.2 * penalty / sy))) AS slope,
           my - slope * mx AS intercept
    FROM penalties, moments
)
SELECT penalty_no, penalty, count(*) AS n_points, slope, intercept,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       round(1 - rmse ** 2 / nullif(sy, 0) ** 2, 9) AS r2
FROM models, points
GROUP BY penalty_no, penalty, slope, intercept, sy
"""
