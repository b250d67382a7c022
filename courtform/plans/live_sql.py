"""DuckDB SQL reference implementations of the streaming queries' final results, used in tests."""

from courtform.plans.events_sql import DISTINCT_EVENTS
from courtform.plans.points_sql import PLAYER_GAME_EVENTS, IN_GAME_POINTS, RATIO
from courtform.plans.revisions_sql import REVISION_MERGE, LATEST_REVISIONS
from courtform.plans.totals_sql import PLAYER_BOX_SCORES

STREAM_BOX_SCORES = PLAYER_BOX_SCORES

STREAM_IN_GAME_POINTS = IN_GAME_POINTS

STREAM_REST_PLAY = f"""
SELECT player_id, game_id, sum(IF(on_floor, 0, game_duration))::BIGINT AS total_rest,
       sum(IF(on_floor, game_duration, 0))::BIGINT AS total_play, {RATIO} AS r2p_ratio,
       last(on_floor ORDER BY game_time, event_num) AS on_floor
FROM ({PLAYER_GAME_EVENTS})
GROUP BY player_id, game_id
"""

STREAM_REVISION_UPSERT = f"""
SELECT game_id, event_num, winner.revision_id,
       CASE WHEN logged.season IS NULL THEN IF(merged.season IS NULL, 'absent', 'inserted')
            ELSE IF(merged.season IS NULL, 'deleted', 'updated') END AS outcome,
       merged.game_time, merged.player1_id, merged.assist_player_id, merged.block_player_id,
       merged.rebound_player_id, merged.steal_player_id
FROM ({LATEST_REVISIONS}) winner
LEFT JOIN ({DISTINCT_EVENTS}) logged USING (game_id, event_num)
LEFT JOIN ({REVISION_MERGE}) merged USING (game_id, event_num)
"""
