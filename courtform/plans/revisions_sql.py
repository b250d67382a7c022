"""DuckDB SQL reference implementations of the revision queries, used in tests."""

from courtform.plans.events_sql import DISTINCT_EVENTS
from courtform.plans.points_sql import IN_GAME_POINTS
from courtform.schema import EVENT_TYPES

_EVENT_COLUMNS = ", ".join(EVENT_TYPES)

LATEST_REVISIONS = """
SELECT *
FROM event_revisions
QUALIFY row_number()
    OVER (PARTITION BY game_id, event_num ORDER BY issued_at DESC, revision_id DESC) = 1
"""

REVISION_MERGE = f"""
SELECT {_EVENT_COLUMNS}, NULL::BIGINT AS revision_id
FROM ({DISTINCT_EVENTS}) ANTI JOIN event_revisions USING (game_id, event_num)
UNION ALL
SELECT {_EVENT_COLUMNS}, revision_id FROM ({LATEST_REVISIONS}) WHERE change_type <> 'delete'
"""

INCREMENTAL_POINTS_REFRESH = f"""
WITH revised AS ({REVISION_MERGE})
SELECT *, game_id IN (SELECT game_id FROM event_revisions) AS refreshed
FROM ({IN_GAME_POINTS.replace("play_by_play", "revised")})
"""
