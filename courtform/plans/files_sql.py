"""DuckDB SQL reference implementations of the file queries, used in tests."""

from courtform.plans.players_sql import DIRECTORY_SLICES, PLAYER_DIRECTORY
from courtform.plans.points_sql import PERFORMANCE_POINTS_WIDE, ENRICHED_POINTS

FEATURE_EXPORT = f"""
SELECT player_id, game_id, event_num, player_name, total_rest, total_play, r2p_ratio, bpm_added
FROM ({ENRICHED_POINTS})
"""

NAMED_PLAYER_EXPORT = f"""
WITH asked AS (
    SELECT min(request_id) AS request_id, player_id
    FROM player_requests JOIN ({PLAYER_DIRECTORY}) USING (player_name)
    GROUP BY player_id
)
SELECT * FROM asked JOIN ({PERFORMANCE_POINTS_WIDE}) USING (player_id)
"""

DIRECTORY_RANGE_EXPORT = f"""
WITH listed AS ({DIRECTORY_SLICES}),
owners AS (SELECT player_id, min(slice_no) AS slice_no FROM listed GROUP BY player_id),
slices AS (
    SELECT slice_no, min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
    FROM listed GROUP BY slice_no
)
SELECT slice_no, first_row_pos, last_row_pos, count(DISTINCT player_id) AS n_players,
       count(event_num) AS n_rows, coalesce(round(sum(bpm_added), 5), 0) AS bpm_total,
       max(r2p_ratio) AS max_r2p_ratio
FROM slices LEFT JOIN owners USING (slice_no) LEFT JOIN ({FEATURE_EXPORT}) USING (player_id)
GROUP BY slice_no, first_row_pos, last_row_pos
"""

FEATURE_APPEND_RESUME = f"""
SELECT player_id, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
       round(sum(bpm_added), 5) AS bpm_total, max(r2p_ratio) AS max_r2p_ratio
FROM ({FEATURE_EXPORT})
GROUP BY player_id
"""

_NARROWEST_TYPE = r"""
CASE WHEN count(field) = 0 THEN 'string'
     WHEN count(field) = count(TRY_CAST(whole AS INT)) THEN 'int'
     WHEN count(field) = count(TRY_CAST(whole AS BIGINT)) THEN 'bigint'
     WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
         THEN 'double'
     WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
     ELSE 'string' END
"""

INFERRED_SEASON_SCHEMA = f"""
WITH headed AS (
    SELECT *, line_no = min(line_no) OVER file AS opens_file,
           ltrim(arg_min(line_text, line_no) OVER file, chr(65279)) AS header
    FROM season_lines WINDOW file AS (PARTITION BY file_name)
), split AS (
    SELECT file_name, opens_file, regexp_extract_all(
               IF(opens_file, header, line_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM headed
    WHERE opens_file OR line_text NOT IN (header, chr(65279) || header)
    QUALIFY len(raw) = max(len(raw)) FILTER (opens_file) OVER (PARTITION BY file_name)
), cells AS (
    SELECT file_name, opens_file, column_no,
           nullif(IF(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '') AS field,
           IF(regexp_full_match(field, '[+-]?[0-9]+'), field, NULL) AS whole
    FROM (SELECT *, unnest(raw) AS text, generate_subscripts(raw, 1)::INT - 1 AS column_no
          FROM split)
), named AS (
    SELECT file_name, column_no, coalesce(head.field, '_c' || column_no) AS column_name,
           cell.field, cell.whole, NOT cell.opens_file AS is_record
    FROM (FROM cells WHERE opens_file) head
    LEFT JOIN (FROM cells WHERE NOT opens_file) cell USING (file_name, column_no)
), stacked AS (
    SELECT column_name, {_NARROWEST_TYPE} AS stacked_type FROM named GROUP BY column_name
)
SELECT file_name, column_no, column_name, {_NARROWEST_TYPE} AS file_type, stacked_type,
       count(field) AS n_values, count(is_record) - count(field) AS n_nulls,
       IF(file_type IN ('string', 'boolean'), NULL, min(TRY_CAST(field AS DOUBLE))) AS min_value,
       IF(file_type IN ('string', 'boolean'), NULL, max(TRY_CAST(field AS DOUBLE))) AS max_value
FROM named JOIN stacked USING (column_name)
GROUP BY file_name, column_no, column_name, stacked_type
"""
