"""Data quality checks and summaries for the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from courtform.functions.credits import max_recorded_points
from courtform.functions.margins import parse_margin
from courtform.functions.players import distinct_ids, is_on_floor, primary_player_id
from courtform.operators.events import filter_to_games, sequenced_events
from courtform.operators.scoring import compute_net_and_plain_credits
from courtform.schema import AWAY, EVENT_KEY, HOME, LINEUP, PLAYER_GAME_KEY, ROLES

# The raw columns from which points are derived.
SCORING_COLUMNS = (
    "free_throw_player_id",
    "free_throw_made",
    "shot_player_id",
    "total_points_scored",
    "shot_made",
)

_SEASON_SUMMARY_SQL = """
    WITH events AS (
        SELECT season, game_id, event_num,
               max(IF(player1_name IS NOT NULL, player1_id, NULL)) AS player_id,
               count(*) AS n_rows,
               count(shot_player_id) AS n_shots,
               count_if(shot_made) AS n_shots_made,
               count(free_throw_player_id) AS n_free_throws,
               count_if(free_throw_made) AS n_free_throws_made,
               count(total_points_scored) AS n_totals
        FROM IDENTIFIER(:view)
        GROUP BY season, game_id, event_num
    )
    SELECT season,
           sum(n_rows) AS n_rows,
           count(*) AS n_events,
           count(DISTINCT game_id) AS n_games,
           count(DISTINCT player_id) AS n_players,
           sum(n_shots) AS n_shots,
           sum(n_shots_made) AS n_shots_made,
           sum(n_free_throws) AS n_free_throws,
           sum(n_free_throws_made) AS n_free_throws_made,
           sum(n_totals) AS n_totals
    FROM events
    GROUP BY season
"""


def select_scoring_columns(log: DataFrame, games: DataFrame) -> DataFrame:
    """Select the raw scoring columns for the given games, including duplicate rows."""
    return filter_to_games(log, games).select(*EVENT_KEY, "game_time", *SCORING_COLUMNS)


def count_game_errors(log: DataFrame) -> DataFrame:
    """Count, per game, the data errors that would distort floor time and credits."""
    off_floor_checks = (
        col(role).isNotNull() & ~is_on_floor(role) for role in ROLES.values()
    )
    margin_text = col("scoremargin")
    error_flags = {
        "n_bad_lineups": size(distinct_ids(LINEUP)) < len(LINEUP),
        "n_actors_off_floor": greatest(*off_floor_checks),
        "n_missing_totals": col("shot_made") & col("total_points_scored").isNull(),
        "n_bad_margins": margin_text.isNotNull() & parse_margin(margin_text).isNull(),
    }
    lag_columns = {"previous_time": col("game_time")}
    entry_order = ["event_num"]
    return (
        sequenced_events(
            log.withColumns(error_flags),
            *error_flags,
            previous=lag_columns,
            order=entry_order,
        )
        .groupBy("game_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_events"),
            (count("*") - count_distinct("game_time")).alias("n_clock_ties"),
            count_if(col("game_time") < col("previous_time")).alias(
                "n_clock_reversals"
            ),
            *(count_if(flag).alias(flag) for flag in error_flags),
        )
    )


def reconcile_points(log: DataFrame) -> DataFrame:
    """Compare derived points with the recorded total for each player and game."""
    return (
        compute_net_and_plain_credits(log)
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            max_recorded_points().alias("recorded_pts"),
            F.sum("plain_pts").alias("derived_pts"),
            F.sum("pts").alias("net_pts"),
            count_if(expr("fgm = 1 AND plain_pts = 0")).alias("n_lost_shots"),
        )
        .withColumn("derived_agrees", col("derived_pts") == col("recorded_pts"))
        .withColumn("net_agrees", col("net_pts") == col("recorded_pts"))
    )


def summarise_seasons(log: DataFrame, view: str = "all_seasons") -> DataFrame:
    """Register the log as the temporary view ``view``, and summarise each season from it."""
    log.createOrReplaceTempView(view)
    return log.sparkSession.sql(_SEASON_SUMMARY_SQL, args={"view": view})


def estimate_season_sizes(log: DataFrame) -> DataFrame:
    """Estimate distinct games, players and lineups per season in one scan, shuffling only sketches."""

    def build_sketch(condition: Column, *key_columns: Column | str) -> Column:
        """Build a HyperLogLog sketch with 2**15 registers (standard error of about 0.6%)."""
        return hll_sketch_agg(when(condition, xxhash64(*key_columns)), 15)

    home_sketch, away_sketch = (
        build_sketch(
            size(distinct_ids(lineup_columns)) == len(lineup_columns),
            sort_array(array(*lineup_columns)),
        )
        for lineup_columns in (HOME, AWAY)
    )
    has_primary_player = primary_player_id().isNotNull()
    sketches = {
        "approx_games": build_sketch(lit(True), "game_id"),
        "approx_players": build_sketch(has_primary_player, "player1_id"),
        "approx_player_games": build_sketch(
            has_primary_player, "player1_id", "game_id"
        ),
        "approx_lineups": hll_union(home_sketch, away_sketch),
    }
    return log.groupBy("season").agg(
        count("*").alias("n_rows"),
        *(hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()),
    )
