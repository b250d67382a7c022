"""Merging revisions, refreshing stored results and scoring new games."""

import random

from courtform.jobs.event_table import EventTable
from courtform.jobs.refresh import PointsTable, ReportTable
from courtform.operators import consistency
from courtform.plans import revisions
from courtform.plans.consistency import consistency_report
from courtform.plans.points_sql import IN_GAME_POINTS
from courtform.plans.revisions_sql import INCREMENTAL_POINTS_REFRESH, REVISION_MERGE
from courtform.sources.tables import read_event_log, read_table
from tests import brute_force as bf
from tests.compare import assert_same_rows, group_rows
from tests.faults import stop_before_writing
from tests.made_up import make_event, frame, read_rows, make_revision


def test_merge_result_is_independent_of_batching_and_interruptions(
    spark, messy, tmp_path
):
    feed = read_rows(messy.data_dir, "event_revisions")
    random.Random(2).shuffle(feed)
    first_batch, second_batch = (
        frame(spark, rows, "event_revisions") for rows in (feed[::2], feed[1::2])
    )
    events = EventTable(spark, f"{tmp_path}/events")
    events.create(read_event_log(spark, messy.data_dir))
    events.merge(first_batch)
    snapshot_df = events.read()
    with stop_before_writing("events"):
        events.merge(second_batch)
    assert_same_rows(events.read(), snapshot_df)
    events.merge(second_batch)
    events.table.compact()
    events.merge(first_batch)
    assert_same_rows(events.read(), messy.sql(REVISION_MERGE))


def test_points_refresh_is_idempotent_and_recovers_from_interruption(
    spark, messy, tmp_path
):
    log = read_event_log(spark, messy.data_dir)
    feed = read_table(spark, messy.data_dir, "event_revisions")
    points = PointsTable(spark, f"{tmp_path}/points")
    points.create(log)
    with stop_before_writing("points"):
        points.refresh(log, feed)
    points.refresh(log, feed)
    points.refresh(log, feed)
    assert_same_rows(points.read(), messy.sql(INCREMENTAL_POINTS_REFRESH))


def test_refreshed_report_matches_full_recompute_on_merged_log(spark, tables):
    affected_players = tables.sql(f"""SELECT DISTINCT player1_id
        FROM (FROM play_by_play UNION ALL BY NAME ({REVISION_MERGE}))
        SEMI JOIN event_revisions USING (game_id)
        WHERE player1_name IS NOT NULL""")
    recomputed_df = consistency.report(frame(spark, tables.sql(REVISION_MERGE)))
    is_refreshed = recomputed_df.player_id.isin(
        [row["player1_id"] for row in affected_players]
    ).eqNullSafe(True)
    result = tables.run(revisions.consistency_refresh)
    assert_same_rows(
        result, recomputed_df.withColumn("refreshed", is_refreshed), tolerance=0
    )
    initial_report = [
        row | {"refreshed": False} for row in tables.run(consistency_report)
    ]
    assert all(row["refreshed"] or row in initial_report for row in result)


def test_report_refresh_inserts_and_deletes_only_affected_players(spark, tmp_path):
    def make_rebound(game_id: int, player: int) -> dict:
        return make_event(game_id, 1, 0, lead=player, rebound_player_id=player)

    def refresh_and_collect(*feed: dict) -> list[tuple]:
        report.refresh(log, frame(spark, list(feed), "event_revisions"))
        return sorted(report.read().select("player_id", "refreshed").collect())

    log = frame(spark, [make_rebound(1, player=1), make_rebound(2, player=2)])
    report = ReportTable(spark, f"{tmp_path}/report")
    report.create(log)
    first_revision = make_revision(1, 0, "put", make_rebound(2, player=3))
    assert refresh_and_collect(first_revision) == [(1, False), (3, True)]
    second_revision = make_revision(2, 1, "put", make_rebound(2, player=4))
    assert refresh_and_collect(first_revision, second_revision) == [
        (1, False),
        (4, True),
    ]


def test_new_games_are_scored_against_baselines_from_unrevised_log(tables):
    careers = bf.careers(tables.sql(IN_GAME_POINTS))
    new_points = tables.sql(
        f"FROM ({INCREMENTAL_POINTS_REFRESH}) ANTI JOIN play_by_play USING (game_id)"
    )
    games = group_rows(new_points, "player_id", "game_id")
    rows = tables.run(revisions.score_new_games)
    assert sorted((row["player_id"], row["game_id"]) for row in rows) == sorted(games)
    for row in rows:
        baseline_points = sum(careers.get(row["player_id"], [])[:30], [])
        game_points = games[row["player_id"], row["game_id"]]
        bf.assert_valid_comparison(row, baseline_points, game_points)
        assert (row["baseline_points"], row["game_points"]) == (
            len(baseline_points),
            len(game_points),
        )
