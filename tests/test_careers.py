"""Test that careers of any length share a code path and requests read only the requested careers."""

import random
from unittest import mock

from pyspark.sql.functions import col

from courtform.jobs import report
from courtform.jobs.player_index import PlayerIndex
from courtform.operators import consistency, directory, ledgers, pooling
from courtform.operators.ordering import Recap, with_running_aggregates
from courtform.operators.scoring import career_games
from courtform.plans.consistency import consistency_by_name
from courtform.sources.tables import read_event_log
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import patch_limits
from tests.faults import stop_before_writing
from tests.made_up import make_event, frame

# Player 7 plays the first ten seconds of game 1 and rests for five. In game 2 they rest for ten.
TWO_GAMES = [
    make_event(1, 1, 0, lead=7, floor=[7]),
    make_event(1, 2, 10),
    make_event(1, 3, 15),
    make_event(2, 1, 0, lead=7),
    make_event(2, 2, 10, floor=[7]),
    make_event(2, 3, 12),
]


def test_game_ledgers_merge_into_career_ledger_and_yield_opening_balances(spark):
    events_df = frame(spark, TWO_GAMES)
    clocks_df = pooling.build_player_clocks(
        pooling.build_game_clocks(events_df), career_games(events_df)
    )
    game_ledgers_df = ledgers.keep(clocks_df, ["game_id"])
    career_rows = sorted(ledgers.keep(clocks_df).collect())
    assert career_rows == [(7, 0, 10, 10), (7, 10, 5, 2), (7, 12, 0, 0), (7, 15, 0, 0)]
    assert sorted(ledgers.merge(game_ledgers_df).collect()) == career_rows
    balances_df = ledgers.with_opening_balances(game_ledgers_df, "game_id")
    assert sorted(
        balances_df.select("second", "game_id", "rest_before", "play_before").collect()
    ) == [
        (0, 1, 0, 0),
        (0, 2, 0, 10),
        (10, 1, 10, 10),
        (10, 2, 15, 10),
        (12, 2, 15, 12),
        (15, 1, 15, 12),
    ]


def test_career_games_limit_does_not_change_rows_or_job_count(spark, realistic):
    def run_report(game_limit: int) -> tuple[list[dict], int]:
        sc = spark.sparkContext
        job_group = f"careers of {game_limit} games"
        sc.setJobGroup(job_group, job_group)
        with patch_limits({"CAREER_GAMES": game_limit}):
            rows = collect_rows(
                consistency.report(read_event_log(spark, realistic.data_dir))
            )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return rows, len(sc.statusTracker().getJobIdsForGroup(job_group))

    (unsplit_rows, unsplit_job_count), (split_rows, split_job_count) = run_report(
        1 << 10
    ), run_report(8)
    assert_same_rows(split_rows, unsplit_rows, tolerance=0)
    assert split_job_count == unsplit_job_count


def test_running_aggregates_across_ranges_match_single_window(spark):
    rng = random.Random(0)
    rows = [
        (n % 3 and n % 50, n, rng.choice([None] * 150 + [n, -n])) for n in range(3000)
    ]
    rows, value = spark.createDataFrame(rows, "key int, place int, value int"), col(
        "value"
    )
    aggregates = {
        agg.__name__: agg(value) for agg in (Recap.total, Recap.latest, Recap.least)
    }
    assert_same_rows(
        *(
            with_running_aggregates(rows, ["key"], ["place"], aggregates, mode)
            for mode in (False, True)
        )
    )


def test_indexed_lookup_matches_event_log_scan(spark, messy, tmp_path):
    PlayerIndex(spark, str(tmp_path)).build(read_event_log(spark, messy.data_dir))
    indexed_df = consistency_by_name(spark, messy.data_dir, index_dir=str(tmp_path))
    assert_same_rows(indexed_df, messy.run(consistency_by_name), tolerance=0)


def test_request_aggregates_only_games_of_requested_players(spark, tmp_path):
    events_df = frame(
        spark, [*TWO_GAMES, make_event(3, 1, 0, lead=8), make_event(2, 4, 13, lead=9)]
    )
    with mock.patch.object(
        report, "career_games", wraps=career_games
    ) as career_games_spy:
        report.publish_requested(
            events_df, report.build_requests(spark, ["Player 9"]), str(tmp_path)
        )
    assert {row.game_id for row in career_games_spy.call_args.args[0].collect()} == {2}


def test_index_matches_updated_log_after_interrupted_refresh_is_retried(
    spark, tmp_path
):
    def make_player_event(game_id: int, player_id: int, name: str) -> dict:
        return make_event(game_id, player_id, 0, lead=player_id, player1_name=name)

    unchanged = [make_player_event(1, 7, "Ada"), make_player_event(1, 8, "Bo")]
    before_df = frame(
        spark,
        [
            *unchanged,
            make_player_event(2, 7, "Adda"),
            make_player_event(2, 8, "Bo"),
            make_player_event(3, 9, "Cy"),
        ],
    )
    after_df = frame(
        spark,
        [*unchanged, make_player_event(2, 7, "Ada"), make_player_event(4, 10, "Di")],
    )
    index = PlayerIndex(spark, str(tmp_path))
    changed_games_df = spark.range(2, 5).toDF("game_id")
    index.build(before_df)
    with stop_before_writing("games"):
        index.refresh(after_df, changed_games_df)
    index.refresh(after_df, changed_games_df)
    assert_same_rows(index.names.read(), directory.spellings(after_df))
    assert_same_rows(index.games.read(), directory.entries(after_df))
