"""Small test cases with hand-calculated expected results."""

import random
from dataclasses import replace

import pytest

from courtform.operators import consistency, directory, scoring, timeline
from courtform.operators.cohorts import assign_cohorts
from courtform.operators.points import build_points, detailed_points
from courtform.settings import IN_GAME, Settings, Weights
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_event, frame, made_free_throw, made_shot, read_rows

ON, OFF = [None, 7], [8, None]

TWO_GAMES = [
    make_event(1, 1, 0, floor=ON),
    make_event(1, 2, 10, 7, ON, **made_shot(7, 2), scoremargin="2"),
    make_event(1, 3, 30, floor=OFF, **made_shot(8, 2), scoremargin="TIE"),
    make_event(1, 4, 60, 7, ON, rebound_player_id=7),
    make_event(1, 5, 70, 7, ON, **made_free_throw(7, 3), scoremargin="1"),
    make_event(1, 6, 80, 7, ON, **made_shot(7, 6), scoremargin="4"),
    make_event(2, 1, 0, floor=OFF),
    make_event(2, 2, 20, 7, ON, **made_shot(7, 3), scoremargin="3"),
    make_event(2, 3, 50, 7, ON, turnover_player_id=7),
]


def collect_columns(df) -> dict[str, list]:
    return df.orderBy("game_id", "event_num").toArrow().to_pydict()


def test_pooled_timeline_interleaves_games_by_game_time(spark):
    columns = collect_columns(timeline.build_pooled_timeline(frame(spark, TWO_GAMES)))
    assert columns["duration"] == [10, 20, 30, 10, 10, 0, 20, 30, None]
    assert columns["total_rest"] == [0, 20, 50, 50, 50, 50, 20, 20, 50]
    assert columns["total_play"] == [10, 30, 60, 70, 80, 80, 10, 60, 60]


def test_points_include_bpm_and_score_context(spark):
    points = collect_columns(detailed_points(frame(spark, TWO_GAMES)))
    assert points["bpm_added"] == [1.05, 0.5455, 0.5655, -0.67, 2.299, -0.964]
    assert points["r2p_ratio"] == [20 / 30, 50 / 70, 50 / 80, 50 / 80, 20 / 60, 50 / 60]
    assert points["score_multiplier"] == [5, None, 10, 2.5, 10 / 3, 10 / 3]


def test_within_game_ratio_ignores_other_games(spark):
    points = collect_columns(build_points(frame(spark, TWO_GAMES), IN_GAME))
    assert points["r2p_ratio"] == [0, 30 / 40, 30 / 50, 30 / 50, 20 / 30, 20 / 30]


@pytest.mark.parametrize("scope", ["pooled", "game"])
def test_net_free_throws_credits_three_pointer_after_free_throw(spark, scope):
    points = build_points(
        frame(spark, TWO_GAMES), Settings(scope=scope, net_free_throws=True)
    )
    assert collect_columns(points)["bpm_added"] == [
        1.05,
        0.5455,
        0.5655,
        2.299,
        2.299,
        -0.964,
    ]


def test_points_exclude_events_whose_weights_sum_to_zero(spark):
    settings = Settings(weights=Weights(orb=0.25, drb=-0.25, tov=-2))
    points = build_points(frame(spark, TWO_GAMES), settings)
    assert collect_columns(points)["bpm_added"] == [1.05, 0.5655, -0.67, 2.299, -2]


def test_only_pooled_scope_crosses_game_boundaries(spark):
    log = frame(
        spark,
        [
            make_event(1, 1, 0, 7, ON, **made_shot(7, 2)),
            make_event(1, 2, 50, 7, ON),
            make_event(2, 1, 70, 7, ON, **made_shot(7, 3)),
        ],
    )
    assert collect_columns(timeline.build_pooled_timeline(log))["duration"] == [
        50,
        20,
        None,
    ]
    assert collect_columns(scoring.compute_event_credits(log))["pts"] == [0, 1]
    assert collect_columns(scoring.compute_event_credits(log, IN_GAME))["pts"] == [2, 3]


def make_scoring_game(game_id: int, shot_times: list[int]) -> list[dict]:
    """Build a game where player 7 is benched from 100 to 200 and makes two-pointers at ``shot_times``."""
    lineups = [(0, ON), (100, OFF), (200, ON), (400, ON)]
    shots = [
        make_event(game_id, 10 + n, time, 7, ON, **made_shot(7, 2 * n))
        for n, time in enumerate(shot_times, start=1)
    ]
    return [
        make_event(game_id, n, time, floor=lineup)
        for n, (time, lineup) in enumerate(lineups)
    ] + shots


def test_same_total_with_different_shot_times_has_nonzero_deviation(spark):
    spread_times = [50, 210, 350]
    late_times = [380, 385, 390]
    log = (
        make_scoring_game(1, spread_times)
        + make_scoring_game(2, spread_times)
        + make_scoring_game(3, late_times)
    )
    settings = replace(IN_GAME, baseline_games=1, skip_games=0)
    games = consistency.compute_game_deviations(
        build_points(frame(spark, log), settings), settings
    )
    expected_deviation = (
        (100 / 300 - 0) + (100 / 290 - 100 / 300) + (100 / 250 - 100 / 285)
    )
    assert_same_rows(
        games.select("game_id", "deviation"),
        [
            {"game_id": 2, "deviation": 0.0},
            {"game_id": 3, "deviation": expected_deviation},
        ],
    )


def test_cohorts_mark_skipped_and_trailing_games_as_unused(spark):
    log = [
        row for game_id in range(62, 0, -1) for row in make_scoring_game(game_id, [50])
    ]
    games = collect_rows(
        assign_cohorts(build_points(frame(spark, log), IN_GAME)).orderBy("game_id")
    )
    expected = ["baseline"] * 30 + ["unused"] + ["comparison"] * 30 + ["unused"]
    assert [game["cohort"] for game in games] == expected


def test_report_ignores_row_order_duplicates_partitioning_and_unrelated_games(
    spark, messy
):
    rows = read_rows(messy.data_dir, "play_by_play")
    expected = collect_rows(consistency.report(frame(spark, rows).coalesce(1)))
    modified_rows = rows * 2 + [
        make_event(777, 1, 0, lead=5555),
        make_event(777, 2, 9, floor=[7]),
    ]
    random.Random(1).shuffle(modified_rows)
    assert_same_rows(
        consistency.report(frame(spark, modified_rows).repartition(5)), expected, 0
    )


def test_directory_range_includes_start_and_excludes_stop(spark):
    log = frame(spark, [make_event(game_id, 1, 0, lead=7) for game_id in range(10)])
    sliced_df = directory.slice_directory(log, slice_rows=4, start=3, stop=6)
    assert sorted(sliced_df.select("game_id", "slice_no").collect()) == [
        (3, 0),
        (4, 1),
        (5, 1),
    ]


@pytest.mark.parametrize(
    "wrong", [{"scope": "season"}, {"k": 0}, {"k": 11}, {"skip_games": -1}]
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
