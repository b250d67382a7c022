"""Check deviations and scores against brute-force results from the points and fitted centres."""

import random
import statistics

import pytest

from courtform.plans import consistency
from courtform.plans.consistency_sql import TEAM_APPEARANCES
from courtform.plans.players_sql import PLAYER_DIRECTORY
from courtform.plans.points_sql import IN_GAME_POINTS
from tests import brute_force as bf
from tests.brute_force import extract_centres, approx_or_none, extract_pairs
from tests.compare import assert_same_rows, group_rows


def compute_consistency_score(deviations) -> dict:
    non_null = [deviation for deviation in deviations if deviation is not None]
    return {"n_games": len(non_null), "variance_metric": bf.mean_or_none(non_null)}


def compute_deterministic_scores(points: list[dict], k: int) -> dict[int, dict]:
    scores = {}
    for player, games in bf.careers(points).items():
        fits = [
            bf.fit_farthest_first_kmeans(extract_pairs(game), k)
            for game in games[31:61]
        ]
        baseline = (
            bf.fit_farthest_first_kmeans(extract_pairs(sum(games[:30], [])), k)
            if fits
            else []
        )
        scores[player] = compute_consistency_score(
            bf.matching_distance(baseline, fit, k) for fit in fits
        )
    return scores


def get_player_names(points: list[dict]) -> dict[int, dict]:
    columns = ("player_id", "player_name")
    return {
        point["player_id"]: {column: point[column] for column in columns}
        for point in points
    }


def test_report_averages_deviations_per_player(tables):
    games_by_player = group_rows(tables.run(consistency.game_deviation), "player_id")
    expected = [
        player_fields
        | compute_consistency_score(
            game["deviation"] for game in games_by_player.get(player, [])
        )
        for player, player_fields in get_player_names(tables.points).items()
    ]
    assert_same_rows(tables.run(consistency.consistency_report), expected)


def test_requested_player_rows_match_full_report(tables):
    scores = {
        row["player_id"]: row for row in tables.run(consistency.consistency_report)
    }
    matches = tables.sql(f"""SELECT DISTINCT request_id, player_id, player_name
        FROM player_requests JOIN ({PLAYER_DIRECTORY}) USING (player_name)""")
    expected = [
        scores[row["player_id"]] | row for row in matches if row["player_id"] in scores
    ]
    assert expected
    assert_same_rows(tables.run(consistency.consistency_by_name), expected, tolerance=0)


def test_ranking_orders_scored_players_and_finds_worst_games(tables):
    games = [
        game for game in tables.run(consistency.game_deviation) if game["comparable"]
    ]
    games.sort(key=lambda game: (-game["deviation"], game["game_id"]))
    worst_games = {
        player: player_games[0]
        for player, player_games in group_rows(games, "player_id").items()
    }
    scored = [
        row for row in tables.run(consistency.consistency_report) if row["n_games"]
    ]
    scored.sort(key=lambda row: (row["variance_metric"], row["player_id"]))
    expected = [
        row
        | {"place": rank, "worst_game_id": worst_games[row["player_id"]]["game_id"]}
        | {"worst_deviation": worst_games[row["player_id"]]["deviation"]}
        for rank, row in enumerate(scored, start=1)
    ]
    assert_same_rows(tables.run(consistency.consistency_ranking), expected)


def test_repeatable_score_matches_brute_force(tables):
    scores = compute_deterministic_scores(tables.points, 3)
    expected = [
        player_fields | scores[player]
        for player, player_fields in get_player_names(tables.points).items()
    ]
    assert_same_rows(tables.run(consistency.repeatable_consistency), expected)


def test_standardised_score_matches_repeatable_score_of_rescaled_points(tables):
    rescaled = []
    for games in bf.careers(tables.points).values():
        scales = {
            axis: statistics.pstdev(
                point[axis] for game in games[:30] for point in game
            )
            or 1
            for axis in ("r2p_ratio", "bpm_added")
        }
        for point in sum(games, []):
            rescaled.append(
                point | {axis: point[axis] / scale for axis, scale in scales.items()}
            )
    scores = compute_deterministic_scores(rescaled, 3)
    expected = [
        player_fields | scores[player]
        for player, player_fields in get_player_names(tables.points).items()
    ]
    assert_same_rows(tables.run(consistency.standardised_consistency), expected)


def test_intervals_match_5th_and_95th_percentiles_of_independent_bootstrap(tables):
    games = [
        game for game in tables.run(consistency.game_deviation) if game["comparable"]
    ]
    games_by_player = group_rows(games, "player_id")
    rng = random.Random(7)
    rows = tables.run(consistency.consistency_intervals)
    assert sorted(row["player_id"] for row in rows) == sorted(games_by_player)
    for row in rows:
        deviations = [game["deviation"] for game in games_by_player[row["player_id"]]]
        assert all(
            row[name] == approx_or_none(value)
            for name, value in compute_consistency_score(deviations).items()
        )
        assert (
            min(deviations) - 1e-9
            <= row["low"]
            <= row["high"]
            <= max(deviations) + 1e-9
        )
        if len(deviations) >= 8:
            resamples = (rng.choices(deviations, k=row["n_games"]) for _ in range(4000))
            means = list(map(statistics.fmean, resamples))
            fractions_below = [
                sum(mean < row[bound] for mean in means) / 4000
                for bound in ("low", "high")
            ]
            assert fractions_below == pytest.approx([0.05, 0.95], abs=0.045)


def test_scores_by_cluster_count_match_brute_force(tables):
    expected = [
        {"player_id": player, "k": k} | score
        for k in range(2, 7)
        for player, score in compute_deterministic_scores(tables.points, k).items()
    ]
    assert_same_rows(tables.run(consistency.consistency_by_cluster_count), expected)


def test_in_game_consistency_compares_within_game_points(tables):
    cohorts = bf.group_cohort_points(tables.sql(IN_GAME_POINTS))
    result = tables.run(consistency.in_game_consistency)
    assert len(result) == sum(position >= 0 for _, position in cohorts)
    for player, rows in group_rows(result, "player_id").items():
        score = compute_consistency_score(row["deviation"] for row in rows)
        for row in rows:
            game = cohorts[player, row["game_pos"]]
            bf.assert_valid_comparison(row, cohorts[player, -1], game)
            assert (row["game_id"], row["fit_points"]) == (
                game[0]["game_id"],
                len(game),
            )
            assert all(
                row[name] == approx_or_none(value) for name, value in score.items()
            )


def test_rolling_baseline_uses_previous_thirty_games(tables):
    careers = bf.careers(tables.points)
    rows = tables.run(consistency.rolling_baseline_deviation)
    assert sorted((row["player_id"], row["game_pos"]) for row in rows) == sorted(
        (player, position)
        for player, games in careers.items()
        for position in range(30, len(games))
    )
    for row in rows:
        games, position = careers[row["player_id"]], row["game_pos"]
        baseline = sum(games[position - 30 : position], [])
        game = games[position]
        bf.assert_valid_comparison(row, baseline, game)
        assert (row["baseline_points"], row["game_points"]) == (
            len(baseline),
            len(game),
        )
        assert row["game_id"] == game[0]["game_id"]


def compute_team_record(games: list[dict]) -> dict:
    margins = [game["margin"] for game in games if game["margin"] is not None]
    rated = [(game["deviation"], game["margin"]) for game in games]
    rated = [pair for pair in rated if None not in pair]
    has_variance = rated and all(
        len({round(value, 9) for value in axis}) > 1 for axis in zip(*rated)
    )
    return {
        "n_games": len(games),
        "n_wins": sum(margin > 0 for margin in margins),
        "n_losses": sum(margin < 0 for margin in margins),
        "n_rated": len(rated),
        "mean_deviation": bf.mean_or_none(deviation for deviation, _ in rated),
        "win_deviation": bf.mean_or_none(
            deviation for deviation, margin in rated if margin > 0
        ),
        "loss_deviation": bf.mean_or_none(
            deviation for deviation, margin in rated if margin < 0
        ),
        "margin_correlation": (
            statistics.correlation(*zip(*rated)) if has_variance else None
        ),
    }


def test_team_consistency_averages_rolling_deviations_of_participating_players(tables):
    rolling = tables.run(consistency.rolling_baseline_deviation)
    deviations = {
        (row["player_id"], row["game_id"]): row["deviation"] for row in rolling
    }
    games = tables.sql(TEAM_APPEARANCES)
    for game in games:
        player_deviations = (
            deviations.get((player, game["game_id"])) for player in game["players"]
        )
        game["deviation"] = bf.mean_or_none(player_deviations)
    expected = [
        {"team_id": team, "season": season} | compute_team_record(team_games)
        for (team, season), team_games in group_rows(games, "team_id", "season").items()
    ]
    assert any(row["margin_correlation"] for row in expected)
    assert_same_rows(tables.run(consistency.team_consistency), expected)
