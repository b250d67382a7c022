"""Check lineup scores and proposals against an exhaustive search of pairs and lineups."""

from collections import defaultdict
from functools import cache, reduce
from itertools import combinations, permutations

import numpy as np

from courtform.functions.geometry import CENTRES_TYPE
from courtform.functions.players import LINEUP_MEMBER_COLUMNS
from courtform.operators.lineups import (
    PHASES,
    select_most_diverse_lineups,
    propose_lineups,
    compute_unit_totals,
)
from courtform.plans import lineups
from courtform.plans.events_sql import DISTINCT_EVENTS, SCORE_MARGIN_CONTEXT
from courtform.schema import AWAY, HOME, LINEUP
from tests import brute_force as bf
from tests.compare import assert_same_rows, group_rows, collect_rows
from tests.made_up import frame, read_rows


def make_scorer(centres_by_player: dict[int, list]):
    distance = cache(
        lambda a, b: bf.matching_distance(centres_by_player[a], centres_by_player[b])
    )

    def score_lineup(members) -> dict:
        distances = [distance(*pair) for pair in combinations(members, 2)]
        min_distance = min(distances, default=None)
        return {
            "diversity": bf.mean_or_none(distances),
            "closest_pair_distance": min_distance,
        }

    return score_lineup


def compute_phase_values(clusters: list[dict]) -> list[int]:
    def compute_value(cluster: dict, rest_share: float) -> float:
        proximity = 1 - abs(cluster["r2p"] / (1 + cluster["r2p"]) - rest_share)
        return cluster["bpm"] * cluster["n_points"] / cluster["n_games"] * proximity**2

    return [
        round(
            max(sum(compute_value(cluster, rest_share) for cluster in clusters), 0)
            * 1e5
        )
        for rest_share in PHASES
    ]


def brute_force_top_three_lineups(phase_values: dict[int, list[int]]) -> list[tuple]:
    """Return the top three lineups by coverage, trying every lineup and phase assignment."""
    ids = np.array(sorted(phase_values))
    candidates = np.array(list(combinations(range(len(ids)), 5)))
    slot_values = (
        np.array([phase_values[player] for player in ids])[candidates]
        .transpose(1, 2, 0)
        .copy()
    )
    totals = (
        sum(slot_values[slot_phase] for slot_phase in enumerate(assignment))
        for assignment in permutations(range(5))
    )
    coverage = reduce(np.maximum, totals)
    top_indices = np.argsort(-coverage, kind="stable")[:3]
    return [
        (tuple(ids[candidates[index]].tolist()), int(coverage[index]))
        for index in top_indices
    ]


def extract_ranked_lineups(rows: list[dict]) -> list[tuple]:
    ranked_rows = sorted(rows, key=lambda row: row["place"])
    return [
        (tuple(map(row.get, LINEUP_MEMBER_COLUMNS)), round(row["coverage"] * 1e5))
        for row in ranked_rows
    ]


def get_lineup_proposals(spark, cluster_by_player: dict[int, tuple]) -> list[dict]:
    """Return proposals for a roster with one ``(r2p, bpm, n_points)`` cluster and ten games per player."""
    players_df = spark.createDataFrame(
        [
            (1, "2021_22", player, 10, [cluster])
            for player, cluster in cluster_by_player.items()
        ],
        "team_id long, season string, player_id long, n_games long,"
        " clusters array<struct<r2p:double,bpm:double,n_points:long>>",
    )
    rosters_df = players_df.drop("n_games", "clusters")
    fits_df = players_df.drop("team_id", "season")
    return collect_rows(
        propose_lineups(
            rosters_df, fits_df, compute_unit_totals(frame(spark, []))
        ).orderBy("place")
    )


def get_rosters(tables) -> dict[tuple, set[int]]:
    schedule = {row["game_id"]: row for row in read_rows(tables.data_dir, "game_teams")}
    rosters = defaultdict(set)
    for row in read_rows(tables.data_dir, "play_by_play"):
        for team_column, slots in (("home_team_id", HOME), ("away_team_id", AWAY)):
            if (
                team_id := schedule.get(row["game_id"], {}).get(team_column)
            ) is not None:
                rosters[team_id, row["season"]] |= {row[slot] for slot in slots} - {
                    None
                }
    return rosters


def find_three_most_varied_lineups(
    roster_key: tuple, members: set[int], centres_by_player: dict[int, list]
) -> list[dict]:
    ids = sorted(members & centres_by_player.keys())
    distances = np.array(
        [
            [
                bf.matching_distance(centres_by_player[a], centres_by_player[b])
                for b in ids
            ]
            for a in ids
        ]
    )
    if len(ids) < 5:
        return []
    candidates = np.array(list(combinations(range(len(ids)), 5)))
    diversity = sum(distances[a, b] for a, b in combinations(candidates.T, 2)) / 10
    return [
        dict(
            zip(
                ("team_id", "season", *LINEUP_MEMBER_COLUMNS),
                [*roster_key, *(ids[n] for n in candidates[index])],
            )
        )
        | {"place": rank, "n_roster": len(members), "n_profiled": len(ids)}
        | {"diversity": diversity[index]}
        for rank, index in enumerate(
            np.argsort(-diversity.round(9), kind="stable")[:3], start=1
        )
    ]


def test_diversity_search_is_exact_for_large_small_and_tied_rosters(spark):
    rng = np.random.default_rng(0)
    centre_sets = [
        *rng.lognormal(0, 1, (45, 3, 2)),
        *rng.integers(0, 2, (35, 3, 2)).astype(float),
    ]
    centres_by_player = {
        player: list(map(tuple, centres.tolist()))
        for player, centres in enumerate(centre_sets)
    }
    centres_by_player |= dict.fromkeys(range(100, 700), centres_by_player[0])
    rosters = {
        1: range(36),
        2: range(45, 85),
        3: range(4),
        4: range(5),
        5: range(100, 700),
    }
    actual_df = select_most_diverse_lineups(
        spark.createDataFrame(
            [
                (team, "2021_22", player)
                for team, ids in rosters.items()
                for player in ids
            ],
            "team_id long, season string, player_id long",
        ),
        spark.createDataFrame(
            list(centres_by_player.items()), f"player_id long, clusters {CENTRES_TYPE}"
        ),
    )
    expected = [
        find_three_most_varied_lineups(
            (n, "2021_22"), set(rosters[n]), centres_by_player
        )
        for n in (1, 2, 3, 4)
    ]
    tied_lineups = find_three_most_varied_lineups(
        (5, "2021_22"), set(range(100, 110)), centres_by_player
    )
    tied_lineups = [row | {"n_roster": 600, "n_profiled": 600} for row in tied_lineups]
    assert_same_rows(actual_df, sum(expected, tied_lineups))


def test_proposals_prefer_varied_rest_ratios_over_redundant_or_low_usage_players(spark):
    productive_players = {
        n: (ratio, 1.0, 50) for n, ratio in enumerate([5.0, 0.2, 1.0, 2.0, 0.5])
    }
    [best, *others] = get_lineup_proposals(
        spark, productive_players | {5: (0.2, 0.99, 50), 6: (900.0, 1.0, 2)}
    )
    assert (best["by_phase"], best["coverage"]) == ([1, 4, 2, 3, 0], 25.0)
    assert all(6 not in row["by_phase"] for row in others)


def test_proposals_break_ties_by_smallest_ids_in_large_roster(spark):
    rows = get_lineup_proposals(spark, dict.fromkeys(range(600), (1.0, 1.0, 10)))
    assert [members for members, _ in extract_ranked_lineups(rows)] == [
        (0, 1, 2, 3, last) for last in (4, 5, 6)
    ]


def test_adjusted_ratings_match_ridge_regression_solution(tables):
    events = tables.sql(f"""SELECT [{", ".join(LINEUP)}] AS ids,
                   coalesce(lead(game_time) OVER game - game_time, 0) AS duration,
                   coalesce(margin, 0)::BIGINT - coalesce(lag(margin) OVER game, 0) AS swing
        FROM ({DISTINCT_EVENTS}) JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)
        WINDOW game AS (PARTITION BY game_id ORDER BY game_time, event_num)
        QUALIFY list_unique(ids) = 10""")
    players = sorted({player for row in events for player in row["ids"]})
    for row in events:
        sign_by_player = dict(zip(row["ids"], [1] * 5 + [-1] * 5))
        row["signs"] = tuple(sign_by_player.get(player, 0) for player in players)
    matchups = group_rows(events, "signs")
    signs = np.array(list(matchups))
    seconds, margin_changes = (
        np.array([sum(row[name] for row in rows) for rows in matchups.values()])
        for name in ("duration", "swing")
    )
    normal_matrix = signs.T * seconds / 2880 @ signs + 30 * np.eye(len(players))
    exact_ratings = np.linalg.solve(
        normal_matrix, signs.T @ (margin_changes * (seconds > 0))
    )
    expected = [
        {
            "player_id": player,
            "floor_time": int(floor_time),
            "plus_minus": int(plus_minus),
            "rating": rating,
        }
        for player, floor_time, plus_minus, rating in zip(
            players, seconds @ abs(signs), margin_changes @ signs, exact_ratings
        )
    ]
    assert_same_rows(tables.run(lineups.adjusted_plus_minus), expected, tolerance=0.005)
