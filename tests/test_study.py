"""Compare the report for each weight set against a pure-Python reference implementation."""

import math
import statistics
from dataclasses import asdict

from courtform.plans.consistency import custom_settings_report
from courtform.plans.events_sql import SCORE_MARGIN_CONTEXT
from courtform.plans.points_sql import IN_GAME_NET_CREDITS, IN_GAME_TIMELINE
from courtform.settings import Weights
from tests import brute_force as bf
from tests.compare import assert_same_rows
from tests.made_up import read_rows


def resolve_weights(weight_set: dict) -> dict[str, float]:
    raw_weights = {name: weight_set[f"w_{name}"] for name in asdict(Weights())}
    valid_weights = {
        name: w for name, w in raw_weights.items() if w is not None and math.isfinite(w)
    }
    return Weights(**valid_weights).by_credit()


def fit_centres(points: list[dict]) -> list[bf.Pair]:
    """Fit k-means with farthest-first initialization; distances equal to nine decimals are ties."""

    def compute_distances(pair: bf.Pair) -> list[float]:
        return [round(math.dist(pair, centroid), 9) for centroid in centroids]

    pairs = sorted(bf.extract_pairs(points))
    centroids, labels = pairs[:1], None
    while len(centroids) < min(3, len(set(pairs))):
        centroids.append(max(pairs, key=lambda pair: min(compute_distances(pair))))
    while labels != (
        labels := [dists.index(min(dists)) for dists in map(compute_distances, pairs)]
    ):
        for cluster in set(labels):
            centroids[cluster] = bf.compute_centroid(
                [p for p, label in zip(pairs, labels) if label == cluster]
            )
    return centroids


def build_expected_player_row(games: list[list[dict]]) -> dict:
    points = sum(games, [])
    ratios, values = zip(*bf.extract_pairs(points))
    baseline = fit_centres(sum(games[:30], [])) if games[31:] else []
    deviations = [
        bf.matching_distance(baseline, fit_centres(game)) for game in games[31:61]
    ]
    has_slope = len(set(ratios)) > 1
    return {
        "n_points": len(points),
        "bpm_total": sum(values),
        "weighted_bpm": sum(point["bpm_added"] * point["weight"] for point in points),
        "rest_slope": (
            statistics.linear_regression(ratios, values).slope if has_slope else None
        ),
        "n_games": sum(deviation is not None for deviation in deviations),
        "variance_metric": bf.mean_or_none(deviations),
    }


def test_each_weight_set_matches_independent_reference_run(tables):
    credit_rows = tables.sql(
        f"""SELECT credits.*, r2p_ratio, close_weight * very_close_weight::DOUBLE AS weight
        FROM ({IN_GAME_NET_CREDITS}) credits
        JOIN ({IN_GAME_TIMELINE}) USING (player_id, game_id, event_num)
        JOIN ({SCORE_MARGIN_CONTEXT}) USING (game_id, event_num)"""
    )
    expected = []
    for weight_set in read_rows(tables.data_dir, "weight_sets"):
        weights = resolve_weights(weight_set)
        values = (
            round(sum(row[name] * w for name, w in weights.items()), 5)
            for row in credit_rows
        )
        points = [
            row | {"bpm_added": value}
            for row, value in zip(credit_rows, values)
            if value
        ]
        expected += [
            {"set_id": weight_set["set_id"], "player_id": player}
            | build_expected_player_row(games)
            for player, games in bf.careers(points).items()
        ]
    assert_same_rows(tables.run(custom_settings_report), expected, tolerance=1e-8)
