"""Test the clustering and similarity components on synthetic points."""

import random

import pytest
from pyspark.sql.functions import col

from courtform.functions import geometry
from courtform.functions.kmeans import kmeans
from courtform.operators import grouped_kmeans, long_run, similarity
from courtform.operators.grouped_kmeans import fit_groups
from tests import brute_force as bf
from tests.compare import assert_same_rows, collect_rows

POINT_SETS_SCHEMA = f"id int, points {geometry.CENTRES_TYPE}"


def apply_to_sets(spark, point_sets: list, expr) -> list:
    df = spark.createDataFrame(list(enumerate(point_sets)), POINT_SETS_SCHEMA).coalesce(
        1
    )
    return [row["result"] for row in collect_rows(df.select(expr.alias("result")))]


@pytest.mark.parametrize("seed", [None, 1])
def test_kmeans_recovers_known_clusters_and_handles_too_few_points(spark, seed):
    clustered_points = [(x, y) for x in (200.0, 0.0, 100.0) for y in (0.0, 2.0)]
    point_sets = [clustered_points, [(0.1, 0.7)] * 3 + [(0.1, 0.3)], [], None]
    fits = apply_to_sets(spark, point_sets, kmeans("points", 3, seed))
    assert [[tuple(cluster.values()) for cluster in fit] for fit in fits] == [
        [(0, 1, 2, 2, 2), (100, 1, 2, 2, 2), (200, 1, 2, 2, 2)],
        [(0.1, 0.3, 1, 1, 0), (0.1, 0.7, 3, 3, 0)],
        [],
        [],
    ]


def make_lattice_sets(count: int) -> list[list[bf.Pair]]:
    """Generate point sets on a coarse lattice so that distance ties are frequent."""
    rng = random.Random(3)
    return [
        [
            (float(rng.randrange(9)), float(rng.randrange(3)))
            for _ in range(rng.randrange(1, 40))
        ]
        for _ in range(count)
    ]


def test_seeded_kmeans_converges_without_empty_clusters_despite_ties(spark):
    point_sets = make_lattice_sets(1500)
    for pairs, fit in zip(
        point_sets, apply_to_sets(spark, point_sets, kmeans("points", 5, seed=1))
    ):
        members = bf.assert_converged(pairs, bf.extract_centres(fit), k=5)
        assert [cluster["n_points"] for cluster in fit] == list(map(len, members))


def test_fit_is_independent_of_point_order_and_other_rows_in_batch(spark):
    point_sets = make_lattice_sets(200)
    all_fits = apply_to_sets(spark, point_sets, kmeans("points", 3, seed=1))
    subset_fits = apply_to_sets(
        spark, [pairs[::-1] for pairs in point_sets[::7]], kmeans("points", 3, seed=1)
    )
    assert subset_fits == all_fits[::7]


def test_grouped_kmeans_converges_with_fewer_grid_cells_than_centres(
    spark, monkeypatch
):
    monkeypatch.setattr(grouped_kmeans, "GRID_CELLS", {"r2p": 1, "bpm": 1})
    rng = random.Random(4)
    groups = {
        "blobs": [(rng.gauss(x, 0.1), 1.0) for x in (0, 5, 9, 14) for _ in range(30)],
        "upright": [(2.0, float(y)) for y in (1, 2, 30) for _ in range(9)],
        "one point": [(0.1, 0.2)] * 50,
        "small": [(1.0, 2.0), (3.0, 4.0)],
    }
    rows = [(name, *pair, 1) for name, pairs in groups.items() for pair in pairs]
    points_df = spark.createDataFrame(
        rows, "name string, r2p double, bpm double, weight bigint"
    )
    fits = collect_rows(fit_groups(points_df, ["name"], [2, 4], seed=1))
    assert len(fits) == 8
    for fit in fits:
        members = bf.assert_converged(
            groups[fit["name"]], bf.extract_centres(fit["clusters"]), fit["k"]
        )
        assert [cluster["n_points"] for cluster in fit["clusters"]] == list(
            map(len, members)
        )


def test_matching_distance_equals_minimum_assignment_cost(spark):
    rng = random.Random(5)

    def make_random_points(count: int) -> list[bf.Pair]:
        return [(rng.random(), rng.random()) for _ in range(count)]

    greedy_counterexample = (
        [(0.0, 0.0), (0.0, 2.0), (5.0, 1.0)],
        [(0.0, 1.0), (0.0, -2.0), (6.0, 1.0)],
        3,
    )
    cases = [
        greedy_counterexample,
        (make_random_points(2), make_random_points(3), 3),
        ([], [], 3),
    ]
    cases += [
        (make_random_points(k), make_random_points(k), k)
        for k in range(1, 8)
        for _ in range(5)
    ]
    cases_df = spark.createDataFrame(
        cases, f"a {geometry.CENTRES_TYPE}, b {geometry.CENTRES_TYPE}, k int"
    )
    per_row_k_df = cases_df.select(geometry.matching_distance("a", "b", "k"))
    distances = [row[0] for row in per_row_k_df.collect()]
    assert distances[0] == 4
    assert distances == [
        bf.approx_or_none(bf.matching_distance(*case)) for case in cases
    ]
    for k in range(1, 5):
        fixed_k_df = cases_df.filter(col("k") == k).select(
            geometry.matching_distance("a", "b", k)
        )
        expected = [
            bf.approx_or_none(bf.matching_distance(*case))
            for case in cases
            if case[2] == k
        ]
        assert [row[0] for row in fixed_k_df.collect()] == expected


@pytest.mark.parametrize("n_players", [1, 4, 300])
def test_find_nearest_players_is_exact_in_deep_tree_with_duplicates(
    spark, monkeypatch, n_players
):
    monkeypatch.setattr(similarity, "FAN_OUT", 4)
    rng = random.Random(6)
    duplicate_centres = [(0.5, -1.0), (0.5, 1.0), (2.0, 0.0)]
    centres = {
        player: sorted((rng.paretovariate(1), rng.gauss(0, 1)) for _ in range(3))
        for player in range(n_players)
    }
    centres |= dict.fromkeys(range(0, n_players, 3), duplicate_centres) | {
        -1: duplicate_centres[:2]
    }
    fits_df = spark.createDataFrame(
        centres.items(), f"player_id long, clusters {geometry.CENTRES_TYPE}"
    )
    assert_same_rows(
        similarity.find_nearest_players(fits_df), bf.nearest_players(centres)
    )


def test_cluster_count_is_chosen_at_cost_curve_elbow(spark):
    curves = {
        "bent at 4": [(k, k, max(400.0 - 95 * k, 24.0 - k)) for k in range(2, 20)],
        "flat": [(k, k, 5.0) for k in range(2, 20)],
        "one distinct point": [(k, 1, 5.0) for k in range(2, 20)],
        "nothing sampled": [(k, 0, None) for k in range(2, 20)],
    }
    curves_df = spark.createDataFrame(
        [
            (name, k, 100, 10, [(0.0, 0.0)] * n_centres, cost)
            for name, curve in curves.items()
            for k, n_centres, cost in curve
        ],
        "player_id string, k int, n_points long, n_sampled long, "
        f"centres {geometry.CENTRES_TYPE}, sq_cost double",
    )
    choices = (
        long_run.choose_cluster_counts(curves_df)
        .select("player_id", "chosen_k")
        .collect()
    )
    assert dict(choices) == dict(zip(curves, [4, 2, 1, None]))
