"""Games too large to collect into an array column give the same results as the array-based path."""

import random
import statistics
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from courtform import limits
from courtform.functions.kmeans import kmeans
from courtform.operators import consistency, large_kmeans, profiles
from courtform.operators.game_points import POINT_ARRAY_COLUMNS, GamePoints
from courtform.operators.points import build_points
from courtform.operators.sizes import most_events
from courtform.settings import DEFAULT, REPEATABLE, Settings
from courtform.sources.scratch import pin
from courtform.sources.stored import StoredTable
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import patch_limits
from tests.faults import run_concurrently
from tests.made_up import make_event, frame

POINTS_SCHEMA = (
    "player_id long, game_id long, event_num long, r2p_ratio double, bpm_added double"
)
SHORT_STUDY_CONFIG = replace(
    REPEATABLE, baseline_games=2, skip_games=0, compare_games=2, k=2
)


def blobs(rng: random.Random, count: int) -> list[tuple[float, float]]:
    return [
        (rng.choice([0, 4, 11]) + rng.random(), rng.choice([-1.0, 0.5]))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def million_point_games(spark):
    """Game 0 is a baseline game and game 2 a comparison game; half their points have duplicates."""
    return pin(
        spark.range(2_000_100).selectExpr(
            "7L AS player_id",
            "IF(id < 100, 1, 2 * (id % 2)) AS game_id",
            "pmod(hash(id), 3) * 5 + pmod(hash(id, 1), 100000) / 1e5 AS r2p_ratio",
            "pmod(hash(id, 2), 4) * 0.25D AS bpm_added",
        )
    )


def test_million_point_games_fit_same_centroids_without_point_arrays(
    million_point_games,
):
    settings = replace(DEFAULT, baseline_games=2, skip_games=0)
    fits = pin(profiles.fit_cohorts(million_point_games, settings))
    sizes = fits.select("game_pos", "fit_points", F.size("points")).orderBy("game_pos")
    assert sizes.collect() == [(-1, 1_000_100, 100), (2, 1_000_000, 0)]
    with patch_limits({"LISTED_POINTS": 10**7}):
        array_fits = profiles.fit_cohorts(million_point_games, settings)
    assert_same_rows(
        profiles.explode_clusters(fits), profiles.explode_clusters(array_fits)
    )


def test_merging_per_game_weighted_points_matches_direct_aggregation(spark):
    points = spark.range(600).selectExpr(
        "id % 3 AS game", "id % 7 / 2 AS r2p", "id % 2 AS bpm"
    )
    per_game = large_kmeans.distinct_points(points, "game")
    merged, expected = map(large_kmeans.distinct_points, (per_game, points))
    assert (
        sorted(merged.collect()) == sorted(expected.collect())
        and expected.count() == 14
    )


def test_distributed_kmeans_matches_array_kmeans_for_each_init_and_tie_break(spark):
    rng = random.Random(0)
    grid = [(float(x), float(y)) for x in range(3) for y in range(3)]
    point_sets = [
        (3, blobs(rng, 300)),
        (2, blobs(rng, 50) * 3),
        (3, grid),
        (3, grid[:2] * 9),
    ]
    point_sets += [
        (3, [(0.1, 0.7)] * 5),
        (3, [(rng.random(), rng.random()) for _ in range(12)]),
    ]
    arrays_df = spark.createDataFrame(
        [(set_no, *point_set) for set_no, point_set in enumerate(point_sets)],
        "set_no long, k int, points array<struct<r2p:double,bpm:double>>",
    )

    def assert_fits_match(seed: int | None, places: int | None) -> None:
        exploded_df = arrays_df.select("set_no", "k", inline("points"))
        clusters = kmeans("points", col("k"), seed, places=places).alias("clusters")
        fitted_df = large_kmeans.fit_sets(exploded_df, seed, places)
        assert_same_rows(fitted_df, arrays_df.select("set_no", clusters))

    run_concurrently(
        partial(assert_fits_match, *case)
        for case in [(None, None), (None, 9), (1, None), (5, None)]
    )


def test_cluster_analyses_match_between_distributed_and_array_paths(spark):
    rng = random.Random(1)
    sizes_by_player = {1: [40, 5, 50, 6, 45], 2: [8, 9, 40], 3: [7, 7, 7]}
    rows = [
        (player_id, game_id, event_num, *pair)
        for player_id, game_sizes in sizes_by_player.items()
        for game_id, size in enumerate(game_sizes)
        for event_num, pair in enumerate(blobs(rng, size))
    ]
    points = pin(spark.createDataFrame(rows, POINTS_SCHEMA))
    analyses = [
        profiles.label_points,
        profiles.silhouettes,
        profiles.career_fits,
        consistency.standardised_fits,
        consistency.rolling_deviations,
        partial(consistency.scores_by_cluster_count, ks=[1, 2]),
    ]

    def run_analysis(analysis) -> list[dict]:
        return collect_rows(
            analysis(points, settings=SHORT_STUDY_CONFIG).drop(*POINT_ARRAY_COLUMNS)
        )

    array_results = run_concurrently(
        partial(run_analysis, analysis) for analysis in analyses
    )
    with patch_limits({"LISTED_POINTS": 30}):
        assert GamePoints(points).sets.agg(F.max(F.size("points"))).first()[0] == 9
        distributed_results = run_concurrently(
            partial(run_analysis, analysis) for analysis in analyses
        )
    for pair in zip(distributed_results, array_results):
        assert_same_rows(*pair)


@pytest.mark.parametrize("scope", ["pooled", "game"])
def test_game_size_bound_is_set_on_built_points_but_not_stored_tables(
    spark, tmp_path, scope
):
    log = frame(
        spark, [make_event(1, n, n, lead=7, rebound_player_id=7) for n in range(40)]
    )
    points = build_points(log, Settings(scope=scope))
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(points)
    assert most_events(points) <= limits.LISTED_POINTS < most_events(table.read())
    with patch_limits({"GAME_ROWS": 30, "LISTED_POINTS": 30}):
        [game] = GamePoints(build_points(log, Settings(scope=scope))).sets.collect()
    assert (game.points, game.fit_points) == ([], 40)
