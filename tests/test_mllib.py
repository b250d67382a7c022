"""Test the MLlib models on synthetic data with known optimal costs."""

import math
import random
import statistics

import pytest
from courtform.operators import long_run
from courtform.plans.points import train_test_split
from tests.compare import group_rows


def make_points_df(spark, pairs):
    return spark.createDataFrame(pairs, "r2p_ratio double, bpm_added double")


def test_league_cost_curve_reaches_known_optimum(spark):
    rows = [(1, x, n, 10.0 * x + n % 2, 1.0) for x in range(6) for n in range(400)]
    schema = "player_id long, game_id long, event_num long, r2p_ratio double, bpm_added double"
    curve_df = long_run.compute_league_cost_curve(
        spark.createDataFrame(rows, schema), ks=[3, 6, 12]
    )
    min_cost_per_point = {3: 25.25, 6: 0.25, 12: 0}
    for row in curve_df.collect():
        assert row.sq_cost == pytest.approx(
            min_cost_per_point[row.k] * len(rows), rel=0.1
        )
