"""Save each player's baseline once and score new games against it.

Feature points are always computed per game here, because a pooled ratio would shift the baseline
with every new game. A folder must always be used with the settings recorded on its first use.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import consistency, profiles
from courtform.operators.points import build_points
from courtform.operators.skew import Lookup
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import scratch_scope
from courtform.sources.stored import StoredTable, record_or_validate_settings


def _open_tables(
    spark: SparkSession, folder: str, settings: Settings
) -> tuple[StoredTable, StoredTable]:
    record_or_validate_settings(
        spark, f"{folder}/baselines", replace(settings, scope="game")
    )
    return StoredTable(spark, f"{folder}/baselines"), StoredTable(
        spark, f"{folder}/logged_games"
    )


@scratch_scope()
def save_baselines(log: DataFrame, folder: str, settings: Settings = DEFAULT) -> None:
    """Write ``baselines`` and ``logged_games`` under ``folder``, unless baselines already exist."""
    baselines, logged_games = _open_tables(log.sparkSession, folder, settings)
    if baselines.exists:
        return
    fits = profiles.fit_baseline_games(
        build_points(log, replace(settings, scope="game")), settings
    )
    logged_games.overwrite(log.select("game_id").distinct())
    baselines.overwrite(
        fits.selectExpr(
            "player_id",
            "fit_points AS baseline_points",
            "clusters AS baseline_clusters",
        )
    )


class GameScorer:
    """Scores new games against the baselines saved under ``folder``, which are loaded once."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT):
        baselines, logged_games = _open_tables(spark, folder, settings)
        self._baselines = Lookup(baselines.read(), ["player_id"])
        self._logged_games = Lookup(logged_games.read(), ["game_id"])
        self._settings = replace(settings, scope="game")

    def only_new_games(self, df: DataFrame) -> DataFrame:
        """Filter out games that were already in the event log when the baselines were saved."""
        return self._logged_games.join(df, "left_anti")

    def score(self, log: DataFrame) -> DataFrame:
        """Return each player's deviation from their saved baseline for every game in ``log``."""
        points = build_points(log, self._settings)
        return consistency.compare_to_baselines(self._baselines, points, self._settings)
