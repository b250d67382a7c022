"""Incrementally refresh stored results, recomputing only what the revisions affect.

A refresh takes the unrevised log and all revisions so far, and replaces the affected rows in a
single write. It is therefore idempotent and safe to interrupt. A table must always be used with
the settings it was first used with.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from courtform.operators import consistency
from courtform.operators.directory import get_player_games
from courtform.operators.events import filter_to_games
from courtform.operators.points import build_points
from courtform.operators.revisions import apply_revisions_to_log
from courtform.operators.skew import Lookup
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import pin, scratch_scope
from courtform.sources.stored import StoredTable, record_or_validate_settings


class PointsTable:
    """Within-game points, where ``refreshed`` flags the points of revised games."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULT):
        self.table = StoredTable(spark, path)
        self.settings = replace(settings, scope="game")
        record_or_validate_settings(spark, path, self.settings)

    @scratch_scope()
    def create(self, log: DataFrame) -> None:
        """Store the points of the unrevised log, unless the table exists."""
        if not self.table.exists:
            points = build_points(log, self.settings)
            self.table.overwrite(points.withColumn("refreshed", lit(False)))

    @scratch_scope()
    def refresh(self, log: DataFrame, revisions: DataFrame) -> None:
        """Replace the points of the revised games. No other game is processed."""
        revised_games = pin(revisions.select("game_id").distinct())
        points = build_points(
            pin(apply_revisions_to_log(filter_to_games(log, revised_games), revisions)),
            self.settings,
        )
        self.table.replace(revised_games, points.withColumn("refreshed", lit(True)))

    def read(self) -> DataFrame:
        """Return the current points."""
        return self.table.read()


class ReportTable:
    """The consistency report, where ``refreshed`` flags the players in revised games."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULT):
        self.table = StoredTable(spark, path)
        self.settings = settings
        record_or_validate_settings(spark, path, settings)

    @scratch_scope()
    def create(self, log: DataFrame) -> None:
        """Store the report of the unrevised log, unless the table exists."""
        if not self.table.exists:
            scores = consistency.report(log, self.settings)
            self.table.overwrite(scores.withColumn("refreshed", lit(False)))

    @scratch_scope()
    def refresh(self, log: DataFrame, revisions: DataFrame) -> None:
        """Rescore every player who appears in a revised game, before or after the revisions.

        Any of a player's games can affect the ratio, as it pools them all. Players found only in a
        superseded revision are rescored too, unflagged: an earlier refresh may have applied it.
        """
        revised_games = Lookup(revisions.select("game_id").distinct(), ["game_id"])
        original_events = revised_games.join(log, "left_semi")
        revised_events = pin(apply_revisions_to_log(original_events, revisions))
        game_players = get_player_games(
            original_events.unionByName(revised_events)
        ).withColumn("refreshed", lit(True))
        revision_players = get_player_games(revisions).withColumn(
            "refreshed", lit(False)
        )
        players = pin(
            game_players.unionByName(revision_players)
            .groupBy("player_id")
            .agg(bool_or("refreshed").alias("refreshed"))
        )
        merged_log = revised_games.join(log, "left_anti").unionByName(revised_events)
        scores = consistency.report(merged_log, self.settings, players)
        self.table.replace(
            players.select("player_id"), scores.join(players, "player_id")
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.table.read()
