"""A stored index from name to player to games, so that requests avoid scanning the log."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import directory
from courtform.operators.events import filter_to_games
from courtform.operators.picking import filter_by_keys
from courtform.operators.skew import Lookup
from courtform.schema import PLAYER_GAME_KEY
from courtform.sources.scratch import pin, scratch_scope
from courtform.sources.stored import StoredTable

_NAME_SCHEMA = "player_id bigint, player_name string"


class PlayerIndex:
    """The player index stored under ``folder``.

    The ``names`` table holds ``directory.spellings`` range-partitioned by name, and ``games`` holds
    ``directory.entries`` range-partitioned by player. A request reads one file of each per name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.names = StoredTable(
            spark, f"{folder}/names", ["player_name"], schema=_NAME_SCHEMA
        )
        self.games = StoredTable(
            spark,
            f"{folder}/games",
            PLAYER_GAME_KEY,
            schema=f"{_NAME_SCHEMA}, game_id bigint",
        )

    @scratch_scope()
    def build(self, log: DataFrame) -> None:
        """Rebuild the full index from a single scan of three log columns."""
        entries = pin(directory.entries(log))
        self.names.overwrite(entries.drop("game_id").distinct())
        self.games.overwrite(entries)

    @scratch_scope()
    def refresh(self, log: DataFrame, games: DataFrame) -> None:
        """Reindex ``games`` from the current ``log``, whether inserted, updated or deleted.

        Only those games are read, and only their players' names are rewritten. An interrupted
        refresh is safe to rerun.
        """
        changed_games = Lookup(games.select("game_id").distinct(), ["game_id"])
        stored_entries = self.games.read()
        new_entries = pin(directory.entries(filter_to_games(log, changed_games.table)))
        affected_entries = filter_to_games(
            stored_entries, changed_games.table
        ).unionByName(new_entries)
        players = pin(affected_entries.select("player_id").distinct())
        unchanged_entries = changed_games.join(
            filter_by_keys(stored_entries, players, "player_id"), "left_anti"
        )
        self.names.replace(
            players,
            new_entries.unionByName(unchanged_entries).drop("game_id").distinct(),
        )
        self.games.replace(changed_games.table, new_entries)
