"""Build and query the directory of player ids, names and games.

A player is listed for a game if they are the primary player of one of its events and their name is
not null. Players are identified by id only. Name matching is exact: it is sensitive to case,
whitespace and Unicode normalisation form.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from courtform.functions.numeric import integer_divide
from courtform.functions.players import primary_player_id
from courtform.operators.events import filter_to_games
from courtform.operators.ordering import with_offsets
from courtform.operators.picking import filter_by_keys
from courtform.operators.skew import skew_safe_join
from courtform.schema import LINEUP, PLAYER_GAME_KEY, ROLES
from courtform.sources.scratch import pin


def _get_named_primary_players(log: DataFrame) -> DataFrame:
    primary_players = log.selectExpr(
        "player1_id AS player_id", "player1_name AS player_name", "game_id"
    )
    return primary_players.filter("player_id IS NOT NULL AND player_name IS NOT NULL")


def entries(log: DataFrame) -> DataFrame:
    """Return the directory: distinct ``(player_id, player_name, game_id)`` rows."""
    return _get_named_primary_players(log).distinct()


def get_player_games(log: DataFrame) -> DataFrame:
    """Return distinct player-game pairs, regardless of how the name is spelled."""
    return _get_named_primary_players(log).select(*PLAYER_GAME_KEY).distinct()


def spellings(log: DataFrame) -> DataFrame:
    """Return distinct ``(player_id, player_name)`` pairs."""
    return _get_named_primary_players(log).select("player_id", "player_name").distinct()


def select_display_names(name_variants: DataFrame) -> DataFrame:
    """Select one name per player: the first of their ``spellings`` in code point order."""
    return name_variants.groupBy("player_id").agg(
        F.min("player_name").alias("player_name")
    )


def get_player_names(log: DataFrame) -> DataFrame:
    """Return the display name of each player in the log (see ``select_display_names``)."""
    return select_display_names(spellings(log))


def with_player_names(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``player_name`` by joining on ``player_id``; ids without a name get null."""
    return skew_safe_join(df, get_player_names(log), ["player_id"], "left")


def filter_to_player_games(
    log: DataFrame, players: DataFrame, directory_entries: DataFrame | None = None
) -> DataFrame:
    """Filter the log to the given players' games, keeping all events of each game.

    Games are looked up in ``directory_entries`` (see ``entries``) if given, otherwise in the log.
    """
    directory_entries = (
        _get_named_primary_players(log)
        if directory_entries is None
        else directory_entries
    )
    return filter_to_games(log, filter_by_keys(directory_entries, players, "player_id"))


def resolve_player_ids(name_variants: DataFrame, requests: DataFrame) -> DataFrame:
    """Match requests by name, returning one row per ``player_id``, or a null id if unmatched."""
    return requests.join(
        filter_by_keys(name_variants, requests, "player_name"), "player_name", "left"
    )


def look_up_players(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the lookup ``status``, ``player_ids`` and ``n_games`` for each requested name."""
    requested_players = skew_safe_join(
        _get_named_primary_players(log),
        requests.select("player_name").distinct(),
        ["player_name"],
        "left_semi",
    )
    matches = requested_players.groupBy("player_name").agg(
        sort_array(collect_set("player_id")).alias("player_ids"),
        count_distinct("game_id").alias("n_games"),
    )
    status = (
        when(col("player_name").isNull(), "missing")
        .when(col("player_ids").isNull(), "unknown")
        .when(size("player_ids") == 1, "found")
        .otherwise("ambiguous")
    )
    return requests.join(matches, "player_name", "left").select(
        "request_id",
        "player_name",
        status.alias("status"),
        coalesce("player_ids", array().cast("array<bigint>")).alias("player_ids"),
        coalesce("n_games", lit(0)).alias("n_games"),
    )


def conflicts(log: DataFrame) -> DataFrame:
    """Return id-name pairs where the name has multiple ids or the id has multiple names."""
    pairs = pin(
        entries(log)
        .groupBy("player_id", "player_name")
        .agg(
            count("*").alias("n_games"),
            F.min("game_id").alias("first_game_id"),
            F.max("game_id").alias("last_game_id"),
        )
    )
    pairs_with_counts = pairs
    for key_col, count_col in (
        ("player_name", "ids_with_name"),
        ("player_id", "names_of_id"),
    ):
        duplicate_keys = (
            pairs.groupBy(key_col)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        pairs_with_counts = skew_safe_join(
            pairs_with_counts, duplicate_keys, [key_col], "left"
        ).fillna({count_col: 1})
    return pairs_with_counts.filter("ids_with_name > 1 OR names_of_id > 1").select(
        "player_id",
        "player_name",
        "ids_with_name",
        "names_of_id",
        "n_games",
        "first_game_id",
        "last_game_id",
    )


def get_game_participants(log: DataFrame) -> DataFrame:
    """Return each game's participants: primary players, lineup players and credited players."""
    player_ids = array(primary_player_id(), *LINEUP, *ROLES.values())
    slot = col("slot")
    flags = {
        "in_directory": slot == 0,
        "in_lineup": slot.between(1, len(LINEUP)),
        "has_credit": slot > len(LINEUP),
    }
    participants = (
        log.select("game_id", posexplode(player_ids).alias("slot", "player_id"))
        .filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_GAME_KEY)
        .agg(*(bool_or(condition).alias(flag) for flag, condition in flags.items()))
    )
    return with_player_names(participants, log).select(
        *PLAYER_GAME_KEY, "player_name", *flags
    )


def slice_directory(
    log: DataFrame, slice_rows: int = 500, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return directory rows in ``[start, stop)`` with zero-based row and slice numbers."""
    numbered_entries = with_offsets(
        entries(log), [], ["player_id", "game_id", "player_name"], "row_pos"
    )
    row_pos = col("row_pos")
    in_range = row_pos >= start if stop is None else row_pos.between(start, stop - 1)
    return numbered_entries.filter(in_range).select(
        row_pos,
        integer_divide(row_pos, slice_rows).alias("slice_no"),
        "player_id",
        "player_name",
        "game_id",
    )
