"""Compute a player's cumulative rest and play time by game clock, with all games interleaved.

Logically, this is a running sum per player over every event of their games, ordered by
(game_time, game_id, event_num). That window would shuffle and sort twenty rows for each event in
the log, and put a whole career into one task. The totals are only needed at a few of those rows,
the *marks*, such as a player's contributions. So instead:

- Each game is packed into one row, its *clock*: arrays of *ticks* (events at which time advances),
  grouped into *spells* (runs with the same lineup). Only that row is replicated for the game's
  players, with its ticks compressed.
- Spark cogroups clocks and marks by player, and NumPy locates the marks among the sorted ticks.
- Careers are split into *blocks* of games that fit in one task; most are a single block. Blocks of
  the same career use each other's ``ledgers`` to get the opening totals for each of their seconds.
- A block whose games have too many rows is salted: its marks are hashed into parts, and its clocks
  are replicated to every part.

The query plan is the same for careers of any length, and no statistics are collected to choose it.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from courtform import limits
from courtform.functions.numeric import integer_divide
from courtform.functions.players import players_on_floor
from courtform.functions.shipping import register_pickle_by_value
from courtform.operators import ledgers
from courtform.operators.events import sequenced_events, tick_window, ticks
from courtform.operators.ordering import cumulative_frame
from courtform.operators.skew import estimate_partition_count
from courtform.schema import LINEUP
from courtform.sources.scratch import pin

BLOCK_COLUMNS = ("career_block", "n_parts")

_BLOCK_KEY = ("player_id", "career_block")
_CLOCK_COLUMNS = ("game_id", "on_floor", "spell_ticks", "zipped", "next_start")
_TIMELINE_SCHEMA = (
    "player_id bigint, game_id bigint, event_num bigint, game_time bigint, on_floor boolean,"
    " duration bigint, total_rest bigint, total_play bigint"
)


def assign_blocks(player_games: DataFrame) -> DataFrame:
    """Add ``BLOCK_COLUMNS`` to games partitioned by player and game with ``partition_by_range``.

    A block holds a player's games in one range, or as many of them as fit in a task. Block IDs
    increase in game order. ``keeps_ledger`` is false only when the block is guaranteed to cover
    the whole career.
    """
    range_window = Window.partitionBy("range_no")
    career_window = Window.partitionBy("range_no", "player_id")
    block_window = Window.partitionBy("range_no", "player_id", "block_no")
    game_cost = greatest(
        "n_rows", lit(math.ceil(limits.CAREER_ROWS / limits.CAREER_GAMES))
    )
    preceding_cost = (
        F.sum(game_cost).over(cumulative_frame(career_window.orderBy("game_id")))
        - game_cost
    )
    player_id = col("player_id")
    is_range_boundary = player_id.isin(
        F.min(player_id).over(range_window), F.max(player_id).over(range_window)
    )
    n_parts = greatest(
        integer_divide(F.sum("n_rows").over(block_window), limits.CAREER_ROWS), lit(1)
    )
    return (
        player_games.repartitionById(estimate_partition_count(player_games), "range_no")
        .withColumn("block_no", integer_divide(preceding_cost, limits.CAREER_ROWS))
        .withColumn(
            "keeps_ledger",
            is_range_boundary | (F.max("block_no").over(career_window) > 0),
        )
        .withColumn("career_block", expr("shiftleft(BIGINT(range_no), 32) + block_no"))
        .withColumn("n_parts", n_parts)
        .drop("block_no")
    )


def with_totals(
    marks: DataFrame, log: DataFrame, careers: DataFrame, first_games: int | None = None
) -> DataFrame:
    """Add ``total_rest`` and ``total_play``, up to and including the event of each mark.

    ``careers`` is the output of ``career_games``. ``marks`` must have ``player_id``,
    ``BLOCK_COLUMNS``, ``game_id``, ``event_num`` and ``game_time``; other columns are passed through.

    If ``first_games`` is set, only the marks of that many games per player are guaranteed to be
    returned, and most others are dropped before aggregation. The totals still cover all games.
    """
    clocks = _build_clocks_and_balances(build_game_clocks(log), careers)
    clocks = clocks.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    marks = marks.withColumn("part", pmod(xxhash64("game_id", "event_num"), "n_parts"))

    # Both sides share the log's lineage. Re-alias their columns to avoid ambiguous references.
    group_keys = [*_BLOCK_KEY, "part"]
    n_partitions = estimate_partition_count(log, limits.EVENT_BYTES)
    marks, clocks = (
        df.repartition(n_partitions, *group_keys).toDF(*df.columns)
        for df in (marks, clocks)
    )
    if first_games is not None:
        game_no = dense_rank().over(Window.partitionBy(*group_keys).orderBy("game_id"))
        marks = marks.withColumn("game_no", game_no).filter(
            col("game_no") <= first_games
        )
    total_fields = [
        StructField(name, LongType()) for name in ("total_rest", "total_play")
    ]
    register_pickle_by_value(_compute_totals_at_marks)
    cogrouped = marks.groupBy(*group_keys).cogroup(clocks.groupBy(*group_keys))
    marks_with_totals = cogrouped.applyInArrow(
        _compute_totals_at_marks, StructType([*marks.schema, *total_fields])
    )
    return marks_with_totals.drop(*BLOCK_COLUMNS, "part", "game_no")


def compute_event_totals(log: DataFrame, careers: DataFrame) -> DataFrame:
    """Compute running totals, ``on_floor`` and ``duration`` per player and event.

    Assumes the log has no oversized games. Every event is treated as a tick, so the clocks hold
    all the required data. They are expanded into rows only after the last shuffle.
    """
    event_window = Window.partitionBy("game_id").orderBy("game_time", "event_num")
    clocks = _build_clocks_and_balances(
        _pack_clocks(sequenced_events(log, *LINEUP), event_window), careers
    )
    register_pickle_by_value(_compute_totals_at_ticks)
    blocks = clocks.repartition(
        estimate_partition_count(log, limits.EVENT_BYTES), *_BLOCK_KEY
    ).groupBy(*_BLOCK_KEY)
    return blocks.applyInArrow(_compute_totals_at_ticks, _TIMELINE_SCHEMA)


def _build_clocks_and_balances(game_clocks: DataFrame, careers: DataFrame) -> DataFrame:
    """Build each block's input: one clock row per game, plus its opening balances."""
    n_partitions = estimate_partition_count(game_clocks, limits.EVENT_BYTES)
    game_clocks = pin(game_clocks).repartition(n_partitions, "game_id")
    block_ledgers = ledgers.keep(
        build_player_clocks(game_clocks, careers.filter("keeps_ledger")), BLOCK_COLUMNS
    )
    balances = ledgers.with_opening_balances(block_ledgers, "career_block").drop(
        *ledgers.SIDES
    )
    clocks = build_player_clocks(game_clocks, careers).select(
        *_BLOCK_KEY, "n_parts", *_CLOCK_COLUMNS
    )
    return clocks.unionByName(balances, allowMissingColumns=True)


def build_game_clocks(log: DataFrame) -> DataFrame:
    """Build one row per game with its ordered ticks and per-spell ``lineups`` and ``spell_ticks``."""
    return _pack_clocks(ticks(log), tick_window())


def _pack_clocks(events: DataFrame, order: WindowSpec) -> DataFrame:
    lineup = players_on_floor()
    spell = struct(row_number().over(order).alias("last_tick"), lineup.alias("lineup"))
    is_spell_end = ~lineup.eqNullSafe(lead(lineup).over(order))
    tick = expr("struct(game_time, event_num, next_time - game_time AS duration)")
    register_pickle_by_value(_compress_ticks)
    return (
        events.withColumn("spell", when(is_spell_end, spell))
        .groupBy("game_id")
        .agg(
            sort_array(collect_list(tick)).alias("ticks"),
            sort_array(collect_list("spell")).alias("spells"),
        )
        .selectExpr(
            "game_id",
            "ticks.game_time",
            "ticks.event_num",
            "ticks.duration",
            "spells.lineup AS lineups",
            "transform(spells, (spell, i) ->"
            "    spell.last_tick - coalesce(get(spells, i - 1).last_tick, 0)) AS spell_ticks",
        )
        .withColumn(
            "zipped", arrow_udf(_compress_ticks, "binary")("game_time", "event_num")
        )
        .drop("event_num")
    )


def build_player_clocks(game_clocks: DataFrame, careers: DataFrame) -> DataFrame:
    """Build each player's clocks, with ``on_floor`` per spell and the last tick extended to the next game."""
    return game_clocks.join(careers, "game_id").selectExpr(
        *_BLOCK_KEY,
        "n_parts",
        "game_id",
        "transform(lineups, lineup -> array_contains(lineup, player_id) IS TRUE) AS on_floor",
        "spell_ticks",
        "game_time",
        "zipped",
        "next_start",
        "concat(slice(duration, 1, size(duration) - 1),"
        "       array(greatest(next_start - element_at(game_time, -1), 0))) AS duration",
    )


def _ranks(values: np.ndarray) -> np.ndarray:
    """Map ``values`` to small non-negative integers with the same sort order."""
    if int(values.max()) - int(values.min()) < len(values):
        return values - values.min()
    return np.unique(values, return_inverse=True)[1]


def _compress_ticks(game_times: pa.Array, event_nums: pa.Array) -> pa.Array:
    """Delta-encode, byte-shuffle and compress each game's ticks. The small deltas compress well."""
    compressed = []
    for game in zip(game_times, event_nums):
        deltas = np.diff(
            [column.values.to_numpy() for column in game], prepend=0
        ).astype("<i8")
        compressed.append(
            zlib.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())
        )
    return pa.array(compressed, pa.binary())


def _decompress_ticks(compressed: bytes) -> np.ndarray:
    deltas = (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
    )
    return deltas.reshape(2, -1).cumsum(axis=1)


def _unpack_clocks(clocks: pa.Table) -> pa.Table:
    """Expand the games in ``clocks`` to one row per tick. A career's last tick has a null duration."""

    def flatten_column(column: str) -> np.ndarray:
        return pc.list_flatten(games[column]).to_numpy()

    games = clocks.filter(clocks["game_id"].is_valid())
    decompressed = [
        _decompress_ticks(compressed) for compressed in games["zipped"].to_pylist()
    ]
    times, event_nums = np.hstack(decompressed)
    n_ticks = np.array([game.shape[1] for game in decompressed])
    last_indices = n_ticks.cumsum() - 1
    duration = np.diff(times, append=0)
    null_mask = np.zeros(len(times), bool)
    time_to_next_game = pc.subtract(games["next_start"], times[last_indices])
    duration[last_indices] = time_to_next_game.fill_null(0).to_numpy().clip(0)
    null_mask[last_indices] = time_to_next_game.is_null().to_numpy()
    return pa.table(
        {
            **{
                key: games[key].to_numpy().repeat(n_ticks)
                for key in ("player_id", "game_id")
            },
            "event_num": event_nums,
            "game_time": times,
            "on_floor": flatten_column("on_floor").repeat(
                flatten_column("spell_ticks")
            ),
            "duration": pa.array(duration, mask=null_mask),
        }
    )


def _compute_totals_at_marks(marks: pa.Table, clocks: pa.Table) -> pa.Table:
    """Add running totals to ``marks``. ``clocks`` has one row per game and per opening balance, if any."""
    block_ticks = _unpack_clocks(clocks)
    tick_keys, mark_keys = np.split(_sort_keys(block_ticks, marks), [len(block_ticks)])
    order = tick_keys.argsort()
    tick_counts = tick_keys[order].searchsorted(mark_keys, side="right")
    return _with_cumulative_totals(marks, tick_counts, block_ticks.take(order), clocks)


def _compute_totals_at_ticks(clocks: pa.Table) -> pa.Table:
    """Like ``_compute_totals_at_marks``, but treat every tick as a mark."""
    block_ticks = _unpack_clocks(clocks)
    block_ticks = block_ticks.take(_sort_keys(block_ticks).argsort())
    return _with_cumulative_totals(
        block_ticks, np.arange(len(block_ticks)) + 1, block_ticks, clocks
    )


def _sort_keys(*tables: pa.Table) -> np.ndarray:
    """Encode (game_time, game_id, event_num) as one integer sort key per row of ``tables``."""
    column_ranks = [
        _ranks(np.concatenate([table[column].to_numpy() for table in tables]))
        for column in ("game_time", "game_id", "event_num")
    ]
    return np.ravel_multi_index(
        column_ranks, [ranks.max() + 1 for ranks in column_ranks]
    )


def _with_cumulative_totals(
    marks: pa.Table, tick_counts: np.ndarray, sorted_ticks: pa.Table, clocks: pa.Table
) -> pa.Table:
    """Add each mark's totals over the first ``tick_counts`` ticks, plus offsets from other blocks."""

    def non_null_values(column: str) -> np.ndarray:
        return clocks[column].drop_null().to_numpy()

    times = sorted_ticks["game_time"].to_numpy()
    on_floor = sorted_ticks["on_floor"].to_numpy()
    duration = sorted_ticks["duration"].fill_null(0).to_numpy()
    seconds = non_null_values("second")
    sort_order = seconds.argsort()
    for metric, mask in (("rest", ~on_floor), ("play", on_floor)):
        prefix_sums = np.append(0, (duration * mask).cumsum())
        totals = prefix_sums[tick_counts]
        if len(seconds):
            offsets = (
                non_null_values(f"{metric}_before")
                - prefix_sums[times.searchsorted(seconds)]
            )[sort_order]
            totals += offsets[seconds[sort_order].searchsorted(marks["game_time"])]
        marks = marks.append_column(f"total_{metric}", pa.array(totals))
    return marks
