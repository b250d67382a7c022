"""Group performance points by player and game, and summarise point sets of any size.

A *point set* is a row representing a player's points from one or more games, in three columns:
``points`` holds the points of normal-sized games, ``apart`` holds the ids of oversized games, whose
points remain separate rows, and ``fit_points`` counts the points of both. Oversized games are never
collected into one row, and all sets can be numbered, merged and filtered the same way.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    monotonically_increasing_id,
    struct,
)

from courtform.functions.geometry import AXES
from courtform.operators.sizes import split_by_size
from courtform.operators.skew import skew_safe_join
from courtform.schema import PLAYER_GAME_KEY
from courtform.sources.scratch import pin

POINT_ARRAY_COLUMNS = ("points", "apart")


def set_union_columns(window: WindowSpec | None = None) -> dict[str, Column]:
    """Return aggregate expressions that union point sets, optionally over ``window``."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    array_cols = {
        name: flatten(apply_window(collect_list(name))) for name in POINT_ARRAY_COLUMNS
    }
    return array_cols | {"fit_points": apply_window(F.sum("fit_points"))}


class GamePoints:
    """Performance points ``(r2p, bpm, *extra_cols)`` grouped into ``sets`` by player and game.

    The sets retain the ``within`` columns, which must be constant for each player.
    """

    def __init__(self, points: DataFrame, *extra_cols: str, within: Sequence[str] = ()):
        self.within = within
        keys = [*within, *PLAYER_GAME_KEY]
        points = points.selectExpr(
            *keys, "r2p_ratio AS r2p", "bpm_added AS bpm", *extra_cols
        )
        normal_game_points, self._apart = split_by_size(points, PLAYER_GAME_KEY)
        point_count = count("*").alias("fit_points")
        self.sets = normal_game_points.groupBy(*keys).agg(
            collect_list(struct(*AXES, *extra_cols)).alias("points"),
            expr("array()::array<struct<apart_game:bigint>> AS apart"),
            point_count,
        )
        if self._apart is not None:
            game_refs = expr("array(struct(game_id AS apart_game)) AS apart")
            oversized_sets = self._apart.groupBy(*keys).agg(
                array().alias("points"), game_refs, point_count
            )
            self.sets = self.sets.unionByName(oversized_sets)

    def members(self, point_sets: DataFrame) -> DataFrame:
        """Explode each set into one row per point, keeping the set's other columns."""
        inline_points, game_refs = (
            point_sets.select("*", inline(name)).drop(*POINT_ARRAY_COLUMNS)
            for name in POINT_ARRAY_COLUMNS
        )
        if self._apart is None:
            return inline_points
        oversized_game_points = self._apart.withColumnRenamed("game_id", "apart_game")
        joined_points = skew_safe_join(
            oversized_game_points, game_refs, ["player_id", "apart_game"]
        ).drop("apart_game")
        return inline_points.unionByName(joined_points)

    def with_summary(
        self,
        point_sets: DataFrame,
        output_col: str,
        array_summary: Column,
        summarise_rows: Callable[[DataFrame], DataFrame],
        *passthrough_cols: str,
    ) -> DataFrame:
        """Add the summary column ``output_col`` to point sets derived from ``self.sets``.

        Args:
            array_summary: Summary expression for sets whose points are all in the ``points`` array.
            summarise_rows: Computes the same summary for the other sets. Takes their ``members``,
                with ``set_no`` and ``passthrough_cols``, and returns ``set_no`` and the summary.
        """
        if self._apart is None:
            return point_sets.withColumn(output_col, array_summary)
        inline_sets = point_sets.filter("size(apart) = 0").withColumn(
            output_col, array_summary
        )
        oversized_sets = point_sets.filter("size(apart) > 0").withColumn(
            "set_no", monotonically_increasing_id()
        )
        oversized_sets = pin(oversized_sets)
        if oversized_sets.isEmpty():
            return inline_sets
        summaries = summarise_rows(
            self.members(
                oversized_sets.select(
                    "set_no", "player_id", *passthrough_cols, *POINT_ARRAY_COLUMNS
                )
            )
        )
        summarised_sets = oversized_sets.join(
            summaries.toDF("set_no", output_col), "set_no"
        )
        return inline_sets.unionByName(summarised_sets.drop("set_no"))
