"""Running sums, row numbers and lag/lead values over sequences too long for one task.

A plain window sorts each of its partitions in a single task. Here a sequence is split into blocks
of consecutive rows, the window runs per block, and only summaries are combined across blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from courtform import limits
from courtform.operators.skew import skew_safe_join, estimate_partition_count
from courtform.sources.scratch import pin


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    block_column: str,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add running sums per key, up to and including each row. ``df`` is read twice.

    Args:
        keys: The columns that identify a sequence.
        block_column: The primary sort column. It must be non-null and have low cardinality.
        order_by: The sort columns within a block.
        sums: Maps each output column name to the non-null expression to sum.
    """
    across_blocks = cumulative_frame(Window.partitionBy(*keys).orderBy(block_column))
    within_block = cumulative_frame(
        Window.partitionBy(*keys, block_column).orderBy(*order_by)
    )
    block_offsets = {
        f"{name}_earlier": F.sum(name).over(across_blocks) - col(name) for name in sums
    }
    block_totals = df.groupBy(*keys, block_column).agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    return (
        df.withColumns({name: F.sum(sums[name]).over(within_block) for name in sums})
        .join(
            block_totals.withColumns(block_offsets).drop(*sums), [*keys, block_column]
        )
        .withColumns({name: col(name) + col(f"{name}_earlier") for name in sums})
        .select(*df.columns, *sums)
    )


def partition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``range_no``.

    Partitions are balanced, and their count scales with the input size. Spark resamples the bounds
    each time it executes the plan, so materialise the result with ``pin`` before reading it twice.
    """
    partitioned = df.repartitionByRange(estimate_partition_count(df), *order_by)
    return partitioned.withColumn("range_no", spark_partition_id())


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    step: Column | int = 1,
) -> DataFrame:
    """Add the sum of ``step`` over each key's preceding rows, by default a zero-based row number."""
    step = lit(step)
    partitioned = pin(partition_by_range(df, *keys, *order_by))
    running_sums = with_running_sums(
        partitioned, keys, "range_no", order_by, {output_column: step}
    )
    return running_sums.withColumn(output_column, col(output_column) - step).drop(
        "range_no"
    )


def number_rows(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Number each key's rows from 0, ordering by all other columns and keeping duplicates.

    Range partitioning cannot split identical rows, so they are counted and numbered as one run.
    Long runs are then expanded in blocks of ``limits.RUN_ROWS``, distributed across all tasks.
    """
    order_by = [column for column in df.columns if column not in keys]
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    first = col(output_column)
    last = col("last_copy")
    is_long_run = col("copies") > limits.RUN_ROWS
    runs = with_offsets(row_counts, keys, order_by, output_column, col("copies"))
    runs = runs.withColumn("last_copy", first + col("copies") - 1)
    blocks = (
        runs.filter(is_long_run)
        .withColumn(output_column, explode(sequence(first, last, lit(limits.RUN_ROWS))))
        .withColumn("last_copy", F.least(last, first + limits.RUN_ROWS - 1))
        .repartition(estimate_partition_count(df), *keys, output_column)
    )
    row_numbers = explode(sequence(first, last)).alias(output_column)
    return (
        runs.filter(~is_long_run).unionByName(blocks).select(*df.columns, row_numbers)
    )


class Recap(NamedTuple):
    """A running ``aggregate`` of ``value``, with ``merge`` to combine consecutive partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column) -> "Recap":
        """Build a running sum that defaults to 0."""
        return cls(
            value, F.sum, lambda older, newer: zeroifnull(older) + zeroifnull(newer)
        )

    @classmethod
    def latest(cls, value: Column) -> "Recap":
        """Build an aggregate that returns the last non-null value, or null if there is none."""
        return cls(
            value,
            partial(F.last, ignorenulls=True),
            lambda older, newer: coalesce(newer, older),
        )

    @classmethod
    def least(cls, value: Column) -> "Recap":
        """Build a running minimum that defaults to null."""
        return cls(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Recap],
    is_short: bool = False,
) -> DataFrame:
    """Add the named aggregates, computed over the preceding rows with the same key.

    Set ``is_short`` if every key's sequence fits in one task, to use a single window. Otherwise the
    window runs per range, and the few keys that span ranges merge in their earlier ranges' results.
    """
    partition_keys, carry_over = list(keys), dict.fromkeys(aggregates, lit(None))
    if not is_short:
        partition_keys = [*keys, "range_no"]
        partitioned = pin(partition_by_range(df, *keys, *order_by))
        df = skew_safe_join(
            partitioned,
            _aggregate_preceding_ranges(partitioned, keys, order_by, aggregates),
            partition_keys,
            "left",
        )
        carry_over = {name: col("missed")[name] for name in aggregates}
    preceding_window = preceding_frame(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    merged = {
        name: spec.merge(
            carry_over[name], spec.aggregate(spec.value).over(preceding_window)
        )
        for name, spec in aggregates.items()
    }
    return df.withColumns(merged).drop("range_no", "missed")


def _aggregate_preceding_ranges(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Recap],
) -> DataFrame:
    """For each range of a key except its first, aggregate the preceding ranges into ``missed``."""
    within_range = Window.partitionBy(*keys, "range_no").orderBy(*order_by)
    across_ranges = Window.partitionBy(*keys).orderBy("range_no")
    range_aggregates = (
        spec.aggregate(spec.value).over(cumulative_frame(within_range)).alias(name)
        for name, spec in aggregates.items()
    )
    carry_over = (
        spec.aggregate(col(name)).over(preceding_frame(across_ranges)).alias(name)
        for name, spec in aggregates.items()
    )
    return (
        partitioned.select(
            *keys,
            "range_no",
            *range_aggregates,
            lead("range_no").over(within_range).alias("goes_on"),
        )
        .filter("goes_on IS NULL")
        .withColumns(
            {
                "missed": struct(*carry_over),
                "follows": lag("range_no").over(across_ranges),
            }
        )
        .filter("follows IS NOT NULL")
        .select(*keys, "range_no", "missed")
    )


def with_neighbours(
    partitioned: DataFrame,
    key: str,
    order_by: str,
    lag_columns: Mapping[str, str],
    lead_columns: Mapping[str, str],
) -> DataFrame:
    """Add lag and lead values within each key, or null where there is no adjacent row.

    The input must come from ``partition_by_range`` on ``key`` and ``order_by``, which must be unique
    per key. ``lag_columns`` and ``lead_columns`` map output columns to non-null source columns.

    Only a key's first and last rows in each range lack a neighbour, so only those boundary rows
    are combined across ranges.
    """
    shifts = [(name, lag(source)) for name, source in lag_columns.items()]
    shifts += [(name, lead(source)) for name, source in lead_columns.items()]
    within_range = Window.partitionBy("range_no", key).orderBy(order_by)
    is_interior = (
        lag(order_by).over(within_range).isNotNull()
        & lead(order_by).over(within_range).isNotNull()
    )
    boundary_window = Window.partitionBy(key, "inner_range").orderBy(order_by)
    return (
        partitioned.withColumns(
            {name: shift.over(within_range) for name, shift in shifts}
        )
        .withColumn("inner_range", when(is_interior, col("range_no")))
        .withColumns(
            {
                name: coalesce(name, shift.over(boundary_window))
                for name, shift in shifts
            }
        )
        .drop("inner_range")
    )
