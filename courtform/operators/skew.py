"""Join and partitioning utilities for data with skewed keys."""

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from courtform import limits
from courtform.sources.scratch import pin

# Spark reports a size above this threshold for sources of unknown size.
_UNKNOWN_BYTES = 1 << 60


def estimate_partition_count(df: DataFrame, partition_bytes: int | None = None) -> int:
    """Estimate the partition count for ``df`` from the size of its input sources.

    The minimum is ``spark.sql.shuffle.partitions``, or the default parallelism if that is unset.
    """
    spark = df.sparkSession
    min_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        leaf.stats().sizeInBytes()
        for leaf in sources
        if leaf.nodeName() == "LogicalRelation"
    )
    input_bytes = sum(
        size for size in map(int, map(str, sizes)) if size < _UNKNOWN_BYTES
    )
    required_partitions = math.ceil(
        input_bytes / (partition_bytes or limits.PARTITION_BYTES)
    )
    return max(
        required_partitions,
        int(min_partitions or spark.sparkContext.defaultParallelism),
    )


def estimate_partitions_for_rows(df: DataFrame, n_rows: int) -> int:
    """Return ``estimate_partition_count``, raised if needed to meet the per-task row limit."""
    return max(estimate_partition_count(df), math.ceil(n_rows / limits.TASK_ROWS))


def spread(
    df: DataFrame, *keys: Column | str, partition_bytes: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before a step that is compute-heavy relative to its input size.

    The explicit partition count stops adaptive query execution (AQE) from coalescing by size alone.
    """
    return df.repartition(estimate_partition_count(df, partition_bytes), *keys)


def splittable_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that lets AQE split the skewed partitions of ``df``.

    Spark does not split a skewed partition if an upstream or downstream step shares the join's
    partitioning. Adding a hash of one key as an extra join key makes the partitioning distinct.
    """
    # Cast to string first, because equal numbers of different types have different hashes.
    key_hash = xxhash64(col(keys[0]).cast("string"))
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return lit(8)
    return octet_length(to_json(struct(field.name)))


class Lookup:
    """A lookup table with few rows per key, for joining to skewed tables.

    A single job materialises the table and estimates its size. ``pinned`` holds all rows, and
    ``table`` holds only those that match the ``where`` predicate.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], where: str = "true"):
        self.keys = list(keys)
        observation = Observation()
        row_bytes = sum(map(_estimate_field_bytes, table.schema), lit(8))
        filtered_size = F.sum(when(expr(where), row_bytes)).alias("size")
        self.pinned = pin(
            table.observe(
                observation, filtered_size, F.sum(row_bytes).alias("whole_size")
            )
        )
        self.table = self.pinned.filter(where)
        metrics = observation.get
        self.size = metrics["size"] or 0
        self._whole_size = metrics["whole_size"] or 0

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def is_broadcast(self) -> bool:
        return self.size <= limits.BROADCAST_BYTES

    def whole(self, *columns: str) -> "Lookup":
        """Return a lookup of the keys and ``columns`` for all rows, ignoring ``where``."""
        unfiltered = copy(self)
        unfiltered.table, unfiltered.size = (
            self.pinned.select(*self.keys, *columns),
            self._whole_size,
        )
        return unfiltered

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``df`` by broadcast if small enough, else with ``splittable_join``."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return splittable_join(df, self.table.hint("merge"), self.keys, how)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key to ``df``, which may be skewed on any key."""
    return Lookup(lookup_df, keys).join(df, how)
