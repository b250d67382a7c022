"""Filter rows by game, player or name using predicates that can be pushed down to the file scan."""

from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket
from pyspark.sql.types import IntegralType

from courtform import limits
from courtform.operators.skew import Lookup


def filter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``keys_df``.

    A small key set becomes an IN filter, which lets the scan skip non-matching row groups.
    A large one is semi-joined, and for integer keys the scan also skips the widest gaps between them.
    """
    distinct_keys = keys_df.select(column).dropna().distinct()
    is_integral = isinstance(distinct_keys.schema[column].dataType, IntegralType)
    key_values = [value for (value,) in distinct_keys.take(limits.FILTER_GAMES + 1)]
    if len(key_values) > limits.FILTER_GAMES:
        lookup = Lookup(distinct_keys, [column])
        prefiltered = (
            df.filter(_build_range_predicate(lookup.table, column))
            if is_integral
            else df
        )
        return lookup.join(prefiltered, "left_semi").select(*df.columns)
    if is_integral and key_values:
        return df.filter(
            f"{column} IN ({', '.join(f'{value}L' for value in key_values)})"
        )
    return df.filter(col(column).isin(key_values))


def _build_range_predicate(ids: DataFrame, column: str) -> str:
    """Build a SQL predicate that covers all ``ids`` with a few ranges.

    An outlier, such as one old game among recent ones, gets its own range.
    """
    min_max = [F.min(column).alias("low"), F.max(column).alias("high")]
    global_bounds = [lit(bound) for bound in ids.agg(*min_max).first()]
    bucket = width_bucket(column, *global_bounds, limits.FILTER_GAMES)
    bucket_ranges = sorted(
        (row.low, row.high) for row in ids.groupBy(bucket).agg(*min_max).collect()
    )
    gaps = [(high, low) for (_, high), (low, _) in pairwise(bucket_ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : limits.FILTER_RANGES - 1
    ]
    bounds = [
        bucket_ranges[0][0],
        *chain.from_iterable(sorted(widest_gaps)),
        bucket_ranges[-1][1],
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return " OR ".join(
        f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges
    )
