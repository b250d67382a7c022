"""Deterministic numeric expressions that do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    expr,
    lit,
    rint,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

BPM_PLACES = 5


def sum_bpm(value: Column) -> Column:
    """Sum values with five decimal places exactly by scaling them to integers."""
    scale = 10**BPM_PLACES
    return F.sum(rint(value * scale).cast("bigint")) / scale


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without converting to double, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def uniform_draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def array_sum(values: Column) -> Column:
    """Sum a numeric array in element order."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_stddev(values: Column) -> Column:
    """Return the population standard deviation of a non-empty array in one pass (Welford, 1962)."""

    def update(acc: Column, value: Column) -> Column:
        mean = acc.mean + (value - acc.mean) / (acc.n + 1)
        sum_squares = acc.squares + (value - acc.mean) * (value - mean)
        return struct(
            (acc.n + 1).alias("n"), mean.alias("mean"), sum_squares.alias("squares")
        )

    initial = expr("struct(0 AS n, 0D AS mean, 0D AS squares)")
    return aggregate(
        sort_array(values), initial, update, lambda acc: sqrt(acc.squares / acc.n)
    )
