"""Infer the narrowest SQL type for a CSV column.

Each field's compatible types are encoded as a bit mask. A column's compatible types are the
intersection of those masks (``bit_and``), which is independent of aggregation order and grouping.
Per-file results can therefore be merged without rereading the files. An empty field has a null
mask and does not constrain the type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# One bit per type, narrowest first. String is always compatible, so it needs no bit.
_INT, _BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4, 8
_TYPE_MASKS = {"int": _INT, "bigint": _BIGINT, "double": _DOUBLE, "boolean": _BOOLEAN}

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def compatible_type_mask(field: Column) -> Column:
    """Return the bit mask of types compatible with a raw field, or null if the field is empty."""
    as_bigint = field.try_cast("bigint")
    integer_mask = (
        when(as_bigint.isNull(), _DOUBLE)
        .when(as_bigint.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .otherwise(_BIGINT | _DOUBLE)
    )
    return (
        when(field == "", None)
        .when(field.rlike(_INTEGER_PATTERN), integer_mask)
        .when(field.rlike(_DECIMAL_PATTERN), _DOUBLE)
        .when(field.rlike(_BOOLEAN_PATTERN), _BOOLEAN)
        .otherwise(0)
    )


def is_numeric(type_mask: Column) -> Column:
    """Return whether the mask includes a numeric type."""
    return type_mask.bitwiseAND(_DOUBLE) > 0


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the mask's narrowest type, or ``string`` if the mask is zero or null."""
    names = (
        when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_MASKS.items()
    )
    return coalesce(*names, lit("string"))


def cast_field(field: Column, sql_type: str) -> Column:
    """Cast a field to a compatible ``sql_type``. Empty fields become null."""
    return when(field != "", field.try_cast(sql_type))
