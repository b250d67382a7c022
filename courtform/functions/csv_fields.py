"""Split CSV lines and parse their fields into typed values.

Spark's CSV reader applies one column order to all files, drops blank lines and rejects ``7.0`` as
an integer. Season files need all three cases handled, so their lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# Matches a comma followed by either a complete quoted field or anything up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_INTEGER = r"\A-?[0-9]+(?:\.0)?\z"

# Accepted boolean literals (case-insensitive).
_TRUE = ("true", "1", "1.0")
_FALSE = ("false", "0", "0.0")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving whitespace and stray quotes."""
    raw = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substring(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def select_fields(fields: Column, positions: Column) -> Column:
    """Select the fields at ``positions``, using an empty string for missing fields."""
    return transform(
        positions, lambda position: coalesce(get(fields, position), lit(""))
    )


def parse_fields(fields: Column, sql_type: str) -> Column:
    """Parse an array of fields as ``sql_type``. Empty or malformed fields become null."""

    def parse(field: Column) -> Column:
        if sql_type == "string":
            return field
        if sql_type == "boolean":
            return when(lower(field).isin(*_TRUE), True).when(
                lower(field).isin(*_FALSE), False
            )
        return when(
            field.rlike(_INTEGER), substring_index(field, ".", 1).try_cast(sql_type)
        )

    return transform(fields, lambda field: when(field != "", parse(field)))
