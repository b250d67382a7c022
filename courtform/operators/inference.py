"""Infer the schema of CSV files and union the files by column name.

Spark's built-in inference either matches columns across files by position or needs one job per
file. This module builds a *profile* of each file's columns in a single pass over all files.
Profiles are mergeable, so the merged schema does not depend on file order or batching.

A *record* is a line that has as many fields as its file's header and is not a copy of the header.
"""

from collections.abc import Iterable
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bit_and,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    size,
    transform,
    when,
)

from courtform.functions.csv_fields import split_fields
from courtform.functions.field_types import (
    compatible_type_mask,
    is_numeric,
    narrowest_type,
    cast_field,
)
from courtform.operators.skew import skew_safe_join
from courtform.sources.season_files import ParsedFiles

# The schema is collected to the driver. Exceeding this limit suggests some files have no header.
MAX_COLUMNS = 10_000

# Lineage columns added to each record, as output name -> source column.
SOURCE_COLUMNS = {"_file_name": "file_name", "_season": "season"}


class StackedColumn(NamedTuple):
    """A merged schema column, identified by ``name`` and zero-based ``occurrence`` in its header."""

    name: str
    occurrence: int
    sql_type: str


def records(lines: DataFrame) -> DataFrame:
    """Split header-annotated lines into ``fields``, dropping header rows and malformed lines."""
    line, header = col("line_text"), col("header")
    # A plain filter on the field count would be pushed down and split every line a second time.
    valid_fields = F.filter(
        array(split_fields(line)), lambda fields: size(fields) == col("width")
    )
    is_header = line.isin(header, concat(lit("\ufeff"), header))
    return lines.filter(~is_header).withColumn("fields", explode(valid_fields))


def profile_files(delivery: ParsedFiles) -> DataFrame:
    """Return one profile row per file and column, in a single pass that shuffles only these rows.

    ``fits`` is the bitmask of types compatible with all values. ``least`` and ``greatest`` are the
    minimum and maximum numeric values. Files with no records are included.
    """
    text, type_mask = col("text"), col("fits")
    column_stats = (
        records(delivery.lines)
        .select("file_no", posexplode("fields").alias("column_no", "text"))
        .withColumn("fits", compatible_type_mask(text))
        .withColumn("number", when(is_numeric(type_mask), text.try_cast("double")))
        .groupBy("file_no", "column_no")
        .agg(
            bit_and(type_mask).alias("fits"),
            F.count(type_mask).alias("n_values"),
            count_if(type_mask.isNull()).alias("n_nulls"),
            F.min("number").alias("least"),
            F.max("number").alias("greatest"),
        )
    )
    header_cols = posexplode("names").alias("column_no", "column_name")
    occurrence_window = Window.partitionBy("file_no", "column_name").orderBy(
        "column_no"
    )
    return (
        delivery.files.select("file_no", "file_id", "file_name", header_cols)
        .withColumn("occurrence", row_number().over(occurrence_window) - 1)
        .join(column_stats, ["file_no", "column_no"], "left")
        .fillna(0, ["n_values", "n_nulls"])
        .drop("file_no")
    )


def merge_profiles(profiles: DataFrame, *keys: str) -> DataFrame:
    """Merge profiles grouped by ``keys``. The result can be merged again."""
    return profiles.groupBy(*keys).agg(
        bit_and("fits").alias("fits"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_nulls").alias("n_nulls"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )


def _infer_stacked_types(profiles: DataFrame) -> DataFrame:
    merged = merge_profiles(profiles, "column_name")
    return merged.select(
        "column_name", narrowest_type(col("fits")).alias("stacked_type")
    )


def build_type_report(profiles: DataFrame) -> DataFrame:
    """Report per-file and merged column types, to show which files cause type widening.

    Files with the same name are merged, as are the parts of a large file. Reads ``profiles`` twice.
    """
    type_mask = col("fits")
    keys = ["file_name", "column_no", "column_name"]
    return skew_safe_join(
        merge_profiles(profiles, *keys), _infer_stacked_types(profiles), ["column_name"]
    ).select(
        *keys,
        narrowest_type(type_mask).alias("file_type"),
        "stacked_type",
        "n_values",
        "n_nulls",
        when(is_numeric(type_mask), col("least")).alias("min_value"),
        when(is_numeric(type_mask), col("greatest")).alias("max_value"),
    )


def infer_stacked_columns(profiles: DataFrame) -> list[StackedColumn]:
    """Infer the merged columns, ordered by earliest position in any header and then by name."""
    schema_rows = (
        profiles.groupBy("column_name", "occurrence")
        .agg(F.min("column_no").alias("place"))
        .join(_infer_stacked_types(profiles), "column_name")
        .select("place", "column_name", "occurrence", "stacked_type")
        .take(MAX_COLUMNS + 1)
    )
    if len(schema_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the files name over {MAX_COLUMNS} columns; do they all have a header?"
        )
    return [StackedColumn(*column) for _, *column in sorted(schema_rows)]


def deduplicate_column_names(
    columns: Iterable[StackedColumn], reserved_names: Iterable[str]
) -> dict[str, StackedColumn]:
    """Return the columns keyed by unique aliases that do not collide with ``reserved_names``.

    SQL names are case-insensitive. A duplicate gets the first unused suffix: ``_2``, ``_3``, etc.
    """
    used_names = {name.lower() for name in reserved_names}
    columns_by_alias = {}
    for column in columns:
        candidates = chain(
            [column.name], (f"{column.name}_{suffix}" for suffix in count(2))
        )
        alias = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(alias.lower())
        columns_by_alias[alias] = column
    return columns_by_alias


def stack_files(delivery: ParsedFiles, columns: list[StackedColumn]) -> DataFrame:
    """Union all records with ``columns`` and ``SOURCE_COLUMNS``, using null for missing columns.

    The plan is a single scan with no shuffle, regardless of the number of files and layouts.
    """

    def find_field_index(target_column: Column) -> Column:
        positions = transform(
            "names", lambda name, i: when(name == target_column["name"], i)
        )
        return get(array_compact(positions), target_column["occurrence"])

    target_columns = arrays_zip(
        lit([column.name for column in columns]),
        lit([column.occurrence for column in columns]),
    ).cast("array<struct<name:string,occurrence:int>>")
    layouts = delivery.files.select(
        "file_no", transform(target_columns, find_field_index).alias("places")
    )
    value_cols = (
        cast_field(expr(f"get(fields, places[{index}])"), column.sql_type).alias(alias)
        for index, (alias, column) in enumerate(
            deduplicate_column_names(columns, SOURCE_COLUMNS).items()
        )
    )
    source_cols = (col(column).alias(alias) for alias, column in SOURCE_COLUMNS.items())
    return skew_safe_join(records(delivery.lines), layouts, ["file_no"]).select(
        *value_cols, *source_cols
    )
