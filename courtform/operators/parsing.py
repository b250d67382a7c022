"""Validate season file lines against the event schema, using each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_remove,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from courtform.functions.csv_fields import parse_fields, select_fields, split_fields
from courtform.operators.ordering import number_rows
from courtform.operators.skew import splittable_join
from courtform.schema import CSV_COLUMNS_BY_TYPE, CSV_NAMES, EVENT_KEY, EVENT_TYPES
from courtform.sources.scratch import pin

# Rejection reasons, in the order the checks are applied.
REJECTION_REASONS = ("wrong_width", "bad_value", "missing_key")

CHECKED_TYPES = {
    "file_id": "string",
    "file_name": "string",
    **EVENT_TYPES,
    "unknown": "map<string,string>",
    "reason": "string",
    "is_header": "boolean",
    "line_text": "string",
}


def validate_lines(
    lines: DataFrame, require_event_num: bool = True, keep_unknown: bool = False
) -> DataFrame:
    """Parse lines with attached header metadata into typed event columns and validate them.

    ``reason`` is null for valid lines. Invalid lines keep their ``line_text``, and ``is_header``
    flags those that equal their file's header. With ``keep_unknown``, ``unknown`` maps unrecognised
    header columns to their values. ``event_num`` may be null unless ``require_event_num`` is set.
    """
    # Using one array per type keeps the generated code small enough for the JVM to compile.
    raw_columns, parsed_arrays, event_columns, n_parse_errors = {}, {}, {}, lit(0)
    for sql_type, columns in CSV_COLUMNS_BY_TYPE.items():
        raw_name, parsed_name = f"{sql_type}_texts", f"{sql_type}_values"
        raw_columns[raw_name] = select_fields(col("fields"), col(f"{sql_type}_at"))
        parsed_arrays[parsed_name] = parse_fields(col(raw_name), sql_type)
        event_columns |= {
            column: expr(f"{parsed_name}[{index}]")
            for index, column in enumerate(columns)
        }
        n_parse_errors += size(array_remove(raw_name, "")) - size(
            array_compact(parsed_name)
        )

    unknown_fields = map_from_arrays(
        "unknown_names", select_fields(col("fields"), col("unknown_at"))
    )
    raw_columns["unknown"] = when(lit(keep_unknown), unknown_fields)

    required_columns = [
        "game_id",
        "game_time",
        *(["event_num"] if require_event_num else []),
    ]
    rejection_conditions = (
        ~col("fits_header"),
        n_parse_errors > 0,
        greatest(*(event_columns[column].isNull() for column in required_columns)),
    )
    reason = col("reason")
    return (
        lines.withColumn("is_header", col("line_text") == col("header"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(raw_columns | {"fits_header": size("fields") == col("width")})
        .withColumns(parsed_arrays)
        .withColumns(
            event_columns
            | {"reason": coalesce(*map(when, rejection_conditions, REJECTION_REASONS))}
        )
        .withColumn("line_text", when(reason.isNotNull(), col("line_text")))
        .select(*CHECKED_TYPES)
    )


def get_valid_events(validated_lines: DataFrame) -> DataFrame:
    """Return valid events with their source file and ``unknown`` fields, keeping duplicates."""
    return validated_lines.filter("reason IS NULL").select(
        "file_id", "file_name", *EVENT_TYPES, "unknown"
    )


def with_event_numbers(events: DataFrame) -> DataFrame:
    """Number each game's events from 1, ordered by ``game_time`` and then by all other columns.

    The order is deterministic, but may differ from the true order within a second. Identical rows
    are kept, since two real events can have the same values.
    """
    # Source columns can have arbitrary names, so pack them into a struct, which sorts the same way.
    other_columns = events.drop(*EVENT_KEY, "game_time").columns
    packed = events.select(
        "game_id",
        "game_time",
        struct(*map(_quote_identifier, other_columns)).alias("rest"),
    )
    numbered = number_rows(packed, ["game_id"], "earlier")
    unpacked = numbered.selectExpr(
        "game_id", "earlier + 1 AS event_num", "game_time", "rest.*"
    )
    return unpacked.select(*map(_quote_identifier, events.columns))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their reason, excluding each file's header but not its repeats."""
    columns = ["file_id", "file_name", "season", "reason", "line_text"]
    invalid_lines = validated_lines.filter("reason IS NOT NULL").select(
        "is_header", *columns
    )
    headers = invalid_lines.filter("is_header")
    repeated_headers = headers.exceptAll(headers.distinct())
    return (
        invalid_lines.filter("NOT is_header")
        .unionByName(repeated_headers)
        .select(*columns)
    )


def build_file_reports(validated_lines: DataFrame) -> DataFrame:
    """Report each file's accepted lines, rejections by reason, and missing or unknown columns."""
    reason = col("reason")
    n_lines = col("n_lines")
    accepted_key = (
        when(reason.isNull(), col(column)).alias(column) for column in EVENT_KEY
    )
    header = when(col("is_header"), col("line_text")).alias("header")
    line_counts = validated_lines.groupBy(
        "file_id", "file_name", reason, header, *accepted_key
    ).count()
    file_counts = (
        line_counts.withColumn(
            "n_lines", col("count") - col("header").isNotNull().cast("int")
        )
        .groupBy("file_name")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            *(
                expr(f"sum(IF(reason = '{code}', n_lines, 0)) AS n_{code}")
                for code in REJECTION_REASONS
            ),
            F.sum(when(reason.isNull(), n_lines).otherwise(0)).alias("n_accepted"),
            F.sum(when(reason.isNull(), n_lines - 1).otherwise(0)).alias(
                "n_repeated_keys"
            ),
            F.max("header").alias("header"),
        )
    )
    actual_columns = split_fields(col("header"))
    expected_columns = lit(list(CSV_NAMES.values()))
    return file_counts.withColumns(
        {
            "missing_columns": sort_array(
                array_except(expected_columns, actual_columns)
            ),
            "unknown_columns": sort_array(
                array_except(actual_columns, expected_columns)
            ),
        }
    ).drop("header")


def find_conflicting_events(events: DataFrame) -> DataFrame:
    """Return all distinct versions of accepted events that conflict on a key, across all files."""
    records = events.drop("file_name", "season")
    duplicate_keys = (
        records.groupBy(*EVENT_KEY).count().filter("count > 1").drop("count")
    )
    versions = pin(
        splittable_join(records, duplicate_keys, EVENT_KEY, "left_semi").distinct()
    )
    conflicting_keys = (
        versions.groupBy(*EVENT_KEY).count().filter("count > 1").drop("count")
    )
    return splittable_join(versions, conflicting_keys, EVENT_KEY, "left_semi")


def drop_conflicts(events: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Drop conflicting events, so that any remaining rows that share a key are duplicates."""
    conflicting_keys = conflicts.select(*EVENT_KEY).distinct()
    return splittable_join(events, conflicting_keys, EVENT_KEY, "left_anti")
