"""Read season CSV files from a folder or from the archive table of raw delivered lines.

Both sources return lines with headers attached: ``file_id``, ``file_name``, ``season``,
``line_text``, the file's ``header`` and the column layout derived from it. The header line itself
is also included as a row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    row_number,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_url_decode,
    when,
    xxhash64,
)

from courtform.functions.csv_fields import split_fields
from courtform.functions.numeric import integer_divide
from courtform.operators.skew import Lookup, skew_safe_join, spread
from courtform.schema import CSV_COLUMNS_BY_TYPE, CSV_NAMES
from courtform.sources import files
from courtform.sources.tables import create_file_stream_reader

_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
_SEASON_PATTERN = r"([0-9]{4}_[0-9]{2})"

EVENT_NUM_COLUMN = CSV_NAMES["event_num"]

# Optional table of file metadata for a delivery. Spark's file listing skips the "_" prefix.
_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "delivery string, file_name string, season string"


class ParsedFiles(NamedTuple):
    """Complete files: ``lines`` with headers attached, and ``files`` with one layout row per file.

    Both include ``file_no``, a compact surrogate key that is only valid within this delivery.
    """

    files: DataFrame
    lines: DataFrame


def get_known_column_names(number_column: str | None = EVENT_NUM_COLUMN) -> list[str]:
    """Return the CSV header names of the event columns."""
    return [
        name for name in (CSV_NAMES | {"event_num": number_column}).values() if name
    ]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


def read_folder(
    spark: SparkSession, folder: str, number_column: str | None = EVENT_NUM_COLUMN
) -> ParsedFiles:
    """Read all files under ``folder``. Large files are split and read in parallel."""
    lines = _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(folder))
    return attach_headers(lines, folder, number_column)


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files that land under ``folder``. Pass each batch to ``attach_headers``."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch)
        .options(**_TEXT_OPTIONS)
        .text(folder)
    )


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a hash that changes when a file under ``folder`` is added, removed or modified."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return listing.agg(digest).first()[0] or "empty"


def attach_headers(
    lines: DataFrame, folder: str, number_column: str | None = EVENT_NUM_COLUMN
) -> ParsedFiles:
    """Join the lines of complete files to their header, the first line of each file's first split.

    The file name comes from the path. The season comes from a ``season=...`` partition folder, or
    else the first match like ``2021_22`` in the file name. A manifest in ``folder`` overrides both.
    ``number_column`` is the header name of the event number column, or None for unnumbered events.
    """
    first_split_lines = lines.filter("split_start = 0").withColumn(
        "order", monotonically_increasing_id()
    )
    name_from_path = _url_decode(substring_index("file_id", "/", -1))
    season_from_path = coalesce(
        _extract_partition_value("season"),
        regexp_extract(name_from_path, _SEASON_PATTERN, 1),
    )
    headers = (
        first_split_lines.groupBy("file_id")
        .agg(min_by("line_text", "order").alias("header"))
        .withColumn("delivery", _extract_partition_value("delivery"))
        .join(_manifest(lines.sparkSession, folder), "delivery", "left")
        .select(
            "file_id",
            monotonically_increasing_id().alias("file_no"),
            "header",
            coalesce("file_name", name_from_path).alias("file_name"),
            coalesce("season", season_from_path).alias("season"),
        )
    )
    layouts = Lookup(_with_header_layout(headers, number_column), ["file_id"])
    return ParsedFiles(layouts.table, layouts.join(lines.drop("split_start")))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    if files.list_names(spark, f"{folder}/{_MANIFEST}"):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/{_MANIFEST}/files"
        )
    return spark.createDataFrame([], _MANIFEST_SCHEMA).limit(0)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _extract_partition_value(name: str) -> Column:
    path = _url_decode(col("file_id"))
    return _url_decode(regexp_substr(path, lit(f"(?<=/{name}=)[^/]+(?=/)")))


def _with_header_layout(headers: DataFrame, number_column: str | None) -> DataFrame:
    """Add the header's column ``names``, column count (``width``) and ``unknown_names``.

    Unnamed columns default to ``_c<index>``. The ``<type>_at`` arrays, such as ``bigint_at``, hold
    the indices of each type's columns where present. ``unknown_at`` holds those of unknown columns.
    """

    def find_column_index(name: Column) -> Column:
        return (array_position("names", name) - 1).cast("int")

    def fill_empty_name(name: Column, index: Column) -> Column:
        return when(name == "", concat(lit("_c"), index)).otherwise(name)

    expected_names = CSV_NAMES | {"event_num": number_column}
    indices_by_type = {
        f"{sql_type}_at": transform(
            lit([expected_names[column] for column in columns]), find_column_index
        )
        for sql_type, columns in CSV_COLUMNS_BY_TYPE.items()
    }
    return (
        headers.withColumn(
            "names", transform(split_fields(col("header")), fill_empty_name)
        )
        .withColumn(
            "unknown_names",
            array_except("names", lit(get_known_column_names(number_column))),
        )
        .withColumns(
            {
                "unknown_at": transform("unknown_names", find_column_index),
                **indices_by_type,
            }
        )
        .withColumn("width", size("names"))
    )


def _get_archive_headers(archive: DataFrame) -> DataFrame:
    return archive.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header"),
        F.min("line_no").alias("header_no"),
    )


def read_archive(archive: DataFrame) -> DataFrame:
    """Join archived lines to their file's header, the line with the lowest ``line_no``.

    A leading byte-order mark (BOM) is stripped from the header, as when reading the file directly.
    """
    header_without_bom = regexp_replace("header", r"\A\uFEFF", "")
    headers = _with_header_layout(
        _get_archive_headers(archive).withColumn("header", header_without_bom),
        EVENT_NUM_COLUMN,
    )
    line_text = expr("IF(line_no = header_no, header, line_text)")
    lines = skew_safe_join(archive, headers, ["file_name"])
    return lines.withColumns({"file_id": col("file_name"), "line_text": line_text})


def unpack_archive(archive: DataFrame, folder: str, part_lines: int = 1 << 19) -> None:
    """Restore archived files to a new ``folder`` so that their delivery can be replayed.

    File names may be too long or contain special characters, so folders are named by hash and a
    manifest records the original names. Large files are split into parts, each with the header,
    so that no single task has to write an entire file.
    """
    delivery_hash = sha2(to_json(struct("file_name", "season")), 224).alias("delivery")
    partition_keys = ["file_name", "season", "part"]
    lines = skew_safe_join(archive, _get_archive_headers(archive), ["file_name"])
    lines = spread(
        lines.withColumn("part", integer_divide(col("line_no"), part_lines)),
        *partition_keys,
    )
    is_first_in_part = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy("line_no")) == 1
    )
    header = when(is_first_in_part & (col("line_no") > col("header_no")), col("header"))
    (
        lines.withColumns(
            {"delivery": delivery_hash, "value": concat_ws("\r\n", header, "line_text")}
        )
        .sortWithinPartitions("delivery", "part", "line_no")
        .select("delivery", "part", "value")
        .write.partitionBy("delivery", "part")
        .options(lineSep="\r\n", maxRecordsPerFile=0)
        .text(folder)
    )
    distinct_files = archive.select("file_name", "season").distinct()
    distinct_files.select(delivery_hash, "*").write.parquet(
        f"{folder}/{_MANIFEST}/files"
    )
