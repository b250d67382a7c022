"""Load season CSV files into a typed event table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.functions.field_types import cast_field
from courtform.operators import inference, parsing
from courtform.schema import to_ddl
from courtform.sources import season_files
from courtform.sources.scratch import scratch_scope
from courtform.sources.season_files import ParsedFiles
from courtform.sources.stored import StoredTable, compute_write_tag

_SCHEMA = to_ddl(parsing.CHECKED_TYPES)
_PARTITION_EXPR = "IF(reason IS NULL, 'events', 'quarantine')"


class SeasonStore:
    """Stores the events and quarantined lines of season files; ``file_id`` is the file path.

    Both are partitions of the ``lines`` table, so each line is validated and written once and the
    two are always updated together.

    Args:
        number_column: The header of the event number column. If None, files need no such column,
            and the events are numbered by ``parsing.with_event_numbers`` into the ``events`` table.
        keep_unknown: Also load columns that are not in the event schema, and add them to the
            events with their inferred types. Their values are stored as text and their profiles
            in the ``columns`` table, so a later file can widen a type without a rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        number_column: str | None = season_files.EVENT_NUM_COLUMN,
        keep_unknown: bool = False,
    ):
        self.spark = spark
        self.lines = StoredTable(
            spark, f"{output_dir}/lines", split_by=_PARTITION_EXPR, schema=_SCHEMA
        )
        self._number_column = number_column
        is_numbered = number_column is not None
        self._renumbered = (
            None if is_numbered else StoredTable(spark, f"{output_dir}/events")
        )
        self._profiles = (
            StoredTable(spark, f"{output_dir}/columns") if keep_unknown else None
        )

    def read_events(self) -> DataFrame:
        """Return the valid events, or an empty DataFrame if no file has been loaded."""
        if self._renumbered and self._renumbered.exists:
            return self._renumbered.read()
        return self._accepted()

    def read_quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection ``reason``."""
        return parsing.get_rejected_lines(self._checked())

    @scratch_scope()
    def load(self, csv_folder: str) -> str:
        """Overwrite the store with the files under ``csv_folder`` and return their write tag.

        This is a no-op if the files and the store's options are unchanged since the last load.
        """
        options = (
            self._number_column,
            *(["with unknown columns"] if self._profiles else []),
        )
        tag = compute_write_tag(
            season_files.compute_folder_fingerprint(self.spark, csv_folder), *options
        )
        if not self.lines.is_at(tag):
            parsed_files = season_files.read_folder(
                self.spark, csv_folder, self._number_column
            )
            if self._profiles:
                self._profiles.overwrite(inference.profile_files(parsed_files), tag)
            self.lines.overwrite(self._check(parsed_files), tag)
        if self._renumbered and not self._renumbered.is_at(tag):
            self._renumbered.overwrite(
                parsing.with_event_numbers(self._accepted()), tag
            )
        return tag

    def add(self, parsed_files: ParsedFiles, tag: str = "") -> None:
        """Add complete files with event numbers, replacing any rows previously loaded from them."""
        if self._renumbered:
            raise ValueError(
                "a new file may renumber any game: load the whole folder again"
            )
        file_ids = parsed_files.files.select("file_id")
        if self._profiles:
            self._profiles.replace(file_ids, inference.profile_files(parsed_files), tag)
        self.lines.replace(file_ids, self._check(parsed_files), tag)

    def _check(self, parsed_files: ParsedFiles) -> DataFrame:
        return parsing.validate_lines(
            parsed_files.lines, not self._renumbered, bool(self._profiles)
        )

    def _checked(self) -> DataFrame:
        return (
            self.lines.read()
            if self.lines.exists
            else self.spark.createDataFrame([], _SCHEMA)
        )

    def _accepted(self) -> DataFrame:
        events = parsing.get_valid_events(self._checked()).drop("file_id")
        known_columns = events.drop("unknown").columns
        extra_columns = (
            cast_field(col("unknown")[column.name], column.sql_type).alias(alias)
            for alias, column in inference.deduplicate_column_names(
                self._unknown_columns(), known_columns
            ).items()
        )
        return events.select(*known_columns, *extra_columns)

    def _unknown_columns(self) -> list[inference.StackedColumn]:
        """Infer the unknown columns. As with known columns, duplicate headers use the first one."""
        if not (self._profiles and self._profiles.exists):
            return []
        is_known = col("column_name").isin(
            season_files.get_known_column_names(self._number_column)
        )
        unknown_profiles = (
            self._profiles.read().filter(~is_known).filter("occurrence = 0")
        )
        return inference.infer_stacked_columns(unknown_profiles)
