"""Parquet tables with atomic updates that need no table format on the classpath.

Each write goes to a new folder and is committed by creating an empty marker file, which is atomic
even on object stores. Readers see only committed writes, so an interrupted write has no effect.
Files are never modified or deleted. A table supports only one writer at a time.
"""

import hashlib
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from courtform import limits
from courtform.sources import files


def compute_write_tag(*inputs: object) -> str:
    """Hash the inputs of a write into an idempotency tag."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]


def record_or_validate_settings(
    spark: SparkSession, folder: str, settings: object
) -> None:
    """Record a hash of the settings for ``folder``, or fail if it differs from the recorded one."""
    recorded_tags = files.list_names(spark, f"{folder}/_settings")
    if not recorded_tags:
        files.create_marker(spark, f"{folder}/_settings/{compute_write_tag(settings)}")
    elif recorded_tags != [compute_write_tag(settings)]:
        raise ValueError(f"{folder} was made under other settings than {settings}")


class CommittedWrite(NamedTuple):
    """Metadata for a committed write. The marker file name is these fields joined by dots."""

    number: int
    supersedes_from: int
    times_folded: int
    mode: str
    folder: str
    tag: str


class StoredTable:
    """A Parquet table at ``path`` with atomic commits.

    A write may include a ``tag`` identifying its input, such as a micro-batch. The write is
    skipped if the latest commit has the same tag, which makes retries idempotent.

    Args:
        order: Columns to range-partition and sort by, so that filters on them can skip files.
        split_by: SQL expression for a row's partition folder. Requires ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = (),
        split_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._order = order
        self._split_by = split_by
        self._schema = schema

    @property
    def exists(self) -> bool:
        return bool(self._writes())

    def is_at(self, tag: str) -> bool:
        """Return whether the latest write has this tag."""
        return [write.tag for write in self._writes()[-1:]] == [tag]

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        writes = self._writes()
        if not writes:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._rows(writes)

    def overwrite(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``."""
        if not self.is_at(tag):
            self._store(df, None, tag, supersedes_from=0)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` to the table."""
        self.replace(None, df, tag)

    def replace(
        self, delete_keys: DataFrame | None, df: DataFrame, tag: str = ""
    ) -> None:
        """Atomically delete the rows matching ``delete_keys`` and insert ``df``.

        Only the change is written, and it is merged on read. All writes to a table must use the
        same key columns. Consecutive writes are compacted in tiers, so that a stream which writes
        every minute does not leave readers with one folder per minute to scan.
        """
        if self.is_at(tag):
            return
        self._store(df, delete_keys, tag)
        while True:
            recent_writes = self._writes()[1:][-limits.FOLD_WRITES :]
            if (
                len(recent_writes) < limits.FOLD_WRITES
                or recent_writes[0].times_folded > recent_writes[-1].times_folded
            ):
                return
            self._fold(recent_writes, self._keys(recent_writes))

    def compact(self) -> None:
        """Compact all writes into one, so that reads are a plain scan with no merge."""
        writes = self._writes()
        if len(writes) > 1:
            self._fold(writes, None)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, which the owner may delete."""
        active_folders = {write.folder for write in self._writes()}
        names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in active_folders
        ]

    def _writes(self) -> list[CommittedWrite]:
        """Return the committed writes that have not been superseded, oldest first."""
        writes = []
        for marker in files.list_names(self.spark, f"{self.path}/_writes"):
            *numeric_fields, mode, folder, tag = marker.split(
                ".", len(CommittedWrite._fields) - 1
            )
            latest = CommittedWrite(*map(int, numeric_fields), mode, folder, tag)
            writes = [
                write for write in writes if write.number < latest.supersedes_from
            ] + [latest]
        return writes

    def _scan(self, writes: list[CommittedWrite], subfolder: str) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self._schema and subfolder == "rows":
            reader = reader.schema(f"{self._schema}, write_no int")
        return reader.parquet(
            *(f"{self.path}/data/{write.folder}/{subfolder}" for write in writes)
        )

    def _keys(self, writes: list[CommittedWrite]) -> DataFrame | None:
        replacements = [write for write in writes if write.mode == "replace"]
        return self._scan(replacements, "keys") if replacements else None

    def _rows(self, writes: list[CommittedWrite]) -> DataFrame:
        df, delete_keys = self._scan(writes, "rows"), self._keys(writes[1:])
        if delete_keys is not None:
            join_conditions = [
                df[column] == delete_keys[column]
                for column in delete_keys.drop("write_no").columns
            ]
            df = df.join(
                delete_keys,
                [*join_conditions, df.write_no < delete_keys.write_no],
                "left_anti",
            )
        return df.drop("write_no")

    def _fold(
        self, writes: list[CommittedWrite], delete_keys: DataFrame | None
    ) -> None:
        delete_keys = (
            None if delete_keys is None else delete_keys.drop("write_no").distinct()
        )
        self._store(
            self._rows(writes),
            delete_keys,
            writes[-1].tag,
            writes[0].number,
            writes[-1].times_folded + 1,
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort, sizing partitions by row count so that each fits in a task.

        Spark would otherwise size them by compressed bytes.
        """
        n_partitions = math.ceil(df.count() / limits.TASK_ROWS)
        partition_args = [n_partitions] if n_partitions > 1 else []
        return df.repartitionByRange(
            *partition_args, *self._order
        ).sortWithinPartitions(*self._order)

    def _store(
        self,
        df: DataFrame,
        delete_keys: DataFrame | None,
        tag: str,
        supersedes_from: int | None = None,
        times_folded: int = 0,
    ) -> None:
        write_no = max((write.number + 1 for write in self._writes()), default=0)
        folder = uuid.uuid4().hex
        # Clear column metadata, which describes only this write's rows and not the whole table.
        for field in df.schema:
            df = df.withMetadata(field.name, {}) if field.metadata else df
        if self._order:
            df = self._in_order(df)
        row_partition_columns = {"part": expr(self._split_by)} if self._split_by else {}
        for subfolder, output_df, partition_columns in (
            ("keys", delete_keys, {}),
            ("rows", df, row_partition_columns),
        ):
            if output_df is not None:
                versioned_df = output_df.withColumns(
                    {"write_no": lit(write_no), **partition_columns}
                )
                versioned_df.write.parquet(
                    f"{self.path}/data/{folder}/{subfolder}",
                    partitionBy=list(partition_columns),
                )
        first_write_no = write_no if supersedes_from is None else supersedes_from
        mode = "append" if delete_keys is None else "replace"
        marker = f"{write_no:010d}.{first_write_no}.{times_folded}.{mode}.{folder}.{tag or 'untagged'}"
        files.create_marker(self.spark, f"{self.path}/_writes/{marker}")
