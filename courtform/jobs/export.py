"""Export features as CSV: in full, for requested players, in batches or by directory range."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from courtform.jobs.report import resolve_players
from courtform.operators import directory
from courtform.operators.points import build_points, detailed_points
from courtform.operators.skew import skew_safe_join
from courtform.settings import DEFAULT, Settings
from courtform.sources import files
from courtform.sources.feature_csv import (
    FEATURE_TYPES,
    WIDE_TYPES,
    read_features,
    write_features,
)
from courtform.sources.scratch import pin, create_scratch_folder, scratch_scope
from courtform.sources.stored import StoredTable, record_or_validate_settings


def features(
    log: DataFrame,
    settings: Settings = DEFAULT,
    players: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Return the points of ``players`` with names and totals, plus detail columns if ``wide``."""
    points = (detailed_points if wide else build_points)(log, settings, players)
    return directory.with_player_names(points, log).select(
        *(WIDE_TYPES if wide else FEATURE_TYPES)
    )


@scratch_scope()
def export_features(
    log: DataFrame,
    folder: str,
    single_file: bool = False,
    settings: Settings = DEFAULT,
    wide: bool = False,
) -> None:
    """Write all features to a new CSV folder."""
    types = WIDE_TYPES if wide else FEATURE_TYPES
    write_features(features(log, settings, wide=wide), folder, single_file, types)


@scratch_scope()
def export_requested(
    log: DataFrame,
    requests: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT,
    wide: bool = True,
) -> DataFrame:
    """Write the features of the players named in ``requests`` to ``features``, and read them back.

    Each player is written once, even if several requests match; the ``wide`` export includes the
    lowest matching ``request_id``. Unmatched names are written to the ``unresolved`` table.
    """
    resolved = resolve_players(directory.spellings(log), requests, output_dir)
    players = resolved.groupBy("player_id").agg(F.min("request_id").alias("request_id"))
    types = {"request_id": "bigint"} | WIDE_TYPES if wide else FEATURE_TYPES
    features_df = skew_safe_join(
        features(log, settings, players, wide), players, ["player_id"]
    )
    write_features(features_df, f"{output_dir}/features", types=types)
    return read_features(log.sparkSession, f"{output_dir}/features", types)


def _append_atomically(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write to a staging folder and rename it into place, so readers never see partial output."""
    staging_path = f"{output_dir}/unfinished/{uuid.uuid4().hex}"
    write_features(rows, staging_path)
    files.rename(rows.sparkSession, staging_path, f"{output_dir}/features/{name}")


class BatchedExport:
    """A resumable export that appends one batch of players at a time to ``csv_folder``.

    The first run computes the features, hashes players into batches and stores that plan, so all
    batches reflect the same log snapshot across restarts. A batch is complete once it appears in
    the folder. Resuming with different settings is an error.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.csv_folder = f"{output_dir}/features"
        self._output_dir = output_dir
        self._plan = StoredTable(spark, f"{output_dir}/plan")

    def finished_batches(self) -> set[int]:
        """Return the batch numbers already written to the folder."""
        names = files.list_names(self.spark, self.csv_folder)
        return {
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        }

    @scratch_scope()
    def run(
        self,
        log: DataFrame,
        n_batches: int = 4,
        stop_after: int | None = None,
        settings: Settings = DEFAULT,
    ) -> list[int]:
        """Append up to ``stop_after`` pending batches and return their batch numbers."""
        record_or_validate_settings(self.spark, self._plan.path, settings)
        if not self._plan.exists:
            batch = pmod(xxhash64("player_id"), lit(n_batches))
            batched_df = features(log, settings).withColumn("batch", batch)
            self._plan.overwrite(batched_df.sortWithinPartitions("batch"))
        plan = self._plan.read()
        last_batch = plan.agg(coalesce(F.max("batch"), lit(0))).first()[0]
        pending = sorted(set(range(last_batch + 1)) - self.finished_batches())[
            :stop_after
        ]
        for batch_no in pending:
            _append_atomically(
                plan.filter(col("batch") == batch_no),
                self._output_dir,
                f"batch={batch_no}",
            )
        return pending


class RangeExport:
    """An export that appends one range of the player directory at a time to ``csv_folder``.

    A player belongs to the range containing their first row, and is written with all their games.
    The directory is numbered and stored once. Ranges may repeat, overlap or run in any order:
    players already exported are skipped. Adding a range with different settings is an error.
    """

    def __init__(self, log: DataFrame, output_dir: str, settings: Settings = DEFAULT):
        self.csv_folder = f"{output_dir}/features"
        self._log = log
        self._output_dir = output_dir
        self._settings = settings
        directory_table = StoredTable(log.sparkSession, f"{output_dir}/directory")
        record_or_validate_settings(log.sparkSession, directory_table.path, settings)
        if not directory_table.exists:
            with scratch_scope():
                directory_table.overwrite(directory.slice_directory(log))
        self.directory = directory_table.read()
        self._prepared_range = range(0)
        self._prepared = None

    def finished_ranges(self) -> list[range]:
        """Return the ``row_pos`` ranges already written to the folder."""
        names = files.list_names(self._log.sparkSession, self.csv_folder)
        return [
            range(*map(int, name.split("-")[1:]))
            for name in names
            if name.startswith("rows-")
        ]

    def players(self) -> DataFrame:
        """Return each ``player_id`` with the ``row_pos`` and ``slice_no`` of its first row."""
        min_exprs = (F.min(column).alias(column) for column in ("row_pos", "slice_no"))
        return self.directory.groupBy("player_id").agg(*min_exprs)

    def prepare(self, start: int, stop: int) -> None:
        """Precompute the features for ``[start, stop)`` so that its subranges can reuse them.

        Players in different ranges share games, which each range would otherwise reprocess.
        """
        folder = create_scratch_folder(self._log.sparkSession)
        with scratch_scope():
            features_df = features(
                self._log, self._settings, self._pending(start, stop)
            )
            self._prepared_range, self._prepared = range(start, stop), pin(
                features_df, folder
            )

    @scratch_scope()
    def run(self, start: int, stop: int) -> None:
        """Export the players whose first row is in ``[start, stop)``."""
        if not 0 <= start < stop:
            raise ValueError("a range starts at 0 or later, and before it stops")
        if range(start, stop) in self.finished_ranges():
            return
        players = self._pending(start, stop)
        if start in self._prepared_range and stop - 1 in self._prepared_range:
            features_df = skew_safe_join(
                self._prepared, players, ["player_id"], "left_semi"
            )
        else:
            features_df = features(self._log, self._settings, players)
        _append_atomically(features_df, self._output_dir, f"rows-{start}-{stop}")

    def _pending(self, start: int, stop: int) -> DataFrame:
        """Return the players in ``[start, stop)`` who have not been exported yet."""
        row_pos = col("row_pos")
        players = self.players().filter(row_pos.between(start, stop - 1))
        for finished in self.finished_ranges():
            if finished.start < stop and start < finished.stop:
                players = players.filter(
                    ~row_pos.between(finished.start, finished.stop - 1)
                )
        return players.select("player_id")
