"""Queries that ingest season files or export features.

Output is written under ``output_dir``, which defaults to a new scratch directory. The ingestion
queries recreate their input files from the archive in ``season_lines``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from courtform.functions.numeric import sum_bpm
from courtform.functions.players import primary_player_id
from courtform.jobs.explore import open_seasons
from courtform.jobs.export import (
    BatchedExport,
    RangeExport,
    export_features,
    export_requested,
)
from courtform.jobs.ingest import SeasonStore
from courtform.jobs.report import analyse_files
from courtform.operators import parsing
from courtform.sources import season_files
from courtform.sources.feature_csv import read_features
from courtform.sources.scratch import create_scratch_folder
from courtform.sources.tables import read_event_log, read_table
from courtform.streaming.files import stream_season_files


def _prepare_season_files(spark: SparkSession, data_dir: str) -> str:
    folder = f"{create_scratch_folder(spark)}/delivery"
    season_files.unpack_archive(read_table(spark, data_dir, "season_lines"), folder)
    return folder


def season_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report layout errors, valid and rejected line counts, and rejection reasons per file."""
    lines = season_files.read_archive(read_table(spark, data_dir, "season_lines"))
    return parsing.build_file_reports(parsing.validate_lines(lines))


def season_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load season files with varying schemas into a single typed event table."""
    store = SeasonStore(spark, output_dir or create_scratch_folder(spark))
    store.load(_prepare_season_files(spark, data_dir))
    return store.read_events()


def unnumbered_season_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load season files without their event numbers and assign a deterministic event order."""
    store = SeasonStore(
        spark, output_dir or create_scratch_folder(spark), number_column=None
    )
    store.load(_prepare_season_files(spark, data_dir))
    return store.read_events()


def inferred_season_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each season file's schema and register their union as the ``season_files`` view."""
    return open_seasons(spark, _prepare_season_files(spark, data_dir)).types


def stream_season_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the season files as a stream and summarise the event table by season and game."""
    output_dir = create_scratch_folder(spark)
    stream_season_files(
        spark, _prepare_season_files(spark, data_dir), output_dir
    ).awaitTermination()
    return (
        SeasonStore(spark, output_dir)
        .read_events()
        .groupBy("season", "game_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("event_num").alias("n_events"),
            count_distinct(primary_player_id()).alias("n_players"),
            F.min("game_time").alias("first_time"),
            F.max("game_time").alias("last_time"),
        )
    )


def consistency_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the season files and store a consistency score for each player."""
    csv_folder = _prepare_season_files(spark, data_dir)
    return analyse_files(spark, csv_folder, output_dir or create_scratch_folder(spark))


def feature_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all players' features to CSV and read them back."""
    folder = f"{output_dir or create_scratch_folder(spark)}/features"
    export_features(read_event_log(spark, data_dir), folder, single_file)
    return read_features(spark, folder)


def named_player_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, wide: bool = True
) -> DataFrame:
    """Export features for the players in ``player_requests`` to CSV and read them back."""
    event_log = read_event_log(spark, data_dir)
    requests = read_table(spark, data_dir, "player_requests")
    return export_requested(
        event_log, requests, output_dir or create_scratch_folder(spark), wide=wide
    )


def directory_range_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_ranges: int = 2
) -> DataFrame:
    """Export features by row range of the player directory and summarise the output per slice."""
    export = RangeExport(
        read_event_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    )
    rows_per_range = export.directory.count() // n_ranges + 1
    export.prepare(0, n_ranges * rows_per_range)
    for range_index in range(n_ranges):
        export.run(range_index * rows_per_range, (range_index + 1) * rows_per_range)

    player_totals = read_features(spark, export.csv_folder).groupBy("player_id")
    player_totals = player_totals.agg(
        count("*").alias("n_rows"),
        sum_bpm(col("bpm_added")).alias("bpm_total"),
        F.max("r2p_ratio").alias("max_r2p_ratio"),
    )
    totals_by_first_row = (
        export.players()
        .join(player_totals, "player_id", "left")
        .drop("player_id", "slice_no")
    )
    return (
        export.directory.join(
            totals_by_first_row.withColumn("is_first", lit(True)), "row_pos", "left"
        )
        .groupBy("slice_no")
        .agg(
            F.min("row_pos").alias("first_row_pos"),
            F.max("row_pos").alias("last_row_pos"),
            count("is_first").alias("n_players"),
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            coalesce(sum_bpm(col("bpm_total")), lit(0.0)).alias("bpm_total"),
            F.max("max_r2p_ratio").alias("max_r2p_ratio"),
        )
    )


def feature_append_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export features to CSV, two batches per run, and summarise the output per player.

    Each run creates a new exporter that resumes from the output directory, until no batches remain.
    """
    event_log = read_event_log(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark)
    while True:
        export = BatchedExport(spark, output_dir)
        if not export.run(event_log, n_batches=3, stop_after=2):
            break
    return (
        read_features(spark, export.csv_folder)
        .groupBy("player_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("game_id").alias("n_games"),
            sum_bpm(col("bpm_added")).alias("bpm_total"),
            F.max("r2p_ratio").alias("max_r2p_ratio"),
        )
    )
