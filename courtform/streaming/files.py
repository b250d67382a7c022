"""Ingest season files as they land in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtform.jobs.ingest import SeasonStore
from courtform.sources import season_files
from courtform.streaming import batches


def stream_season_files(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
    number_column: str = season_files.EVENT_NUM_COLUMN,
    keep_unknown: bool = False,
) -> StreamingQuery:
    """Append each new file to the ``SeasonStore`` at ``output_dir``. Files must land atomically."""
    store = SeasonStore(spark, output_dir, number_column, keep_unknown)

    def ingest_batch(batch: DataFrame, tag: str) -> None:
        store.add(season_files.attach_headers(batch, csv_folder, number_column), tag)

    lines = season_files.stream_folder(spark, csv_folder, files_per_batch)
    return batches.start(lines, output_dir, ingest_batch, every)
