"""Queries that apply ``event_revisions``, which contains scorer corrections and new games.

Tables are stored under ``output_dir``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.baselines import GameScorer, save_baselines
from courtform.jobs.event_table import EventTable
from courtform.jobs.refresh import PointsTable, ReportTable
from courtform.operators.revisions import IS_PRESENT, get_latest_revisions
from courtform.sources.scratch import create_scratch_folder
from courtform.sources.tables import read_event_log, read_table


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_revisions")


def revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, deletions and new games into the stored event table and return it."""
    event_table = EventTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/events"
    )
    event_table.create(read_event_log(spark, data_dir))
    event_table.merge(_read_revisions(spark, data_dir))
    return event_table.read()


def incremental_points_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored in-game performance points, recomputing only the revised games."""
    event_log = read_event_log(spark, data_dir)
    points_table = PointsTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/points"
    )
    points_table.create(event_log)
    points_table.refresh(event_log, _read_revisions(spark, data_dir))
    return points_table.read()


def consistency_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored consistency report, rescoring only the players in revised games."""
    event_log = read_event_log(spark, data_dir)
    report_table = ReportTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/report"
    )
    report_table.create(event_log)
    report_table.refresh(event_log, _read_revisions(spark, data_dir))
    return report_table.read()


def score_new_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the baselines once and score new games against them without refitting."""
    output_dir = output_dir or create_scratch_folder(spark)
    save_baselines(read_event_log(spark, data_dir), output_dir)
    scorer = GameScorer(spark, output_dir)
    new_games = scorer.only_new_games(_read_revisions(spark, data_dir))
    return scorer.score(get_latest_revisions(new_games).filter(IS_PRESENT))
