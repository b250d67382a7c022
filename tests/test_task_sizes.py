"""Limits on shuffle volume and per-task data size."""

import re
from collections.abc import Callable
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from courtform import limits
from courtform.jobs import export
from courtform.jobs.event_table import EventTable
from courtform.operators import consistency, events, plus_minus, possessions, timeline
from courtform.plans import files, live
from courtform.plans.files_sql import DIRECTORY_RANGE_EXPORT
from courtform.plans.live_sql import STREAM_REVISION_UPSERT
from courtform.plans.points_sql import IN_GAME_POINTS, PLAYER_TIMELINE
from courtform.plans.totals_sql import POSSESSION_BPM
from courtform.sources.tables import read_event_log, read_table
from tests.compare import assert_same_rows, run_sql
from tests.faults import configured
from tests.made_up import make_event, frame, write_messy_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the synthetic messy tables for use with the default limits."""
    folder = tmp_path_factory.mktemp("ordinary")
    write_messy_tables(folder)
    return str(folder)


@pytest.fixture
def log(spark, data_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield read_event_log(spark, data_dir)


def get_shuffle_columns(job: Callable[[], DataFrame]) -> list[set[str]]:
    """Return the columns of each shuffle planned for the job's result and its Parquet writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def walk_plan(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk_plan(node.initialPlan())
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        for index in range(node.children().size()):
            walk_plan(node.children().apply(index))

    def record_shuffles_and_write(writer, *args, **kwargs) -> None:
        walk_plan(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_shuffles_and_write):
        walk_plan(job()._jdf.queryExecution().executedPlan())
    return shuffles


def test_timeline_is_exploded_only_after_last_shuffle(log, data_dir):
    shuffles = get_shuffle_columns(lambda: timeline.build_pooled_timeline(log))
    assert not [
        columns for columns in shuffles if {"player_id", "event_num"} <= columns
    ]
    assert_same_rows(
        timeline.build_pooled_timeline(log), run_sql(PLAYER_TIMELINE, data_dir)
    )


def test_timeline_preserves_extreme_event_numbers(spark):
    num_time_pairs = [(2**63 - 1, -5), (-(2**63), 0), (0, 2**40)]
    timeline_df = timeline.build_pooled_timeline(
        frame(spark, [make_event(1, *pair, lead=7) for pair in num_time_pairs])
    )
    assert sorted(timeline_df.select("event_num", "game_time").collect()) == sorted(
        num_time_pairs
    )


def test_report_shuffles_lineups_and_credits_once_and_compresses_game_times(log):
    shuffles = get_shuffle_columns(lambda: consistency.report(log))
    assert sum("home_player_id_1" in columns for columns in shuffles) == 1
    assert sum(bool({"assist_player_id", "ast"} & columns) for columns in shuffles) == 1
    assert not [columns for columns in shuffles if {"on_floor", "game_time"} <= columns]


def test_possessions_are_identified_and_counted_with_one_shuffle(log, data_dir):
    shuffles = get_shuffle_columns(
        lambda: possessions.compute_value_per_possession(log)
    )
    assert (
        sum(bool({"home_player_id_1", "possession"} & columns) for columns in shuffles)
        == 1
    )
    assert_same_rows(
        possessions.compute_value_per_possession(log), run_sql(POSSESSION_BPM, data_dir)
    )


def test_adjusted_rating_iterations_do_not_shuffle_matchups(spark):
    rows = [
        make_event(1, n, 60 * n, floor=range(n, n + 10), scoremargin=str(n * n))
        for n in range(4)
    ]
    shuffles = get_shuffle_columns(
        lambda: plus_minus.compute_adjusted_ratings(frame(spark, rows))
    )
    assert shuffles and not [columns for columns in shuffles if "meeting" in columns]


def max_events_per_file(folder) -> int:
    """Return the maximum events per file, ignoring duplicates as range partitioning can't split them."""
    arrow_tables = map(pq.read_table, folder.glob("data/*/rows/*.parquet"))
    return max(
        len(table.group_by(["game_id", "event_num"]).aggregate([]))
        for table in arrow_tables
    )


def test_large_event_batch_is_sorted_in_small_range_partitions(
    spark, log, data_dir, tmp_path
):
    with mock.patch.object(limits, "TASK_ROWS", log.count() // 20):
        points = live.stream_in_game_points(spark, data_dir, str(tmp_path))
        assert max_events_per_file(tmp_path / "seen") < 2 * limits.TASK_ROWS
    assert_same_rows(points, run_sql(IN_GAME_POINTS, data_dir))


def sorts_or_aggregates_before_shuffle(df: DataFrame) -> bool:
    """Return whether the scan stage sorts or aggregates the log before the first shuffle."""
    scan_stage = (
        df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    )
    return bool(re.search("Sort|Aggregate", scan_stage))


def test_event_table_initial_load_does_not_sort_input_splits(spark, log, tmp_path):
    event_table = EventTable(spark, str(tmp_path))
    with mock.patch.object(
        event_table.table, "overwrite", wraps=event_table.table.overwrite
    ) as overwrite_spy:
        event_table.create(log)
    assert not sorts_or_aggregates_before_shuffle(overwrite_spy.call_args.args[0])
    assert_same_rows(event_table.read().drop("revision_id"), log.distinct())


def test_streaming_revision_upsert_writes_small_range_partitions(
    spark, log, data_dir, tmp_path
):
    with mock.patch.object(limits, "TASK_ROWS", log.count() // 20):
        outcomes = live.stream_revision_upsert(spark, data_dir, str(tmp_path))
        assert max_events_per_file(tmp_path / "events") < 2 * limits.TASK_ROWS
    assert_same_rows(outcomes, run_sql(STREAM_REVISION_UPSERT, data_dir))


def test_range_export_computes_features_once_for_all_ranges(spark, data_dir):
    with mock.patch.object(export, "features", wraps=export.features) as features_spy:
        slices = files.directory_range_export(spark, data_dir, n_ranges=3)
    features_spy.assert_called_once()
    assert_same_rows(slices, run_sql(DIRECTORY_RANGE_EXPORT, data_dir))


def test_participants_partition_count_scales_with_log_size(log, monkeypatch):
    monkeypatch.setattr(limits, "TASK_ROWS", log.count() // 20)
    participants_df = events.get_event_participants(log)
    assert not sorts_or_aggregates_before_shuffle(participants_df)
    assert participants_df.rdd.getNumPartitions() > 16
    assert (
        participants_df.count() == log.select("game_id", "event_num").distinct().count()
    )
