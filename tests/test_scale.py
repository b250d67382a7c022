"""Scalability checks on query plans: partitioning, skew handling and predicate pushdown."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from courtform import limits
from courtform.jobs import report
from courtform.operators import consistency, pooling, scoring, timeline
from courtform.operators.events import filter_to_games, sequenced_events
from courtform.operators.ordering import number_rows, with_offsets
from courtform.operators.scoring import career_games
from courtform.operators.skew import skew_safe_join, estimate_partition_count
from courtform.plans.consistency import consistency_by_name
from courtform.sources.scratch import pin
from courtform.sources.tables import read_event_log
from tests.compare import assert_same_rows
from tests.faults import configured
from tests.made_up import make_event, frame


def executed_plan(result: DataFrame) -> str:
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def windows_are_range_partitioned(result: DataFrame) -> bool:
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", executed_plan(result))
    return bool(windows) and all("range_no" in keys for keys in windows)


def make_skewed_df(spark, n_rows: int) -> DataFrame:
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
    return spark.range(0, n_rows, numPartitions=8).withColumn("key", key)


def test_report_plan_is_parallel_pruned_and_fits_each_model_once(spark, realistic):
    plan = executed_plan(consistency.report(read_event_log(spark, realistic.data_dir)))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython|play_text", plan
    )
    assert plan.count("ArrowEvalPython") == plan.count("FlatMapCoGroupsInArrow") == 1
    assert re.search(r"WindowGroupLimit .* 61, Partial", plan)


def test_long_careers_are_split_into_blocks_within_size_limit(
    spark, realistic, monkeypatch
):
    monkeypatch.setattr(limits, "CAREER_GAMES", 16)
    careers = career_games(read_event_log(spark, realistic.data_dir))
    blocks = careers.groupBy("player_id", "career_block").count().collect()
    assert max(block["count"] for block in blocks) == limits.CAREER_GAMES
    assert max(Counter(block.player_id for block in blocks).values()) > 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_splits_skewed_key_when_lookup_is_too_large_to_broadcast(
    spark, tight_limits, how
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_join_conf):
        joined_df = skew_safe_join(
            make_skewed_df(spark, 40_000), spark.range(100).toDF("key"), ["key"], how
        )
        plan = executed_plan(joined_df.groupBy("key").agg(F.sum("id")))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_shuffle_join_matches_int_and_long_keys(spark, tight_limits):
    int_keys_df = spark.range(5).select(col("id").cast("int"))
    assert skew_safe_join(int_keys_df, spark.range(3), ["id"]).count() == 3


def test_row_numbering_distributes_skewed_key_across_tasks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_offsets(
            make_skewed_df(spark, 4000), ["key"], ["id"], "number"
        )
    assert len(numbered_df.inputFiles()) == 8
    assert all(
        row.number == row.id // (100 if row.key else 2) for row in numbered_df.collect()
    )


def test_range_partition_count_scales_with_input_size(spark, monkeypatch):
    df = pin(make_skewed_df(spark, 4000))
    monkeypatch.setattr(limits, "PARTITION_BYTES", 1500)
    assert (
        len(with_offsets(df, ["key"], ["id"], "n").inputFiles())
        == estimate_partition_count(df)
        > 16
    )


def test_row_numbering_distributes_heavily_duplicated_row_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "RUN_ROWS", 64)
    lines_df = spark.range(30_000).selectExpr(
        "1 AS game", "IF(id % 3 = 0, 100, id % 5000) AS line"
    )
    numbered_df = number_rows(lines_df, ["game"], "number").withColumn(
        "task", spark_partition_id()
    )
    rows = numbered_df.collect()
    sorted_lines = sorted(row.line for row in lines_df.collect())
    assert sorted((row.number, row.line) for row in rows) == list(
        enumerate(sorted_lines)
    )
    assert (
        max(Counter(row.task for row in rows if row.line == 100).values()) < 10_000 / 4
    )


@pytest.mark.parametrize(
    "clock",
    ["id div 10", "IF(id = 32767, 1000000000000, id div 10)", "7L"],
    ids=["even", "one wild", "stuck"],
)
def test_oversized_game_is_sorted_across_tasks_for_any_game_time_distribution(
    spark, clock
):
    n_events = 2 * limits.GAME_ROWS
    log = pin(
        spark.range(n_events).selectExpr(
            "1 game_id", "id event_num", f"{clock} game_time"
        )
    )
    sparse_col = when(col("event_num") % 1000 == 0, col("event_num"))
    events = sequenced_events(log, previous={"last_thousand": sparse_col})
    rows = events.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < n_events / 4
    time_by_event = {row.event_num: row.game_time for row in rows}
    for row in rows:
        assert row.position == row.event_num + 1
        assert row.next_time == time_by_event.get(row.event_num + 1)
        assert row.last_thousand == (
            (row.event_num - 1) // 1000 * 1000 if row.event_num else None
        )


def test_player_events_in_oversized_game_are_pooled_in_chunks(spark, tight_limits):
    log = frame(spark, [make_event(1, n, n, lead=7, floor=[7]) for n in range(1500)])
    [career] = career_games(log).collect()
    assert career.n_parts == 1500 // limits.CAREER_ROWS
    rows = timeline.build_pooled_timeline(log).collect()
    assert sorted(row.total_play for row in rows) == [*range(1, 1500), 1499]


def test_stints_in_oversized_game_use_range_partitioned_windows(spark, tight_limits):
    # Alternate three seconds on the floor with two on the bench.
    rows = [
        make_event(1, n, n, lead=7, floor=[7 if n % 5 < 3 else 8]) for n in range(1000)
    ]
    stints = timeline.build_stints(frame(spark, rows))
    assert windows_are_range_partitioned(stints)
    play_stints = [
        (2 * n + 1, True, 5 * n, 5 * n + 3, 3, 2 if n else None) for n in range(200)
    ]
    rest_stints = [
        (2 * n + 2, False, 5 * n + 3, min(5 * n + 5, 999), 2, None) for n in range(200)
    ]
    actual = stints.drop("player_id", "game_id", "bpm_total").collect()
    assert sorted(map(tuple, actual)) == sorted(play_stints + rest_stints)


def test_request_on_large_log_materializes_its_games_first(
    spark, realistic, monkeypatch
):
    expected = realistic.run(consistency_by_name)
    monkeypatch.setattr(limits, "PARTITION_BYTES", 1)
    log_bytes = estimate_partition_count(read_event_log(spark, realistic.data_dir))
    monkeypatch.setattr(limits, "PARTITION_BYTES", log_bytes // 12)
    with mock.patch.object(report, "pin", wraps=pin) as pin_spy:
        assert_same_rows(consistency_by_name(spark, realistic.data_dir), expected)
    pin_spy.assert_called_once()


def test_partition_count_scales_with_input_bytes_when_not_configured(
    spark, realistic, monkeypatch
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    log = read_event_log(session, realistic.data_dir)
    assert estimate_partition_count(log) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(limits, "PARTITION_BYTES", 100)
    assert (
        estimate_partition_count(log.union(log))
        >= 2 * estimate_partition_count(log) - 1
        > 500
    )


def test_report_scans_event_log_three_times(spark, realistic):
    pin_spy = mock.Mock(wraps=pin)
    with mock.patch.object(scoring, "pin", pin_spy), mock.patch.object(
        pooling, "pin", pin_spy
    ):
        scores = consistency.report(read_event_log(spark, realistic.data_dir))
    plans = map(
        executed_plan, [scores, *(call.args[0] for call in pin_spy.call_args_list)]
    )
    assert (
        len(re.findall(r"FileScan parquet \[game_id#\d+L,event_num", "".join(plans)))
        == 3
    )


def test_old_game_among_recent_games_is_pushed_down_as_separate_range(spark, realistic):
    games = spark.range(10**6, 10**6 + 3000).union(spark.range(5, 6)).toDF("game_id")
    with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = executed_plan(
            filter_to_games(read_event_log(spark, realistic.data_dir), games)
        )
    assert "LessThanOrEqual(game_id,5)),And(GreaterThanOrEqual(game_id,1000000)" in plan


def test_small_game_set_is_pushed_down_without_join(spark, realistic):
    games = spark.range(3).toDF("game_id")
    plan = executed_plan(
        filter_to_games(read_event_log(spark, realistic.data_dir), games)
    )
    assert "PushedFilters: [In(game_id" in plan and "Join" not in plan
