"""Stored tables, scratch space and the CSV export."""

import csv
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name

from courtform.jobs.baselines import save_baselines
from courtform.jobs.export import BatchedExport, RangeExport
from courtform.jobs.refresh import PointsTable, ReportTable
from courtform.plans.files import feature_export
from courtform.settings import IN_GAME, Settings, Weights
from courtform.sources import files
from courtform.sources.feature_csv import FEATURE_TYPES, read_features
from courtform.sources.scratch import create_scratch_folder, scratch_scope
from courtform.sources.stored import StoredTable
from courtform.sources.tables import read_event_log
from tests.compare import assert_same_rows
from tests.faults import configured, stop_before_writing
from tests.made_up import make_event, frame


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/words")


def words(spark, *rows):
    return spark.createDataFrame(rows, "key int, word string")


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(table.read().collect())


def test_replace_removes_only_earlier_rows_with_matching_keys(spark, table):
    table.overwrite(words(spark, (1, "old"), (1, "older"), (2, "gone"), (3, "kept")))
    snapshot_df = table.read()
    table.replace(
        words(spark, (1, ""), (2, ""), (4, "")).select("key"), words(spark, (1, "new"))
    )
    table.append(words(spark, (2, "back")))
    assert read_sorted_rows(table) == [(1, "new"), (2, "back"), (3, "kept")]
    assert snapshot_df.count() == 4


def test_tagged_append_is_atomic_and_idempotent(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(words(spark, (1, "one")), tag="first")
    with stop_before_writing("words"):
        table.append(words(spark, (2, "two")), tag="second")
    assert read_sorted_rows(table) == [(1, "one")]
    table.append(words(spark, (2, "two")), tag="second")
    table.append(words(spark, (2, "two")), tag="second")
    assert read_sorted_rows(table) == [(1, "one"), (2, "two")]


def test_compaction_preserves_rows_tag_and_old_folders(spark, table):
    table.overwrite(words(spark, (1, "old"), (2, "kept")))
    table.replace(words(spark, (1, "")).select("key"), words(spark), tag="last")
    table.compact()
    assert read_sorted_rows(table) == [(2, "kept")] and table.is_at("last")
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_auto_compaction_preserves_table_contents(spark, table, tight_limits):
    expected = {key: "first" for key in range(6)}
    table.overwrite(words(spark, *expected.items()))
    for step, key in enumerate([0, 1, 0, 2, 7, 7, 3, 1]):
        expected.pop(key, None)
        new_rows = [] if step % 3 == 0 else [(key, f"step {step}")]
        expected.update(new_rows)
        table.replace(
            words(spark, (key, "")).select("key"),
            words(spark, *new_rows),
            f"tag.{step}",
        )
        assert read_sorted_rows(table) == sorted(expected.items()) and table.is_at(
            f"tag.{step}"
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_ordered_table_keeps_each_key_in_one_file_after_compaction(
    spark, tmp_path, tight_limits
):
    table = StoredTable(spark, f"{tmp_path}/ordered", order=["key"])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.overwrite(words(spark))
        for word in ("early", "late"):
            table.append(words(spark, *((key * 37 % 100, word) for key in range(100))))
    key_files = (
        table.read().select("key", input_file_name().alias("file")).distinct().collect()
    )
    assert len(key_files) == 100 and len({row.file for row in key_files}) == 8


@pytest.mark.parametrize(
    "use",
    [
        save_baselines,
        lambda log, folder, settings: ReportTable(log.sparkSession, folder, settings),
        lambda log, folder, settings: PointsTable(log.sparkSession, folder, settings),
        lambda log, path, settings: BatchedExport(log.sparkSession, path).run(
            log, 1, 0, settings
        ),
        RangeExport,
    ],
    ids=["baselines", "report", "points", "batches", "ranges"],
)
def test_existing_store_rejects_mismatched_settings(spark, tmp_path, use):
    log = frame(spark, [make_event(1, 1, 0, lead=7, rebound_player_id=7)])
    use(log, str(tmp_path), IN_GAME)
    use(log, str(tmp_path), IN_GAME)
    with pytest.raises(ValueError, match="other settings"):
        use(log, str(tmp_path), Settings(scope="game", weights=Weights(pts=1.0)))


def test_repeated_or_overlapping_range_exports_write_no_duplicates(spark, tmp_path):
    rows = [
        make_event(game, n, 0, lead=n, rebound_player_id=n)
        for game in (1, 2)
        for n in range(4)
    ]
    export = RangeExport(frame(spark, rows), str(tmp_path), IN_GAME)
    export.run(3, 5)
    assert [
        row.player_id for row in read_features(spark, export.csv_folder).collect()
    ] == [2, 2]
    export.run(3, 5)
    export.run(0, 99)
    assert read_features(spark, export.csv_folder).count() == len(rows)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
    names = files.list_names(spark, unscoped_folder.rpartition("/")[0])
    assert Path(unscoped_folder).name in names and Path(scoped_folder).name not in names


def test_scratch_folder_is_created_under_session_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = "hdfs:///shared/"
    with mock.patch.object(files, "create_temporary_folder"):
        assert create_scratch_folder(session).startswith("hdfs:///shared/courtform-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)


def test_single_file_export_is_plain_csv_with_the_same_rows(spark, messy, tmp_path):
    expected = messy.run(feature_export)
    exported = feature_export(spark, messy.data_dir, str(tmp_path), single_file=True)
    assert_same_rows(exported, expected, tolerance=0)
    [path] = tmp_path.glob("features/*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == list(FEATURE_TYPES)
    assert sorted(row[3] for row in records) == sorted(
        row["player_name"] for row in expected
    )


def test_batched_export_resumes_after_mid_batch_failure(spark, messy, tmp_path):
    log = read_event_log(spark, messy.data_dir)
    export = BatchedExport(spark, str(tmp_path))
    assert export.run(log, n_batches=3, stop_after=1) == [0]
    first_batch_count = read_features(spark, export.csv_folder).count()
    with mock.patch.object(files, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        export.run(log, n_batches=3)
    assert read_features(spark, export.csv_folder).count() == first_batch_count

    assert BatchedExport(spark, str(tmp_path)).run(log, n_batches=5) == [1, 2]
    assert export.run(log) == []
    assert_same_rows(
        read_features(spark, export.csv_folder), messy.run(feature_export), 0
    )
