"""Scan pruning when reading a subset of games from a stored table."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame

from courtform import limits
from courtform.operators.events import filter_to_games
from courtform.schema import EVENT_KEY
from courtform.sources.stored import StoredTable

GAMES, EVENTS, FILES = 1600, 50, 16


def count_scanned_rows(executed_df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans, before any filter or join."""
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@pytest.mark.parametrize(
    ("n_recent", "filter_games"),
    [(3, 100), (30, 100), (30, 8)],
    ids=["few", "listed", "joined"],
)
def test_scan_skips_games_between_late_event_and_recent_games(
    spark, tmp_path, n_recent, filter_games
):
    # Disable AQE, which would hide the scan nodes inside query stages.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", FILES)
    history = session.range(GAMES * EVENTS)
    table = StoredTable(session, str(tmp_path / "seen"), order=EVENT_KEY)
    table.append(
        history.selectExpr(f"id % {GAMES} AS game_id", f"id div {GAMES} AS event_num")
    )

    affected_games = (
        session.range(GAMES - n_recent, GAMES)
        .union(session.range(7, 8))
        .toDF("game_id")
    )
    with mock.patch.object(limits, "FILTER_GAMES", filter_games):
        filtered_df = filter_to_games(table.read(), affected_games)

    n_expected = (n_recent + 1) * EVENTS
    assert len(filtered_df.collect()) == n_expected
    assert n_expected <= count_scanned_rows(filtered_df) <= 3 * GAMES * EVENTS / FILES
