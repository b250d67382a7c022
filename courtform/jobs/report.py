"""Publish consistency reports, from an event log or directly from season files."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.ingest import SeasonStore
from courtform.jobs.player_index import PlayerIndex
from courtform.operators import consistency, directory, parsing
from courtform.operators.points import build_points
from courtform.operators.scoring import career_games
from courtform.operators.skew import Lookup, estimate_partition_count
from courtform.settings import DEFAULT, Settings
from courtform.sources.scratch import pin, scratch_scope
from courtform.sources.season_files import EVENT_NUM_COLUMN
from courtform.sources.stored import StoredTable, compute_write_tag
from courtform.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.overwrite(rows)
    return table.read()


def resolve_players(
    spellings: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Return matched requests with their player ids; write the rest to the ``unresolved`` table."""
    unresolved = Lookup(
        directory.resolve_player_ids(spellings, requests), [], where="player_id IS NULL"
    )
    path = f"{output_dir}/unresolved"
    StoredTable(requests.sparkSession, path).overwrite(
        unresolved.table.drop("player_id")
    )
    if not unresolved.is_empty:
        logger.warning("Some requested names match no player; see %s", path)
    return unresolved.pinned.filter("player_id IS NOT NULL")


def build_requests(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame with one request per name, numbered from 1."""
    return spark.createDataFrame(
        list(enumerate(names, start=1)), SCHEMAS["player_requests"]
    )


@scratch_scope()
def publish_report(
    log: DataFrame, output_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Score every player, write the scores to the ``report`` table and return it."""
    return publish_table(consistency.report(log, settings), f"{output_dir}/report")


@scratch_scope()
def publish_requested(
    log: DataFrame,
    requests: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT,
    index: PlayerIndex | None = None,
) -> DataFrame:
    """Like ``publish_report``, with one row per request and player matching its ``player_name``.

    Names are resolved to players and then to games before any aggregation, and only those games
    are read in full. With an ``index`` of the log, neither lookup needs to scan the log.
    """
    spellings = index.names.read() if index else directory.spellings(log)
    resolved = resolve_players(spellings, requests, output_dir)
    log = directory.filter_to_player_games(log, resolved, index and index.games.read())
    if estimate_partition_count(log) > estimate_partition_count(resolved):
        # Shuffles are sized from their input files, so materialise just these games first.
        log = pin(log.drop("play_text"))
    careers = career_games(log, settings.net_free_throws, resolved)
    scores = consistency.compute_career_scores(log, careers, settings)
    report_df = resolved.join(scores, "player_id").select(
        "request_id", *consistency.REPORT_COLUMNS
    )
    return publish_table(report_df, f"{output_dir}/report")


@scratch_scope()
def analyse_files(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str,
    names: Sequence[str] | None = None,
    settings: Settings = DEFAULT,
    number_column: str | None = EVENT_NUM_COLUMN,
) -> DataFrame:
    """Run the full analysis on season files, for all players or only those in ``names``.

    Writes these tables under ``output_dir``, and returns the last:

    - ``lines``: the events and the quarantine of a ``SeasonStore`` with this ``number_column``.
    - ``conflicts``: events with conflicting versions, all of which are excluded.
    - ``unresolved``: the unmatched names, if names were given.
    - ``points``: the performance points.
    - ``centres``: the clusters of each baseline and compared game, with the game's deviation.
    - ``report``: each player's score.

    Every table is tagged with a fingerprint of its inputs. A rerun resumes at the first table that
    is missing or was built from different files, names or settings.
    """
    store = SeasonStore(spark, output_dir, number_column)
    files_tag = store.load(csv_folder)
    requested_names = None if names is None else sorted(set(names))
    run_tag = compute_write_tag(files_tag, requested_names, settings)

    def run_stage(name: str, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{name}")
        if not table.is_at(tag):
            table.overwrite(build(), tag)
        return table.read()

    events = store.read_events()
    conflicts = run_stage(
        "conflicts", files_tag, lambda: parsing.find_conflicting_events(events)
    )
    log = parsing.drop_conflicts(events, conflicts)

    def build_requested_points() -> DataFrame:
        if requested_names is None:
            return build_points(log, settings)
        requests = build_requests(spark, requested_names).drop("request_id")
        resolved = resolve_players(directory.spellings(log), requests, output_dir)
        return build_points(log, settings, resolved)

    points = run_stage("points", run_tag, build_requested_points)
    centres = run_stage(
        "centres", run_tag, lambda: consistency.compare_fits(points, settings)
    )
    display_names = directory.get_player_names(log)
    return run_stage(
        "report", run_tag, lambda: consistency.build_report(centres, display_names)
    )
