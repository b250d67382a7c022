"""Incrementally update result tables from an event stream.

Events may be out of order, duplicated or arbitrarily late. Any watermark could lose data, so none
is set and no events are dropped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtform.operators import box_scores, timeline
from courtform.operators.events import filter_to_games
from courtform.operators.points import build_points
from courtform.schema import CREDIT_SOURCES, EVENT_KEY, LINEUP
from courtform.settings import IN_GAME
from courtform.sources.scratch import pin
from courtform.sources.stored import StoredTable
from courtform.streaming import batches

_ON_COURT_SOURCE_COLUMNS = ("player1_id", "player1_name", *LINEUP)


def _recompute_affected_games(
    events: DataFrame,
    columns: tuple[str, ...],
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    table_name: str,
    every: str | None,
) -> StreamingQuery:
    """Maintain ``table_name`` as the result of a per-game ``transform`` over all events so far.

    A late event can affect everything after it in its game, so each batch is appended to the
    ``seen`` table and the affected games are recomputed from it. Keeping the history in Parquet
    avoids unbounded state store growth, and range partitioning lets a batch skip other games.
    """
    event_history = StoredTable(
        events.sparkSession, f"{output_dir}/seen", order=EVENT_KEY
    )
    results = StoredTable(events.sparkSession, f"{output_dir}/{table_name}")

    def process_batch(batch: DataFrame, tag: str) -> None:
        event_history.append(batch, tag)
        affected_games = pin(batch.select("game_id").distinct())
        results.replace(
            affected_games,
            transform(filter_to_games(event_history.read(), affected_games)),
            tag,
        )

    projected_events = events.select(*EVENT_KEY, "game_time", *columns)
    return batches.start(projected_events, output_dir, process_batch, every)


def follow_box_scores(
    events: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``box_scores`` table."""
    transform = box_scores.box_scores
    return _recompute_affected_games(
        events, CREDIT_SOURCES, transform, output_dir, "box_scores", every
    )


def stream_rest_and_play(
    events: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``rest_play`` table of totals and ratios per player and game."""
    transform = timeline.game_totals
    return _recompute_affected_games(
        events, _ON_COURT_SOURCE_COLUMNS, transform, output_dir, "rest_play", every
    )


def stream_points(
    events: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``points`` table of within-game performance points."""
    columns = (*_ON_COURT_SOURCE_COLUMNS, *CREDIT_SOURCES)
    transform = partial(build_points, settings=IN_GAME)
    return _recompute_affected_games(
        events, columns, transform, output_dir, "points", every
    )
