"""Incrementally update tables from a stream of scorer revisions, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtform.jobs.baselines import GameScorer
from courtform.jobs.event_table import EventTable
from courtform.operators.events import filter_to_games
from courtform.sources.scratch import pin
from courtform.sources.stored import StoredTable
from courtform.streaming import batches


def stream_revisions(
    revisions: DataFrame, event_table: EventTable, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of revisions into the event table, checkpointing under the table's path."""
    return batches.start(revisions, event_table.table.path, event_table.merge, every)


def stream_new_game_scores(
    revisions: DataFrame, scorer: GameScorer, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update the ``scores`` table with each new game's deviations from the stored baselines.

    Events for new games accumulate in the ``new_events`` table. Every game affected by a batch is
    fully rescored, so no stale scores remain.
    """
    new_events = EventTable(revisions.sparkSession, f"{output_dir}/new_events")
    scores = StoredTable(revisions.sparkSession, f"{output_dir}/scores")

    def rescore_games(batch: DataFrame, tag: str) -> None:
        new_game_revisions = pin(scorer.only_new_games(batch))
        new_events.merge(new_game_revisions, tag)
        affected_games = new_game_revisions.select("game_id").distinct()
        scores.replace(
            affected_games,
            scorer.score(filter_to_games(new_events.read(), affected_games)),
            tag,
        )

    return batches.start(revisions, output_dir, rescore_games, every)
