"""The stored event table, into which revisions are merged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, when

from courtform.operators.events import (
    repartition_by_game,
    with_size_metadata,
    filter_to_games,
)
from courtform.operators.revisions import IS_PRESENT, get_latest_revisions
from courtform.operators.skew import skew_safe_join
from courtform.schema import EVENT_KEY, EVENT_TYPES, REVISION_TYPES
from courtform.sources.scratch import pin, scratch_scope
from courtform.sources.stored import StoredTable


class EventTable:
    """A table with one row per event, including the revision that last changed it.

    Deleted events are kept as tombstones so that an older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, order=EVENT_KEY)

    def create(self, log: DataFrame) -> None:
        """Seed the table with the deduplicated log. Once it exists, only revisions change it."""
        if self.table.exists:
            return
        null_revision_columns = {
            column: lit(None).cast(sql_type)
            for column, sql_type in REVISION_TYPES.items()
            if column not in EVENT_TYPES
        }
        row_num = row_number().over(Window.partitionBy(*EVENT_KEY).orderBy("game_time"))
        events = (
            repartition_by_game(with_size_metadata(log))
            .withColumn("copy_no", row_num)
            .filter("copy_no = 1")
        )
        self.table.overwrite(
            events.withColumns(null_revision_columns).select(*REVISION_TYPES)
        )

    @scratch_scope()
    def merge(self, revisions: DataFrame, tag: str = "") -> None:
        """Apply revisions as upserts and deletes. Only the revised events are written."""
        candidates = revisions.select(*REVISION_TYPES)
        if self.table.exists:
            stored_revisions = self.table.read().filter("revision_id IS NOT NULL")
            keys = revisions.select(*EVENT_KEY).distinct()
            matching_revisions = stored_revisions.join(
                keys, list(EVENT_KEY), "left_semi"
            )
            candidates = candidates.unionByName(matching_revisions)
        latest = pin(get_latest_revisions(candidates))
        self.table.replace(latest.select(*EVENT_KEY), latest, tag)

    def read(self) -> DataFrame:
        """Return the current events with their latest ``revision_id`` (null if never revised)."""
        return self.table.read().filter(IS_PRESENT).select(*EVENT_TYPES, "revision_id")

    def outcomes(self, original_log: DataFrame) -> DataFrame:
        """Classify the net change to each revised event relative to ``original_log``.

        Event columns hold the current values, or null if the event is deleted or absent.
        """
        revised = self.table.read().filter("revision_id IS NOT NULL")
        logged_keys = filter_to_games(original_log, revised).select(
            *EVENT_KEY, lit(True).alias("logged")
        )
        logged_keys = skew_safe_join(
            logged_keys, revised.select(*EVENT_KEY), EVENT_KEY, "left_semi"
        )
        is_present = expr(IS_PRESENT)
        was_logged = col("logged").isNotNull()
        outcome = (
            when(was_logged & is_present, "updated")
            .when(was_logged, "deleted")
            .when(is_present, "inserted")
            .otherwise("absent")
        )
        value_columns = [column for column in EVENT_TYPES if column not in EVENT_KEY]
        return revised.join(logged_keys.distinct(), list(EVENT_KEY), "left").select(
            *EVENT_KEY,
            "revision_id",
            outcome.alias("outcome"),
            *(when(is_present, col(column)).alias(column) for column in value_columns),
        )
