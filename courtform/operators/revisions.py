"""Apply the scorers' revisions to the event log.

A revision either upserts an event's full row or deletes the event. The most recently issued
revision of each event applies, regardless of arrival order. Ties go to the highest revision ID.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from courtform.operators.skew import splittable_join
from courtform.schema import EVENT_KEY, EVENT_TYPES

IS_PRESENT = "change_type IS DISTINCT FROM 'delete'"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per event. Superseded ones are also pruned before the shuffle."""
    event_window = Window.partitionBy(*EVENT_KEY)
    latest_first = event_window.orderBy(desc("issued_at"), desc("revision_id"))
    ranked = revisions.withColumn("place", row_number().over(latest_first))
    return ranked.filter("place = 1").drop("place")


def apply_revisions_to_log(log: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the log with the latest upserts and deletes applied."""
    revised_keys = revisions.select(*EVENT_KEY).distinct()
    unchanged_events = splittable_join(log, revised_keys, EVENT_KEY, "left_anti")
    return unchanged_events.unionByName(
        get_latest_revisions(revisions).filter(IS_PRESENT).select(*EVENT_TYPES)
    )
