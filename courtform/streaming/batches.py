"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtform.sources.scratch import scratch_scope


def start(
    stream: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch, tag)`` for each micro-batch, checkpointing under ``output_dir``.

    On restart, Spark replays the unfinished batch with the same tag. Stored tables skip a write
    whose tag matches their latest commit, so only the remaining writes are applied. Tags include
    the query ID because batch IDs restart from 0 if the checkpoint is lost.

    ``every`` is the trigger interval, such as ``"30 seconds"``. If set, the query keeps running.
    Otherwise it processes the available data and stops.
    """
    query_id = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch, f"{query_id.result()}-batch-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/progress")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query
