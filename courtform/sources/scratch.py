"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from courtform.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtform-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, kept until the application or scope ends."""
    folder = f"{_get_checkpoint_dir(spark)}/courtform-{uuid.uuid4().hex}"
    cleanup = files.create_temporary_folder(spark, folder)
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Intended for long-running applications. DataFrames built in the block must not be used after it.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def pin(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage like ``checkpoint()``. Parquet also gives downstream queries column
    pruning and accurate size statistics for join planning. To keep the table after a
    ``scratch_scope`` exits, pass a folder created by ``create_scratch_folder`` before that scope.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
