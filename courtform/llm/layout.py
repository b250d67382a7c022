"""Shared helpers for corpus jobs: materialisation, task counts and document keys."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from courtform.sources.scratch import pin

DOC_KEY = ["id", "variant"]
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``df`` with ``pin`` and let Spark delete its shuffle files immediately.

    The files are never read again, but would stay on executors until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return pin(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to process ``total_size``.

    The minimum is the configured shuffle partition count, or the default parallelism if unset.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        math.ceil(total_size / size_per_task),
        int(shuffle_partitions or spark.sparkContext.defaultParallelism),
    )


def text_bytes() -> Column:
    """Return an aggregate expression for the total size of ``text`` in bytes."""
    return coalesce(F.sum(octet_length("text")), lit(0))


def key_columns(*content_cols: str) -> list[Column]:
    """Build the ``DOC_KEY`` columns, which are non-null and sort like ``doc_id`` with nulls last.

    Rows with a duplicate or null id are distinguished by a hash of ``content_cols``.
    """
    values = [col(f"`{name.replace('`', '``')}`") for name in content_cols]
    null_flags = [value.isNull() for value in (col("doc_id"), *values)]
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("id"),
        xxhash64(*null_flags, *(value.cast("string") for value in values)).alias(
            "variant"
        ),
    ]


def keyed_rows(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Select ``DOC_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(*content_cols), struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``DOC_KEY``. After a join on that key, this needs no shuffle or sort."""
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(lit(0)))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
