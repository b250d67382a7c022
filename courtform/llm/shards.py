"""Scatter-gather search: run queries against every shard of an index and merge the top results.

The index is shuffled once, regardless of the number of queries. Each task loads one shard at a time
and streams the queries against it, so neither side is broadcast or held entirely in memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, row_number, sequence, struct

from courtform.llm.arrays import iter_groups
from courtform.llm.layout import task_count
from courtform.operators.skew import skew_safe_join

Searcher = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def query_all_shards(
    entries: DataFrame,
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    open_shard: Callable[[pa.RecordBatch], Searcher],
    schema: str,
) -> DataFrame:
    """Run all ``queries`` against every shard and return the combined results.

    Args:
        entries: Index rows, each with a ``shard`` id. Consecutive ids are assigned to different
            tasks.
        shards: One row per ``shard``, ``n_shards`` in total.
        open_shard: Takes a shard's entries and returns a function that maps a batch of queries to
            result rows matching ``schema``.
    """
    # Fan out in two stages so that no single task replicates a query for every shard.
    n_relays = _merge_fan_in(n_shards)
    relay_queries = queries.select(
        struct("*").alias("question"),
        explode(sequence(lit(0), lit(n_relays - 1))).alias("relay"),
    )
    shard_relays = shards.select(
        "shard", pmod(F.hash("shard"), lit(n_relays)).alias("relay")
    )
    n_tasks = task_count(entries.sparkSession, n_shards, 1)
    relay_queries = relay_queries.repartition(n_tasks, "relay", F.hash("question"))
    shard_queries = skew_safe_join(relay_queries, shard_relays, ["relay"]).drop("relay")
    return (
        entries.select("shard", struct(*entries.drop("shard").columns).alias("entry"))
        .unionByName(shard_queries, allowMissingColumns=True)
        .withColumn("is_question", col("entry").isNull())
        .repartitionById(n_tasks, pmod("shard", lit(n_tasks)).cast("int"))
        .sortWithinPartitions("shard", "is_question")
        .mapInArrow(partial(_search_task, open_shard=open_shard), schema)
    )


def merge_top_k(
    results: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    k: int,
    n_shards: int,
) -> DataFrame:
    """Return the top ``k`` results per ``key`` according to ``order_by``, with a 1-based ``rank``.

    Salted groups are ranked first, so that no task receives a key's results from all shards.
    """
    salt = pmod(F.hash(*results.columns), lit(_merge_fan_in(n_shards)))
    for partition_cols in ([key, salt], [key]):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        results = results.withColumn("rank", rank).filter(col("rank") <= k)
    return results


def _merge_fan_in(n_shards: int) -> int:
    return math.isqrt(n_shards) + 1


def _search_task(
    batches: Iterable[pa.RecordBatch], open_shard: Callable[[pa.RecordBatch], Searcher]
) -> Iterator[pa.RecordBatch]:
    loaded_shard, searcher = None, None
    for (shard, is_query), group in iter_groups(batches, ["shard", "is_question"]):
        struct_col = "question" if is_query else "entry"
        unpacked_batches = (
            pa.RecordBatch.from_struct_array(batch[struct_col]) for batch in group
        )
        if not is_query:
            loaded_shard = shard
            searcher = open_shard(pa.concat_batches(list(unpacked_batches)))
        elif shard == loaded_shard:
            for queries in unpacked_batches:
                yield from searcher(queries)
