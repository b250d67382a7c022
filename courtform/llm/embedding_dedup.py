"""Near-duplicate embedding detection: retrieve by learned binary codes, verify by exact cosine.

Exact duplicates are collapsed first. Each distinct vector is then assigned to one bucket in every
table of a multi-index, keyed by a substring of its code. Pairs in a bucket whose full codes are
within the Hamming radius are reranked by exact cosine similarity, in the first table where they
collide. The original vectors are joined in for these candidates only.

Large buckets are split into blocks, and each *tile* (a pair of blocks) is a unit of work. Instead
of emitting pairs, a tile emits one row per member, with its link count and one connected member.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import astuple
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from courtform.llm import limits
from courtform.llm.arrays import to_list_array, is_group_start, rebatch_by_group
from courtform.llm.components import find_component_roots, with_component_min
from courtform.llm.layout import materialise, task_count
from courtform.llm.quantiser import RecallTarget, Quantiser
from courtform.llm.vectors import is_finite_nonzero, to_unit_matrix
from courtform.operators.skew import splittable_join

_BUCKET_KEY = ["size", "table_no", "label", "substring"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]
_SCAN_BATCH_ROWS = 96
_VECTORS_PER_TASK = 100_000


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 8192,
    seed: int = 1,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Args:
        embeddings: ``vec_id``, ``embedding`` and ``label``. Other columns are ignored.
        recall: Target recall for pairs at exactly ``min_cosine``, used to size the hash tables.
            More similar pairs have higher recall, and pairs below the threshold are never linked.
        sample_rows: Number of vectors sampled to train the quantiser for each embedding dimension.
            All vectors are still encoded and compared in full.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is the row's own).

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are treated
    like any other exact duplicates. Null ids are ignored when choosing the smallest id. Empty input
    produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and sample_rows > 0):
        raise ValueError(
            "min_cosine must lie in (0, 1] and recall in (0, 1), with a sample"
        )
    hash_cols = [
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    ]
    is_valid = col("label").isNotNull() & is_finite_nonzero("embedding")
    hashed = embeddings.select(
        col("vec_id").cast("bigint"),
        col("label").cast("string"),
        "embedding",
        when(is_valid, struct(*hash_cols)).alias("digest"),
    )
    distinct_vectors = materialise(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("value"))
        .withColumns({"node": monotonically_increasing_id(), "size": size("embedding")})
    )
    links = materialise(
        _find_neighbours(distinct_vectors, min_cosine, recall, sample_rows, seed)
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_min(distinct_vectors, links).join(
        link_counts, "node", "left"
    )

    ids = hashed.select("vec_id", "digest")
    component_id = coalesce("smallest", "vec_id")
    return splittable_join(ids, components, ["digest"], "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_neighbours(
    distinct_vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    seed: int,
) -> DataFrame:
    """Return a row per tile and linked ``node``, with ``n_links`` and a connected ``other`` node."""
    schema = "node bigint, other bigint, n_links bigint"
    dim_stats = distinct_vectors.groupBy("label", "size").count().groupBy("size")
    dim_stats = dim_stats.agg(
        F.sum("count").alias("n_vectors"), F.max("count").alias("most")
    ).collect()
    if not dim_stats:
        return distinct_vectors.sparkSession.createDataFrame([], schema)

    target = RecallTarget(math.acos(min_cosine), recall, seed)
    quantisers = _train_quantisers(
        distinct_vectors, {row.size: row.most for row in dim_stats}, target, sample_rows
    )
    encoded = reduce(
        DataFrame.union,
        (materialise(_encode_vectors(distinct_vectors, batch)) for batch in quantisers),
    )
    n_tasks = task_count(
        encoded.sparkSession, sum(row.n_vectors for row in dim_stats), _VECTORS_PER_TASK
    )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(n_tasks, *_TILE_KEY).sortWithinPartitions(*_TILE_KEY)

    entries = _assign_tiles(encoded).join(
        encoded.select("node", "code", "radius"), "node"
    )
    candidates = partition_by_tile(entries).mapInArrow(
        _filter_candidates_task, entries.schema
    )
    with_vectors = candidates.join(
        distinct_vectors.select("node", "copies", "embedding"), "node"
    )
    return partition_by_tile(with_vectors).mapInArrow(
        partial(_rerank_task, min_cosine=min_cosine), schema
    )


def _train_quantisers(
    distinct_vectors: DataFrame,
    max_label_counts: dict[int, int],
    target: RecallTarget,
    sample_rows: int,
) -> Iterator[dict[int, Quantiser]]:
    """Train one quantiser per embedding dimension on the vectors with the smallest hashes.

    Yields the quantisers in batches of about ``LOAD_BYTES``.
    """

    def fit(key: tuple, sample: pa.Table) -> pa.Table:
        dim = key[0].as_py()
        unit_vectors = to_unit_matrix(sample.sort_by("place")["embedding"])
        quantiser = Quantiser.fit(unit_vectors, max_label_counts[dim], target)
        return pa.table({"size": [dim], "parts": [pickle.dumps(astuple(quantiser))]})

    row_number = (
        F.row_number().over(Window.partitionBy("size").orderBy("digest")).alias("place")
    )
    samples = distinct_vectors.select("size", "embedding", row_number).filter(
        col("place") <= sample_rows
    )
    batch, batch_bytes = {}, 0
    fitted = samples.groupBy("size").applyInArrow(fit, "size bigint, parts binary")
    for dim, pickled in fitted.toLocalIterator():
        if batch_bytes >= limits.LOAD_BYTES:
            yield batch
            batch, batch_bytes = {}, 0
        batch[dim], batch_bytes = Quantiser(*pickle.loads(pickled)), batch_bytes + len(
            pickled
        )
    yield batch


def _encode_vectors(
    distinct_vectors: DataFrame, quantisers: dict[int, Quantiser]
) -> DataFrame:
    """Compute the ``code`` and search ``radius`` of vectors whose dimension is in ``quantisers``."""

    @arrow_udf("struct<code:array<int>,radius:bigint>")
    def encode(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        parts = []
        for dim in np.unique(dims):
            codes = quantisers[dim].encode(to_unit_matrix(vectors.filter(dims == dim)))
            code_lists = to_list_array(
                np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
            )
            radii = np.full(len(codes), quantisers[dim].radius)
            parts.append(
                pa.StructArray.from_arrays([code_lists, radii], ["code", "radius"])
            )
        return pa.concat_arrays(parts).take(dims.argsort(kind="stable").argsort())

    encoded = distinct_vectors.filter(col("size").isin(*quantisers)).withColumn(
        "coded", encode("embedding")
    )
    return encoded.select("node", "label", "size", "coded.*")


def _assign_tiles(encoded: DataFrame) -> DataFrame:
    """Return a row per ``node`` and tile, with the node's ``block``. Skips singleton buckets."""
    entries = encoded.selectExpr(
        "node", "label", "size", "posexplode(code) AS (table_no, substring)"
    )
    bucket_sizes = entries.groupBy(*_BUCKET_KEY).count().filter("count > 1")
    n_blocks = ceil(col("count") / limits.BUCKET_VECTORS)
    return (
        splittable_join(entries, bucket_sizes, _BUCKET_KEY)
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .selectExpr(
            "node",
            "block",
            *_BUCKET_KEY,
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield batches of tiles that share a hash table and dimension, with their candidate pairs."""
    for batch in rebatch_by_group(batches, _TILE_KEY, _SCAN_BATCH_ROWS):
        group_starts = np.flatnonzero(
            is_group_start(batch, ["size", "table_no"])
        ).tolist()
        for start, stop in pairwise([*group_starts, len(batch)]):
            src, dst = _find_pairs_within_radius(batch[start:stop])
            if len(src):
                yield batch[start:stop], src, dst


def _filter_candidates_task(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep entries that belong to a candidate pair in their tile, as only those need vectors."""
    for tiles, src, dst in _candidates(batches):
        yield tiles.take(np.union1d(src, dst))


def _rerank_task(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for tiles, src, dst in _candidates(batches):
        unit_vectors = to_unit_matrix(tiles["embedding"])
        if (is_match := (unit_vectors @ unit_vectors.T)[src, dst] >= min_cosine).any():
            yield _summarise_links(tiles, src[is_match], dst[is_match])


def _find_pairs_within_radius(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Find same-tile row pairs within the Hamming radius that collide in no earlier table."""
    tile_ids = is_group_start(tiles, _TILE_KEY).cumsum()
    block_ids = tiles["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tiles[side].to_numpy()) for side in _TILE_KEY[-2:]
    )
    is_unique_pair = (left[:, None] < right) | (
        block_ids[left, None] != block_ids[right]
    )
    src, dst = np.nonzero(is_unique_pair & (tile_ids[left, None] == tile_ids[right]))
    src, dst, distance = left[src], right[dst], np.zeros(len(src), np.int32)

    current_table = tiles["table_no"][0].as_py()
    codes = tiles["code"].flatten().to_numpy().reshape(len(tiles), -1)
    for table_no, substrings in enumerate(np.ascontiguousarray(codes.T)):
        differing_bits = np.bitwise_count(substrings[src] ^ substrings[dst])
        distance += differing_bits
        if table_no < current_table:
            src, dst, distance = (
                values[differing_bits > 0] for values in (src, dst, distance)
            )
    within_radius = distance <= tiles["radius"][0].as_py()
    return src[within_radius], dst[within_radius]


def _summarise_links(
    tiles: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    columns = {
        "node": nodes,
        "other": nodes[find_component_roots(len(nodes), src, dst)],
        "n_links": n_links,
    }
    return pa.record_batch(columns).filter(n_links > 0)
