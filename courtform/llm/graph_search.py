"""Approximate nearest neighbour search by cosine similarity, with one ``pruned_graph`` per shard.

Vectors are hash-partitioned, so shards stay balanced regardless of how the vectors cluster. Each
shard is loaded once and all queries are streamed through it. Spark keeps the top k results per
query both before and after the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from courtform.llm import pruned_graph, shards
from courtform.llm.arrays import to_list_array, offsets_from_lengths, is_run_start
from courtform.llm.layout import materialise
from courtform.llm.pruned_graph import GraphConfig
from courtform.llm.vectors import is_finite_nonzero, to_unit_matrix

_MIN_SHARDS = 8
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class GraphIndex:
    """``nodes`` has a row per ``shard`` and distinct vector, with its ``vec_ids`` and ``edges``."""

    nodes: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame, shard_rows: int = 16_384, config: GraphConfig = GraphConfig()
) -> GraphIndex:
    """Index every ``vec_id`` and ``embedding``, in shards of up to about ``shard_rows`` rows.

    A row is skipped if its id is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows are indexed once. Other columns are ignored.
    """
    vectors = materialise(_filter_valid_embeddings(embeddings).distinct())
    n_shards = max(math.ceil(vectors.count() / shard_rows), _MIN_SHARDS)
    vector_type = dict(vectors.dtypes)["embedding"]
    schema = (
        f"shard int, node int, vec_ids array<bigint>, embedding {vector_type},"
        " edges array<int>, is_entry boolean"
    )

    def build_graphs(rows: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _build_shard(group, config) for group in _group_by_dimension(rows).values()
        )

    sharded = vectors.withColumn("shard", _hash_partition_id(n_shards)).repartitionById(
        n_shards, "shard"
    )
    return GraphIndex(
        materialise(sharded.groupBy("shard").applyInArrow(build_graphs, schema)),
        n_shards,
    )


def search_nearest(
    index: GraphIndex, queries: DataFrame, k: int = 5, beam: int = 128
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``vec_id`` and ``embedding`` in ``queries``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id, and a query's own id is excluded.
    A wider ``beam`` improves recall.

    Queries are validated as in ``build_index`` and only match vectors of the same dimension. If a
    query has fewer than ``k`` candidates, all are returned. Query vectors with the same id share
    one result set. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = _filter_valid_embeddings(queries).distinct()
    n_shards = index.n_shards
    shard_ids = queries.sparkSession.range(n_shards).toDF("shard")
    open_shard = partial(_ShardSearcher, k=k, beam=max(beam, k + 1))
    results = shards.query_all_shards(
        index.nodes, shard_ids, n_shards, valid_queries, open_shard, _RESULT_SCHEMA
    )
    ranked = shards.merge_top_k(
        results, "query_id", [desc("score"), "vec_id"], k, n_shards
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(col("vec_id").isNotNull() & is_finite_nonzero("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_partitions)).cast("int")


def _group_by_dimension(rows: pa.Table) -> dict[int, pa.Table]:
    dims = pc.list_value_length(rows["embedding"])
    return {
        dim: rows.filter(pc.equal(dims, dim)) for dim in pc.unique(dims).to_pylist()
    }


def _build_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build the search graph for a shard's vectors of a given dimension.

    Vectors with the same direction share one node; otherwise they would only link to each other.
    """
    rows = rows.sort_by("vec_id")
    unit_vectors, first_indices, node_ids, counts = np.unique(
        to_unit_matrix(rows["embedding"]), True, True, True, axis=0
    )
    edges, is_entry = pruned_graph.build(unit_vectors.astype(np.float32), config)
    vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
    return pa.table(
        {
            "shard": rows["shard"].take(first_indices),
            "node": np.arange(len(unit_vectors), dtype=np.int32),
            "vec_ids": to_list_array(offsets_from_lengths(counts), vec_ids),
            "embedding": rows["embedding"].take(first_indices),
            "edges": to_list_array(
                np.arange(len(edges) + 1) * edges.shape[1], edges.ravel()
            ),
            "is_entry": is_entry,
        }
    )


class _Graph(NamedTuple):
    """An in-memory search graph over a shard's vectors of a given dimension."""

    unit: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    vec_ids: pa.ListArray

    @classmethod
    def of(cls, nodes: pa.Table) -> "_Graph":
        nodes = nodes.sort_by("node")
        edges = pc.list_flatten(nodes["edges"]).to_numpy().reshape(len(nodes), -1)
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        return cls(
            to_unit_matrix(nodes["embedding"]),
            edges,
            entry_points,
            nodes["vec_ids"].combine_chunks(),
        )


class _ShardSearcher:
    """Loads a shard's graphs once and reuses them across query batches."""

    def __init__(self, nodes: pa.RecordBatch, k: int, beam: int):
        self._graphs = {
            dim: _Graph.of(group)
            for dim, group in _group_by_dimension(pa.table(nodes)).items()
        }
        self._k, self._beam = k, beam

    def __call__(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for dim, group in _group_by_dimension(pa.table(queries)).items():
            if dim in self._graphs:
                yield from _search_graph(
                    self._graphs[dim], group, self._k, self._beam
                ).to_batches()


def _search_graph(graph: _Graph, queries: pa.Table, k: int, beam: int) -> pa.Table:
    node_vectors = graph.unit
    query_vectors = to_unit_matrix(queries["embedding"])
    search_args = (
        node_vectors.astype(np.float32),
        graph.edges,
        graph.entries,
        query_vectors.astype(np.float32),
    )
    beams = pruned_graph.search(*search_args, beam)
    scores = np.column_stack(
        [(node_vectors[node_ids] * query_vectors).sum(axis=1) for node_ids in beams.T]
    )
    scores[beams < 0] = -np.inf

    # Keep k + 1 nodes and k + 1 ids per node, since one of them may be a self-match.
    min_score = np.partition(scores, -k - 1)[:, -k - 1, None]
    query_idx, beam_idx = np.nonzero((scores >= min_score) & (beams >= 0))
    ids = pc.list_slice(graph.vec_ids, 0, k + 1).take(beams[query_idx, beam_idx])
    hit_idx = ids.value_parent_indices().to_numpy()
    results = pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx[hit_idx]),
            "vec_id": ids.flatten(),
            "score": scores[query_idx, beam_idx][hit_idx],
        }
    )
    results = results.filter(
        pc.not_equal(results["query_id"], results["vec_id"])
    ).sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    row_idx = np.arange(len(results))
    group_start = np.maximum.accumulate(
        row_idx * is_run_start(results["query_id"].to_numpy())
    )
    return results.filter(row_idx - group_start < k)
