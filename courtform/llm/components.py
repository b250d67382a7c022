"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes and merges every node into its lowest-hash neighbour, which
shrinks the graph by a constant factor regardless of topology. Iterations use only aggregations and
joins, so skew from high-degree nodes is handled by partial aggregation or adaptive query execution.
Once at most ``TASK_LINKS`` edges remain, the graph is solved in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from courtform.llm import limits
from courtform.llm.layout import materialise
from courtform.operators.skew import splittable_join

_EDGE_COLUMNS = ("node", "other")


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def with_component_min(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``smallest`` to ``nodes``: the minimum ``value`` in each node's connected component.

    ``nodes`` has a unique bigint ``node`` and is read twice. ``links`` has ``node`` and ``other``.
    """
    labelled = materialise(
        nodes.select("node", "value").join(_label_components(links), "node")
    )
    component_mins = labelled.groupBy("label").agg(F.min("value").alias("smallest"))
    node_mins = splittable_join(labelled, component_mins, ["label"]).select(
        "node", "smallest"
    )
    return nodes.join(node_mins, "node", "left").withColumn(
        "smallest", coalesce("smallest", "value")
    )


def _label_components(links: DataFrame, iteration: int = 0) -> DataFrame:
    """Return each linked ``node`` with a ``label``, the representative node of its component."""
    endpoints = [
        least(*_EDGE_COLUMNS).alias("node"),
        greatest(*_EDGE_COLUMNS).alias("other"),
    ]
    links = materialise(links.filter("node != other").select(*endpoints).distinct())
    if links.count() <= limits.TASK_LINKS:
        single_partition = links.withColumn("graph", lit(0)).repartitionById(1, "graph")
        return single_partition.groupBy("graph").applyInArrow(
            _label_components_locally, "node bigint, label bigint"
        )

    bidirectional = links.unionByName(links.toDF("other", "node"))
    sort_keys = (
        struct(xxhash64(lit(iteration), name), col(name).alias("id"))
        for name in _EDGE_COLUMNS
    )
    merge_targets = materialise(
        bidirectional.groupBy("node").agg(F.min(least(*sort_keys))["id"].alias("into"))
    )
    contracted = (
        links.join(merge_targets, "node")
        .select(col("other").alias("node"), col("into").alias("other"))
        .join(merge_targets, "node")
        .select(col("into").alias("node"), "other")
    )
    contracted_labels = _label_components(contracted, iteration + 1).withColumnRenamed(
        "node", "into"
    )
    return merge_targets.join(contracted_labels, "into", "left").select(
        "node", coalesce("label", "into").alias("label")
    )


def _label_components_locally(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.append(links["node"], links["other"]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "label": nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))],
        }
    )
