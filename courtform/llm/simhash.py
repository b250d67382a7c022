"""Near-duplicate document detection using SimHash (Charikar, 2002) and pivot distance tables.

The table holds each distinct fingerprint's Hamming distances to a fixed set of reference
fingerprints, the *pivots*. By the triangle inequality, the largest difference between two rows is a
lower bound on the distance between their fingerprints (Micó, Oncina and Vidal, 1994). This prunes
nearly every pair, and the remaining candidates are verified by exact Hamming distance.

To partition the table, the bits are split into ``max_distance + 1`` bands. Near duplicates match on
at least one whole band and so share its bucket. Oversized buckets are split again on the remaining
bits, so no task receives a large group and no link is lost.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    lit,
    struct,
)

from courtform.llm import limits
from courtform.llm.arrays import (
    as_bytes,
    to_list_array,
    is_group_start,
    ranges,
    slice_batches,
    split_words,
    rebatch_by_group,
)
from courtform.llm.components import find_component_roots, with_component_min
from courtform.llm.layout import (
    DOC_KEY,
    key_columns,
    keyed_rows,
    deduplicate_by_key,
    materialise,
)
from courtform.operators.skew import splittable_join

SEED = 42
N_PIVOTS = 32

_SHINGLE_BATCH_SIZE = 1 << 18
_SCAN_BATCH_ROWS = 1024


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, document key and 64-bit ``fingerprint`` as a bigint.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer. A bit is set if it is set in the XXH64 of
    over half the shingles, counting duplicates, so a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        *key_columns(*docs.columns),
        col("text").cast("string"),
    )
    task = partial(_fingerprint_task, shingle_words=shingle_words)
    return texts.mapInArrow(
        task, "doc_id bigint, id bigint, variant bigint, fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum connected id.

    Documents are linked if their fingerprints (see ``compute_fingerprints``) differ in at most
    ``max_distance`` bits. Null and empty texts have fingerprint zero and link like any other. Texts
    are never truncated, and duplicate rows each get a result. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces empty output.
    """
    grouped = _with_group_representative(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "smallest.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the row.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representative_keys = grouped.filter(
        "id = smallest.id AND variant = smallest.variant"
    ).select(*DOC_KEY)
    representatives = keyed_rows(docs, *docs.columns).join(
        representative_keys, DOC_KEY, "left_semi"
    )
    return deduplicate_by_key(representatives).select("row.*")


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    fingerprints = materialise(compute_fingerprints(docs, shingle_words))
    min_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("value")
    nodes = materialise(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(min_doc)
    )
    components = with_component_min(
        nodes, find_near_duplicate_links(nodes, max_distance)
    )
    components = components.selectExpr("node AS fingerprint", "smallest")
    return splittable_join(fingerprints, components, ["fingerprint"])


def find_near_duplicate_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(node, other)`` spanning the near-duplicate components of distinct nodes.

    Each bucket emits at most one edge per member, regardless of how many of its pairs match.
    """
    # A bucket holds the fingerprints that have the same ``bits`` outside the mask ``free``.
    bucket_cols = ["free", "bits"]
    distance_table = materialise(
        fingerprints.select("node", pivot_distances("node").alias("distances"))
    )
    members, masks, final_buckets = (
        distance_table.withColumn("free", lit(-1).cast("bigint")),
        [-1],
        [],
    )
    while masks:
        submasks = {
            mask: _leave_one_out_masks(mask, max_distance + 1) for mask in masks
        }
        submask_map = from_json(lit(json.dumps(submasks)), "map<string,array<bigint>>")
        members = members.withColumn("free", explode(submask_map[expr("string(free)")]))
        members = members.withColumn("bits", expr("node & ~free"))
        is_splittable = bit_count("free") > max_distance
        bucket_sizes = members.filter(is_splittable).groupBy(*bucket_cols).count()
        oversized = materialise(
            bucket_sizes.filter(col("count") > limits.BUCKET_PRINTS)
        )
        masks = oversized.agg(collect_set("free")).first()[0]
        final_buckets.append(
            splittable_join(members, oversized, bucket_cols, "left_anti")
            if masks
            else members
        )
        if masks:
            members = materialise(
                splittable_join(members, oversized, bucket_cols, "left_semi")
            )
    return (
        reduce(DataFrame.unionByName, final_buckets)
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols)
        .mapInArrow(
            partial(_link_task, max_distance=max_distance), "node bigint, other bigint"
        )
    )


def _leave_one_out_masks(mask: int, n_bands: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask evenly into bands, and clear each band in turn."""
    bits = [-(2**63) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1]
    boundaries = (len(bits) * band // n_bands for band in range(n_bands + 1))
    return [mask - sum(bits[start:stop]) for start, stop in pairwise(boundaries)]


def pivot_distances(fingerprint_col: str) -> Column:
    """Return a fingerprint's Hamming distance to each pivot, packed as one byte per pivot."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(N_PIVOTS)], np.uint64
    )
    distances = (
        f"char(bit_count({fingerprint_col} ^ {pivot}L))"
        for pivot in pivots.view(np.int64)
    )
    return expr(f"binary(concat({', '.join(distances)}))")


def _link_task(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["free", "bits"], _SCAN_BATCH_ROWS):
        nodes = batch["node"].to_numpy()
        distance_table = np.frombuffer(
            b"".join(as_bytes(batch["distances"])), np.int8
        ).reshape(-1, N_PIVOTS)
        left, right = _find_candidate_pairs(
            distance_table,
            is_group_start(batch, ["free", "bits"]).cumsum(),
            max_distance,
        )
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        roots = nodes[find_component_roots(len(nodes), left[is_match], right[is_match])]
        if is_match.any():
            yield pa.record_batch({"node": nodes, "other": roots}).filter(
                nodes != roots
            )


def _find_candidate_pairs(
    distance_table: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> tuple:
    """Return same-bucket pairs whose distances to every pivot differ by at most ``max_distance``.

    Sorting by the first pivot puts a row's candidates right after it. The other pivots filter them.
    """
    keys = bucket_ids * 128 + distance_table[:, 0]
    order = keys.argsort()
    next_positions = np.arange(1, len(keys) + 1)
    counts = (
        keys[order].searchsorted(keys[order] + max_distance, side="right")
        - next_positions
    )
    left = order.repeat(counts)
    right = order[ranges(next_positions, counts)]
    for distances in distance_table.T[1:]:
        is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
        left = left[is_candidate]
        right = right[is_candidate]
    return left, right


def _fingerprint_task(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator:
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        fingerprints = _simhash(docs["text"], shingle_words)
        yield docs.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    byte_votes = (
        np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little")
        - 0.5
    )
    votes = np.zeros((len(texts), 8, 8))
    for shingles, doc_indices in _iter_shingles(texts, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, as_bytes(shingles), repeat(SEED)), "<u8"
        )
        bin_offsets = doc_indices * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            counts = np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256)
            votes[:, byte_index] += counts.reshape(-1, 256) @ byte_votes
    return np.packbits(votes > 0, bitorder="little").view("<i8")


def _iter_shingles(
    texts: pa.Array, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield shingles in bounded batches, along with each shingle's document index."""
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    short_docs = np.flatnonzero((n_words > 0) & (n_words < width))
    yield pc.binary_join(
        to_list_array(offsets, words).take(short_docs), " "
    ), short_docs

    doc_indices = np.repeat(np.arange(len(texts)), n_words)
    n_starts = len(words) - width + 1
    for start in range(0, n_starts, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, n_starts)
        word_slices = [slice(start + shift, stop + shift) for shift in range(width)]
        is_same_doc = doc_indices[word_slices[0]] == doc_indices[word_slices[-1]]
        shingles = pc.binary_join_element_wise(
            *(words[word_slice] for word_slice in word_slices), " "
        )
        yield shingles.filter(is_same_doc), doc_indices[word_slices[0]][is_same_doc]
