"""Remove long duplicate substrings from a corpus, using a ``SuffixIndex``.

The index returns ties: suffixes with the same prefix. Most belong to a segment that is duplicated
in full, which its 128-bit digest detects. The text itself is fetched only near the boundaries of a
repeat. There, the tied suffixes are sorted to full depth, forward and backward, and their longest
common prefixes (LCPs) determine exactly which windows are equal.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from courtform.llm import limits
from courtform.llm.arrays import (
    as_bytes,
    byte_lengths,
    merge_spans,
    offsets_from_lengths,
    is_run_start,
    outside,
    slice_batches,
    rebatch_by_group,
)
from courtform.llm.layout import (
    DOC_KEY,
    deduplicate_by_key,
    materialise,
    task_count,
    text_bytes,
)
from courtform.llm.suffix_index import SuffixIndex, keyed_bytes
from courtform.operators.skew import splittable_join
from courtform.sources.scratch import create_scratch_folder, scratch_scope

_POSITION_KEY = [*DOC_KEY, "start"]
_SEGMENT_COLUMNS = ["head", "start", "lead", "n_starts", "confined", "crowded"]

# Per segment: the span to remove, if any, and whether it shares a short window with another document.
_MATCH_SCHEMA = "id bigint, variant bigint, start int, stop int, is_shared boolean"
_SEGMENT_SCHEMA = (
    "id bigint, variant bigint, head binary, start int, lead int, n_starts int,"
    " confined boolean, crowded boolean, stretch binary"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,stop:bigint>>, kept binary,"
    " shares_passage boolean"
)
_COMPARE_BATCH_ROWS = 4096


class _WindowLengths(NamedTuple):
    """Window lengths in bytes: ``short`` matches are reported and ``long`` matches are removed."""

    short: int
    long: int


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    batches: int = 4,
    passage_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including repeats within a document. Matches never cross document
    boundaries. Documents are added to a temporary index in ``batches`` id ranges; the number of
    batches does not affect the result.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal
    ranges of UTF-8 byte offsets, and the ``kept`` bytes, which may split a multi-byte character.
    ``shares_passage`` is true if the document shares a substring of ``passage_bytes`` (default
    ``min_bytes``) with another document. Use a smaller value to flag overlaps too short to remove.

    Null text is treated as empty, and long text is never truncated. Rows with the same ``doc_id``
    (including null) and ``text`` count as one document, and each gets its result; other rows are
    separate documents. Extra columns are ignored, and empty input returns an empty result.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    spark = docs.sparkSession
    quantiles = [batch_idx / batches for batch_idx in range(batches)]
    total_bytes, bounds = docs.agg(
        text_bytes(), percentile_approx("doc_id", quantiles, 100)
    ).first()
    shards = task_count(spark, total_bytes, limits.SHARD_BYTES)
    lengths = _WindowLengths(passage_bytes or min_bytes, min_bytes)
    ties_folder = create_scratch_folder(spark)
    with scratch_scope():
        index = SuffixIndex(spark, create_scratch_folder(spark), shards, *lengths)
        for low, high in pairwise([None, *sorted(set(bounds or []))[1:], None]):
            index.add(docs.filter(_in_range(col("doc_id"), low, high)))
        ties = materialise(index.ties(), ties_folder)
    return _cut(docs, ties, lengths)


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``remove_repeats``, but reuse an ``index`` that already contains all of ``docs``."""
    return _cut(
        docs,
        materialise(index.ties()),
        _WindowLengths(index.min_bytes, index.max_bytes),
    )


def _in_range(value: Column, low: int | None, high: int | None) -> Column:
    """Check that ``value`` is in ``[low, high)``, with nulls sorting first.

    Unlike a hash filter, a range filter lets the scan skip the row groups of other batches.
    """
    below_high = lit(True) if high is None else value < high
    return below_high | value.isNull() if low is None else below_high & (value >= low)


def _cut(docs: DataFrame, ties: DataFrame, lengths: _WindowLengths) -> DataFrame:
    texts = keyed_bytes(docs)
    folder = create_scratch_folder(docs.sparkSession)
    span = when(col("stop") - col("start") >= lengths.long, struct("start", "stop"))
    agg_exprs = collect_list(span).alias("spans"), bool_or("is_shared").alias(
        "is_shared"
    )
    with scratch_scope():
        matches = materialise(
            _find_repeated_spans(texts, ties, lengths)
            .groupBy(*DOC_KEY)
            .agg(*agg_exprs),
            folder,
        )
    return (
        texts.join(matches, DOC_KEY, "left")
        .drop(*DOC_KEY)
        .mapInArrow(_remove_spans_task, _RESULT_SCHEMA)
    )


def _find_repeated_spans(
    texts: DataFrame, ties: DataFrame, lengths: _WindowLengths
) -> DataFrame:
    """Return match spans. Those of at least ``lengths.long`` cover exactly the repeated long windows.

    A segment is ``confined`` if it occurs in only one document, and ``alone`` if it occurs only once.
    """
    runs = ties.filter("n_starts = 0")
    ties = ties.filter("n_starts > 0")
    grouped = ties.groupBy("head", "digest").agg(
        F.min(struct(*_POSITION_KEY, "lead", "length", "n_starts")).alias("first"),
        expr("min(id) = max(id) AND min(variant) = max(variant) AS confined"),
        (count("*") == 1).alias("alone"),
    )
    distinct_segments = materialise(
        grouped.select("head", "digest", "first.*", "confined", "alone")
    )
    single_doc_segments = distinct_segments.filter("confined").select(
        *DOC_KEY, "digest", "alone"
    )
    duplicates = ties.join(single_doc_segments, [*DOC_KEY, "digest"], "left").filter(
        "alone IS NOT TRUE"
    )

    prefix_flags = distinct_segments.groupBy("head").agg(
        (bool_or("confined") & (count("*") > 1)).alias("in_doubt"),
        (count("*") > limits.HEAD_STRETCHES).alias("crowded"),
    )
    candidates = (
        splittable_join(distinct_segments, prefix_flags.filter("in_doubt"), ["head"])
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct(*_SEGMENT_COLUMNS, "length")).alias("wanted"))
    )
    segments = materialise(
        deduplicate_by_key(texts.join(candidates, DOC_KEY)).mapInArrow(
            _fetch_task, _SEGMENT_SCHEMA
        )
    )
    n_segments, n_skewed = segments.agg(count("*"), count_if("crowded")).first()
    n_partitions = task_count(
        texts.sparkSession, n_segments * lengths.long, limits.SHARD_BYTES
    )
    match_dfs = [
        runs.selectExpr(*_POSITION_KEY, "start + length AS stop", "false AS is_shared"),
        duplicates.selectExpr(
            *_POSITION_KEY, "start + length AS stop", "alone IS NULL AS is_shared"
        ),
        segments.filter("NOT crowded")
        .repartition(n_partitions, "head")
        .sortWithinPartitions("head")
        .mapInArrow(partial(_compare_task, lengths=lengths), _MATCH_SCHEMA),
    ]
    if n_skewed:
        match_dfs += _count_windows(segments.filter("crowded"), lengths)
    return reduce(DataFrame.unionByName, match_dfs)


def _count_windows(segments: DataFrame, lengths: _WindowLengths) -> list[DataFrame]:
    """Match windows by digest for skewed prefixes that have too many segments for one task."""

    def find_matching_windows(width: int, condition: str) -> DataFrame:
        shifts = expr(f"sequence(0, least(n_starts - 1, length(stretch) - {width}))")
        digest = unhex(sha2(substring("stretch", col("shift") + 1, width), 224))
        windows = (
            segments.filter(F.length("stretch") >= width)
            .withColumn("shift", explode(shifts))
            .select(*_POSITION_KEY, "confined", "shift", digest.alias("digest"))
        )
        matches = (
            windows.groupBy("digest")
            .agg(expr(condition).alias("holds"))
            .filter("holds")
        )
        return splittable_join(windows, matches, ["digest"], "left_semi")

    in_multiple_docs = (
        "min(id) < max(id) OR min(variant) < max(variant) OR NOT bool_and(confined)"
    )
    span_bounds = "start + first AS start", f"start + last + {lengths.long} AS stop"
    return [
        find_matching_windows(lengths.long, "count(*) > 1")
        .groupBy(*_POSITION_KEY)
        .agg(F.min("shift").alias("first"), F.max("shift").alias("last"))
        .selectExpr(*DOC_KEY, *span_bounds, "false AS is_shared"),
        find_matching_windows(lengths.short, in_multiple_docs).selectExpr(
            *_POSITION_KEY, "start AS stop", "true AS is_shared"
        ),
    ]


def _fetch_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        candidates = pa.RecordBatch.from_struct_array(docs["wanted"].flatten())
        doc_indices = docs["wanted"].value_parent_indices().to_numpy()
        starts, lengths = (
            candidates[name].to_numpy().tolist() for name in ("start", "length")
        )
        slices = zip(as_bytes(docs["text"])[doc_indices], starts, lengths)
        segments = pa.array(
            [text[start : start + length] for text, start, length in slices],
            pa.binary(),
        )
        columns = {name: docs[name].take(doc_indices) for name in DOC_KEY}
        columns |= {name: candidates[name] for name in _SEGMENT_COLUMNS}
        yield pa.record_batch(columns | {"stretch": segments})


def _compare_task(
    batches: Iterable[pa.RecordBatch], lengths: _WindowLengths
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for each segment. Its repeated windows all overlap, so they form one span."""
    for rows in rebatch_by_group(batches, ["head"], _COMPARE_BATCH_ROWS):
        suffixes = _TiedSuffixes(rows, lengths)
        leads = rows["lead"].to_numpy()
        min_leads, max_leads = np.full((2, len(rows)), -1, np.int32)
        for lead, row_indices, is_group_start in suffixes.equal_windows(lengths.long):
            repeated = row_indices[~(is_group_start & np.roll(is_group_start, -1))]
            min_leads[repeated[min_leads[repeated] < 0]] = lead
            max_leads[repeated] = lead

        is_shared = ~rows["confined"].to_numpy(zero_copy_only=False)
        keys = np.column_stack([rows[name].to_numpy() for name in DOC_KEY])
        doc_indices = np.where(
            is_shared, -1, np.unique(keys, axis=0, return_inverse=True)[1]
        )
        for _, row_indices, is_group_start in suffixes.equal_windows(lengths.short):
            group_ids = is_group_start.cumsum() - 1
            is_cross_doc = np.zeros(len(row_indices), bool)
            is_cross_doc[
                group_ids[is_run_start(doc_indices[row_indices]) & ~is_group_start]
            ] = True
            is_shared[row_indices[is_cross_doc[group_ids]]] = True

        suffix_starts = rows["start"].to_numpy() + leads
        has_span = max_leads >= 0
        span = {
            "start": suffix_starts - max_leads,
            "stop": (suffix_starts - min_leads + lengths.long) * has_span,
        }
        columns = (
            {name: rows[name] for name in DOC_KEY} | span | {"is_shared": is_shared}
        )
        yield pa.record_batch(columns).filter(has_span | is_shared)


class _TiedSuffixes:
    """The suffixes of a batch of segments, sorted to full depth both forward and backward."""

    def __init__(self, rows: pa.RecordBatch, lengths: _WindowLengths):
        self._leads = rows["lead"].to_numpy()
        self._n_starts = rows["n_starts"].to_numpy()
        self._sizes = byte_lengths(rows["stretch"])
        padding = bytes(lengths.long)
        data = np.frombuffer(
            b"".join([padding, *as_bytes(rows["stretch"]), padding]), np.uint8
        )
        windows = sliding_window_view(data, lengths.long)
        suffix_offsets = offsets_from_lengths(self._sizes)[:-1] + self._leads
        self._orders = [
            _sort_suffixes(windows[suffix_offsets + lengths.long]),
            _sort_suffixes(windows[suffix_offsets, : -lengths.short - 1 : -1]),
        ]

    def equal_windows(self, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each ``lead``, its segment indices sorted by window content, and a group-start mask.

        Two windows that start ``lead`` bytes before their suffixes are equal if the suffixes share
        an LCP interval of depth ``width - lead`` in forward order, and of depth ``lead`` backward.
        """
        min_leads = self._leads - np.minimum(self._n_starts - 1, self._sizes - width)
        for lead in range(self._leads.max() + 1):
            row_indices = np.flatnonzero((min_leads <= lead) & (lead <= self._leads))
            forward, backward = (
                np.cumsum(lcp < depth)[ranks[row_indices]]
                for (ranks, lcp), depth in zip(self._orders, (width - lead, lead))
            )
            window_keys = forward << 32 | backward
            order = np.argsort(window_keys)
            yield lead, row_indices[order], is_run_start(window_keys[order])


def _sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each row of bytes and, by rank, its LCP length with the previous row."""
    depth = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{depth}").ravel())
    suffixes = suffixes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return np.argsort(order), np.append(0, lcp)


def _remove_spans_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        starts, stops = (
            bounds.to_numpy() for bounds in docs["spans"].flatten().flatten()
        )
        doc_indices = docs["spans"].value_parent_indices().to_numpy()
        spans = merge_spans(doc_indices, starts, stops, len(docs))
        offsets = offsets_from_lengths(byte_lengths(docs["text"]))
        keep_mask, kept_lengths = outside(spans, offsets)
        data = np.frombuffer(b"".join(as_bytes(docs["text"])), np.uint8)[
            keep_mask
        ].tobytes()
        deduped_texts = [
            data[start:stop]
            for start, stop in pairwise(offsets_from_lengths(kept_lengths).tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": pa.array(deduped_texts, pa.binary()),
                "shares_passage": docs["is_shared"].fill_null(False),
            }
        )
