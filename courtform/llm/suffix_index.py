"""An incremental index of suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against the existing levels.
Level r holds 2**r batches, and two levels of equal size merge into the next, like carries in a
binary counter. So n batches produce log n levels, and each suffix is rewritten log n times.

The arrays are sparse (Grabowski and Raniszewski, 2015). Of the suffixes that start in a *window* of
``min_bytes``, only the minimiser is stored: the one whose 32-byte *prefix* (the ``head`` field) has
the smallest hash. Equal windows select the same suffix, so no long match is missed, and about one
suffix in ``min_bytes / 2`` is stored. The windows that select a suffix form its *segment*. A longer
window uses the minimiser of its first ``min_bytes``, so one index supports all lengths up to
``max_bytes``. In a periodic *run* of a short pattern, every period selects a suffix, and the first
one represents them all.

Each array is sorted and deduplicated by prefix. Suffixes that share a prefix are stored separately
as *ties*. This starts on the map side, so even a passage that occurs in a third of the corpus does
not skew the shards.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.llm import limits
from courtform.llm.arrays import (
    as_bytes,
    offsets_from_lengths,
    is_run_start,
    slice_batches,
)
from courtform.llm.blocks import (
    BLOCK_SCHEMA,
    OPEN,
    SETTLED,
    iter_block_tables,
    filter_by_kind,
    pack_blocks,
    unpack_blocks,
)
from courtform.llm.layout import DOC_KEY, key_columns, materialise
from courtform.sources import files

PREFIX_BYTES = 32

# Minimum number of consecutive segments of the same shape to check for a periodic run.
_RUN_SEGMENTS = 4

# A segment covers ``length`` bytes from ``start``. Its windows begin at the first ``n_starts``
# offsets, and its suffix begins at offset ``lead``. A record with ``n_starts`` = 0 covers a whole run.
_SUFFIX_DTYPE = np.dtype(
    [
        ("head", f"S{PREFIX_BYTES}"),
        ("digest", "S16"),
        ("id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("lead", "i4"),
        ("length", "i4"),
        ("n_starts", "i4"),
    ]
)
_TIES_SCHEMA = (
    "head binary, digest binary, id bigint, variant bigint,"
    " start int, lead int, length int, n_starts int"
)


class _DocumentPiece(NamedTuple):
    """A piece of a document that starts at byte offset ``base`` and contains ``n_starts`` windows."""

    id: int
    variant: int
    base: int
    n_starts: int
    data: bytes


def keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the document key columns, and ``text`` as UTF-8 bytes."""
    text = col("text").cast("binary").alias("text")
    return docs.select(col("doc_id").cast("bigint"), *key_columns("text"), text)


class SuffixIndex:
    """A suffix index persisted in ``folder``. Reopening the folder resumes from the last batch.

    Each task holds one shard of every level, so allocate one shard per ``limits.SHARD_BYTES`` of
    the expected total text size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        min_bytes: int = 400,
        max_bytes: int | None = None,
    ):
        self.max_bytes = max_bytes or min_bytes
        if shards < 1 or not 1 <= min_bytes <= self.max_bytes:
            raise ValueError(
                "shards and min_bytes must be positive, and max_bytes no smaller"
            )
        lengths = "-to-".join(map(str, sorted({min_bytes, self.max_bytes})))
        layout = f"{lengths}-bytes-{shards}-shards"
        if unexpected_names := set(files.list_names(spark, folder)) - {layout}:
            raise ValueError(
                f"{folder} holds {min(unexpected_names)}, not an index of {layout}"
            )
        self.spark = spark
        self.shards = shards
        self.min_bytes = min_bytes
        self._folder = f"{folder}/{layout}"

    @property
    def n_batches(self) -> int:
        """The number of batches added so far."""
        return sum(
            name.startswith("batch-")
            for name in files.list_names(self.spark, self._folder)
        )

    @property
    def levels(self) -> dict[int, int]:
        """A mapping from each active level's rank to the number of the batch that wrote it."""
        count = self.n_batches
        ranks = (rank for rank in range(count.bit_length()) if count >> rank & 1)
        return {rank: count >> rank << rank for rank in ranks}

    def add(self, docs: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``text`` rows. On failure, the index is left unchanged."""
        levels, batch_id = self.levels, self.n_batches + 1
        new_rank = min(set(range(len(levels) + 1)) - set(levels))
        sample_suffixes = partial(
            _sample_task, self.min_bytes, self.max_bytes, self.shards
        )
        merge_shard = partial(
            _merge_shard_task, ranks=list(levels), new_rank=new_rank, shards=self.shards
        )
        blocks = (
            keyed_bytes(docs)
            .mapInArrow(sample_suffixes, BLOCK_SCHEMA)
            .unionByName(self._blocks(levels.values()).filter("kind >= 0"))
            .repartitionById(self.shards, "target")
        )
        staging_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        materialise(blocks.mapInArrow(merge_shard, BLOCK_SCHEMA), staging_path)
        files.rename(self.spark, staging_path, f"{self._folder}/batch-{batch_id}")

    def ties(self) -> DataFrame:
        """Return suffixes that share a ``head``, with their segment ``digest``, plus all periodic runs."""
        blocks = self._blocks(range(1, self.n_batches + 1)).filter(
            col("kind") == SETTLED
        )
        return blocks.mapInArrow(_unpack_ties, _TIES_SCHEMA).distinct()

    def _blocks(self, batch_ids: Iterable[int]) -> DataFrame:
        paths = [f"{self._folder}/batch-{batch_id}" for batch_id in batch_ids]
        if not paths:
            return self.spark.createDataFrame([], BLOCK_SCHEMA).limit(0)
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )


def _sample_task(
    min_bytes: int, max_bytes: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in _iter_pieces(batches, min_bytes, max_bytes):
        records = _sample_suffixes(pieces, min_bytes, max_bytes)
        suffixes, ties = _deduplicate_suffixes(
            records.compress(records["n_starts"] > 0)
        )
        ties = np.append(ties, records.compress(records["n_starts"] == 0))
        yield _pack_by_shard(suffixes, OPEN, shards)
        yield pack_blocks(ties, ties["variant"] % shards, SETTLED)


def _merge_shard_task(
    batches: Iterable[pa.RecordBatch], ranks: list[int], new_rank: int, shards: int
) -> Iterator:
    """Build one shard of the batch's suffix array, scan it against each level, and merge lower levels."""
    suffixes = np.empty(0, _SUFFIX_DTYPE)
    level_blocks = []
    for blocks in iter_block_tables(batches):
        suffixes, ties = _deduplicate_suffixes(
            np.append(
                suffixes, unpack_blocks(filter_by_kind(blocks, OPEN), _SUFFIX_DTYPE)
            )
        )
        level_blocks.append(blocks.filter(pc.greater_equal(blocks["kind"], 0)))
        yield from filter_by_kind(blocks, SETTLED).to_batches()
        yield _pack_by_shard(ties, SETTLED, shards)
    if not level_blocks:
        return

    merged = suffixes
    for rank in ranks:
        level = unpack_blocks(
            filter_by_kind(pa.concat_tables(level_blocks), rank).sort_by("block_no"),
            _SUFFIX_DTYPE,
        )
        positions, is_tie = _merge_scan(suffixes, level)
        yield _pack_by_shard(
            np.append(suffixes[is_tie], level[positions[is_tie]]), SETTLED, shards
        )
        if rank < new_rank:
            positions, is_tie = _merge_scan(merged, level)
            merged = np.insert(level, positions[~is_tie], merged[~is_tie])
    yield _pack_by_shard(merged, new_rank, shards)


def _merge_scan(
    suffixes: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's insertion point in the sorted ``level`` and whether the prefix matches."""
    positions = np.searchsorted(level["head"], suffixes["head"])
    is_tie = positions < len(level)
    is_tie[is_tie] = level["head"][positions[is_tie]] == suffixes["head"][is_tie]
    return positions, is_tie


def _deduplicate_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a suffix array deduplicated by prefix, and all suffixes that share a prefix."""
    suffixes = suffixes.take(np.argsort(suffixes["head"], kind="stable"))
    is_first = is_run_start(suffixes["head"])
    return suffixes.compress(is_first), suffixes.compress(
        ~(is_first & np.roll(is_first, -1))
    )


def _pack_by_shard(suffixes: np.ndarray, kind: int, shards: int) -> pa.RecordBatch:
    words = (
        np.ascontiguousarray(suffixes["head"])
        .view("<u4")
        .reshape(-1, PREFIX_BYTES // 4)
    )
    hashes = np.zeros(len(words), np.uint32)
    for word in words.T:
        hashes = _mix_hashes(hashes + word, 0)
    return pack_blocks(suffixes, hashes.astype(np.int64) * shards >> 32, kind)


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], min_bytes: int, max_bytes: int
) -> Iterator[list[_DocumentPiece]]:
    """Yield lists of document pieces totalling about ``limits.SLICE_BYTES``.

    The split points of a long document depend only on that document.
    """
    pieces = []
    buffered_bytes = 0
    step = limits.SLICE_BYTES // 4
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        for *key, text in zip(
            *(docs[name].to_pylist() for name in DOC_KEY), as_bytes(docs["text"])
        ):
            n_starts = len(text) - min_bytes + 1
            for base in range(0, n_starts, step):
                data = text[base : base + step + max_bytes - 1]
                pieces.append(
                    _DocumentPiece(*key, base, min(step, n_starts - base), data)
                )
                buffered_bytes += len(data)
                if buffered_bytes >= limits.SLICE_BYTES:
                    yield pieces
                    pieces, buffered_bytes = [], 0
    if pieces:
        yield pieces


def _sample_suffixes(
    pieces: list[_DocumentPiece], min_bytes: int, max_bytes: int
) -> np.ndarray:
    """Return a record for each minimiser suffix and its segment, and for each periodic run."""
    ids, variants, bases, n_starts, texts = zip(*pieces)
    data = b"".join(texts)
    offsets = offsets_from_lengths([len(text) for text in texts])
    prefix_bytes = min(PREFIX_BYTES, min_bytes)
    symbols = np.frombuffer(data, np.uint8)
    change_points, suffix_starts = _minimisers(symbols, prefix_bytes, min_bytes)

    windows_end = offsets[:-1] + n_starts
    bounds = np.sort(np.concatenate([change_points, offsets, windows_end]))
    piece_indices = np.searchsorted(offsets[:-1], bounds[:-1], side="right") - 1
    is_valid = (bounds[:-1] < windows_end[piece_indices]) & (bounds[:-1] < bounds[1:])
    piece_indices, starts, counts = (
        piece_indices[is_valid],
        bounds[:-1][is_valid],
        np.diff(bounds)[is_valid],
    )
    stops = np.minimum(starts + counts + max_bytes - 1, offsets[piece_indices + 1])
    keep_mask = _collapse_runs(symbols, starts, stops, counts)
    piece_indices, starts, stops, counts = (
        values[keep_mask] for values in (piece_indices, starts, stops, counts)
    )
    suffix_starts = suffix_starts[
        np.searchsorted(change_points, starts, side="right") - 1
    ]

    suffixes = np.empty(len(piece_indices), _SUFFIX_DTYPE)
    suffixes["head"] = [
        data[start : start + prefix_bytes] for start in suffix_starts.tolist()
    ]
    segments = zip(map(slice, starts.tolist(), stops.tolist()), counts.tolist())
    suffixes["digest"] = [
        xxhash.xxh3_128_digest(data[span], count) for span, count in segments
    ]
    suffixes["id"], suffixes["variant"] = np.array([ids, variants])[:, piece_indices]
    suffixes["start"] = starts + (bases - offsets[:-1])[piece_indices]
    suffixes["lead"] = suffix_starts - starts
    suffixes["length"] = stops - starts
    suffixes["n_starts"] = counts
    return suffixes


def _collapse_runs(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Collapse runs of identical consecutive segments and return a mask of the segments to keep.

    The first two segments of a run are kept. The second becomes the run record: its entries in
    ``starts``, ``stops`` and ``counts`` are modified in place to cover the whole run, with count 0.
    """
    is_group_start = is_run_start(counts) | is_run_start(stops - starts)
    is_group_start[1:] |= starts[1:] != (starts + counts)[:-1]
    group_starts = np.flatnonzero(is_group_start)
    keep_mask = np.ones(len(starts), bool)
    groups = np.column_stack((group_starts, np.append(group_starts[1:], len(starts))))
    # Skip the first segment of each group, since it may begin before the run does.
    for first, end in (
        groups[groups[:, 1] - groups[:, 0] >= _RUN_SEGMENTS] + [1, 0]
    ).tolist():
        start = starts[first]
        stop = stops[end - 1]
        period = counts[first]
        mismatches = np.append(
            data[start + period : stop] != data[start : stop - period], True
        )
        end = first + stops[first:end].searchsorted(
            start + period + mismatches.argmax(), side="right"
        )
        if end - first > 1:
            starts[first + 1], stops[first + 1], counts[first + 1] = (
                start,
                stops[end - 1],
                0,
            )
            keep_mask[first + 2 : end] = False
    return keep_mask


def _minimisers(
    data: np.ndarray, prefix_bytes: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimiser changes, and the offset of each new minimiser."""
    window_starts, suffix_starts = [], []
    for offset in range(0, len(data) - min_bytes + 1, limits.STEP):
        chunk = data[offset : offset + limits.STEP + min_bytes - 1].astype(np.uint32)
        hashes = _mix_hashes(
            _rolling_reduce(chunk, prefix_bytes, _mix_hashes), 0
        ).astype(np.int64)
        sort_keys = hashes << 31 | np.arange(offset, offset + len(hashes))
        min_keys = _rolling_reduce(sort_keys, min_bytes - prefix_bytes + 1, np.minimum)
        change_points = np.flatnonzero(is_run_start(min_keys))
        window_starts.append(change_points + offset)
        suffix_starts.append(min_keys[change_points] % 2**31)
    window_starts = np.concatenate(window_starts)
    suffix_starts = np.concatenate(suffix_starts)
    return (
        window_starts[is_run_start(suffix_starts)],
        suffix_starts[is_run_start(suffix_starts)],
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in log(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return (left ^ left >> 15) * np.uint32(0x9E3779B1) + right


def _unpack_ties(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_arrow_array(values: np.ndarray) -> pa.Array:
        if values.dtype.kind == "S":
            return pa.array(values, pa.binary(values.itemsize)).cast(pa.binary())
        return pa.array(values)

    for blocks in batches:
        ties = unpack_blocks(blocks, _SUFFIX_DTYPE)
        yield pa.record_batch(
            {name: to_arrow_array(ties[name].copy()) for name in _SUFFIX_DTYPE.names}
        )
