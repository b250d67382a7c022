"""Small Arrow and numpy helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert the texts to Python ``bytes``, treating null as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of consecutive texts, each at most ``max_bytes`` excluding its first text."""
    starts = np.flatnonzero(
        is_run_start(offsets_from_lengths(byte_lengths(texts))[1:] // max_bytes)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], max_bytes)
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's offset in them."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_nonempty = byte_lengths(word_lists.values) > 0
    return (
        word_lists.values.filter(is_nonempty),
        offsets_from_lengths(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def is_group_start(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row of each run of equal ``keys``, which must be non-null."""
    is_start = np.zeros(len(batch), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` to about ``target_rows`` per batch, keeping groups intact.

    Unlike a grouped map, this lets one numpy call process many small groups.
    """
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = np.flatnonzero(is_group_start(combined, keys))
        boundaries = starts[is_run_start(starts // target_rows)].tolist()
        yield from (combined[start:stop] for start, stop in pairwise(boundaries))
        remainder = combined[boundaries[-1] :] if boundaries else None
    if remainder is not None:
        yield remainder


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys`` into (key values, batch iterator) pairs."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*np.flatnonzero(is_group_start(batch, keys)), len(batch)]
        )
    )
    return groupby(chunks, lambda chunk: tuple(chunk[key][0].as_py() for key in keys))


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_parents: int
) -> pa.ListArray:
    """Merge overlapping or adjacent spans into ``[start, stop)`` intervals for each parent row."""
    parent_prefix = parent_indices.astype(np.int64) << 32
    starts = np.sort(parent_prefix + starts)
    stops = np.sort(parent_prefix + stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > stops[:-1]
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]
    merged = pa.StructArray.from_arrays(
        [starts % 2**32, stops % 2**32], ["start", "stop"]
    )
    return to_list_array(
        np.searchsorted(starts >> 32, np.arange(n_parents + 1)), merged
    )


def outside(spans: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat mask of the items outside the ``merge_spans`` output, and counts per text."""
    parent_indices = spans.value_parent_indices().to_numpy()
    starts, stops = (
        spans.values.field(field_no).to_numpy() + offsets[parent_indices]
        for field_no in (0, 1)
    )
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=offsets[-1]
    )
    removed_counts = np.bincount(parent_indices, stops - starts, len(spans)).astype(
        np.int64
    )
    return (
        np.repeat(np.arange(len(lengths)) % 2 == 0, lengths),
        np.diff(offsets) - removed_counts,
    )
