"""Pack thousands of fixed-width records into each row that Spark shuffles.

With one row per word or suffix, row overhead would exceed the payload. A block stores its
records as byte planes, which compress well during the shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtform.llm import limits
from courtform.llm.arrays import is_run_start

BLOCK_SCHEMA = "target int, kind int, block_no int, records binary"

# Block kinds: records awaiting duplicate matching, and results for records already matched.
OPEN, SETTLED = -1, -2


def pack_blocks(records: np.ndarray, targets: np.ndarray, kind: int) -> pa.RecordBatch:
    """Pack records into blocks by target partition, preserving their order within each target."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    targets = targets[order]
    byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    is_block_start = is_run_start(targets)
    is_block_start[:: limits.BLOCK_RECORDS] = True
    starts = np.flatnonzero(is_block_start)
    payloads = [
        byte_planes[:, start:stop].tobytes()
        for start, stop in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "target": targets[starts].astype(np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "block_no": np.arange(len(starts), dtype=np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def filter_by_kind(blocks: pa.Table, kind: int) -> pa.Table:
    """Return the blocks of the given ``kind``."""
    return blocks.filter(pc.equal(blocks["kind"], kind))


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack blocks into a flat array of ``dtype`` records."""
    record_bytes = [
        np.frombuffer(block, np.uint8)
        .reshape(dtype.itemsize, len(block) // dtype.itemsize)
        .T
        for block in (b"", *blocks["records"].to_pylist())
    ]
    return np.ascontiguousarray(np.concatenate(record_bytes)).view(dtype).ravel()


def iter_block_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a task's blocks in tables of about ``LOAD_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limits.LOAD_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
