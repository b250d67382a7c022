"""Shuffle packed records by hash key to find duplicates, and route results back to their chunks.

In an all-to-all shuffle, the number of blocks would grow quadratically with the corpus until each
held a single record. Each partition therefore sends to at most ``limits.FAN_OUT`` others. With more
partitions, a record takes several shuffles, each resolving one digit of its destination.

Records are deduplicated in the sending task and after every shuffle, as in a tree aggregation. A
hot key that occurs in a third of the corpus therefore takes no more space than any other.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtform.llm import limits
from courtform.llm.blocks import (
    BLOCK_SCHEMA,
    OPEN,
    SETTLED,
    iter_block_tables,
    filter_by_kind,
    pack_blocks,
    unpack_blocks,
)


@dataclass(frozen=True)
class Routes:
    """Multi-hop shuffle routing over partition ids with ``hops`` digits in base ``fan_out``."""

    fan_out: int
    hops: int

    @classmethod
    def between(cls, min_partitions: int) -> "Routes":
        """Build routes for at least ``min_partitions`` in as few hops as the fan-out limit allows."""
        hops = next(hops for hops in count(1) if limits.FAN_OUT**hops >= min_partitions)
        return cls(
            next(base for base in count(1) if base**hops >= min_partitions), hops
        )

    @property
    def size(self) -> int:
        return self.fan_out**self.hops

    def step(self, partition_id: int, destinations: np.ndarray, hop: int) -> np.ndarray:
        """Return each record's next hop: ``partition_id`` with one digit from its destination."""
        place_value = self.fan_out**hop
        digits = destinations.astype(np.int64) // place_value % self.fan_out
        return (
            partition_id
            + (digits - partition_id // place_value % self.fan_out) * place_value
        )

    def shuffled(self, blocks: DataFrame) -> DataFrame:
        """Shuffle each block to its ``target`` partition."""
        return blocks.repartitionById(self.size, "target")


@dataclass(frozen=True)
class DuplicateFinder:
    """Compares records by their hash key (``name``) and routes each result to its ``chunk``.

    ``sift`` takes records and returns those to forward for further comparison, plus any results.
    """

    routes: Routes
    sift: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    record: np.dtype
    finding: np.dtype

    def send(self, records: np.ndarray, partition_id: int) -> pa.Table:
        """Deduplicate a partition's records locally and pack the blocks for the first shuffle."""
        records, results = self.sift(records)
        blocks = [
            self._onward(records, partition_id, 0),
            self._homeward(results, partition_id, 0),
        ]
        return pa.Table.from_batches(blocks)

    def findings(self, blocks: DataFrame) -> DataFrame:
        """Return all results for the output of ``send``, in blocks that target their chunks."""
        dedup_tasks = [
            partial(self._sift_task, hop) for hop in range(1, self.routes.hops + 1)
        ]
        relay_tasks = [
            partial(self._relay_task, hop) for hop in range(1, self.routes.hops)
        ]
        for task in dedup_tasks + relay_tasks:
            blocks = self.routes.shuffled(blocks).mapInArrow(task, BLOCK_SCHEMA)
        return blocks

    def _onward(
        self, records: np.ndarray, partition_id: int, hop: int
    ) -> pa.RecordBatch:
        return pack_blocks(
            records, self.routes.step(partition_id, records["name"] >> 16, hop), OPEN
        )

    def _homeward(
        self, results: np.ndarray, partition_id: int, hop: int
    ) -> pa.RecordBatch:
        return pack_blocks(
            results, self.routes.step(partition_id, results["chunk"], hop), SETTLED
        )

    def _sift_task(
        self, hop: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = np.empty(0, self.record)
        for blocks in iter_block_tables(batches):
            partition_id = blocks["target"][0].as_py()
            incoming = unpack_blocks(filter_by_kind(blocks, OPEN), self.record)
            records, results = self.sift(np.append(records, incoming))
            yield from filter_by_kind(blocks, SETTLED).to_batches()
            yield self._homeward(results, partition_id, 0)
        if len(records) and hop < self.routes.hops:
            yield self._onward(records, partition_id, hop)

    def _relay_task(
        self, hop: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for blocks in iter_block_tables(batches):
            yield self._homeward(
                unpack_blocks(blocks, self.finding), blocks["target"][0].as_py(), hop
            )
