import os
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from courtform.llm import limits
from courtform.sources.scratch import scratch_scope

# Low limits make small test tables exercise the code paths intended for large tables.
TIGHT_LIMITS = {
    "SLICE_BYTES": 3000,
    "KNOWN_WORD_BYTES": 60,
    "STEP": 700,
    "BLOCK_RECORDS": 16,
    "LOAD_BYTES": 1,
    "CHUNK_BYTES": 12_000,
    "FAN_OUT": 4,
    "SHARD_BYTES": 12_000,
    "POSTING_SHARD_BYTES": 2000,
    "HEAD_STRETCHES": 3,
    "BUCKET_PRINTS": 30,
    "BUCKET_VECTORS": 12,
    "TASK_LINKS": 40,
}


class SampleTables:
    """Read and query a directory of sample tables without Spark."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as conn:
            for table in ("documents", "benchmark"):
                conn.read_parquet(f"{self.folder}/{table}.parquet").create_view(table)
            result = conn.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def sample(request) -> SampleTables:
    return SampleTables(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables"))
    )


@pytest.fixture
def large_sample() -> SampleTables:
    """Sample tables with enough held-out labels (over 100 per class) to estimate rates."""
    return SampleTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def tight(spark):
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, "7")
    with mock.patch.multiple(limits, **TIGHT_LIMITS):
        yield
    spark.conf.unset(batch_size_key)
