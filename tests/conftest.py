import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import cached_property
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from courtform import limits
from courtform.plans import catalogue
from courtform.plans.points_sql import PERFORMANCE_POINTS
from courtform.session import SPARK_TUNING_CONF
from courtform.sources.scratch import scratch_scope
from tests.compare import collect_rows, run_sql
from tests.made_up import write_messy_tables

# Tune the JVM for batch throughput, with a large code cache for Spark's generated code.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)

# Low limits make small test tables exercise the code paths intended for large tables.
TIGHT_LIMITS = {
    "GAME_ROWS": 15,
    "GAME_STRETCHES": 4,
    "CAREER_GAMES": 20,
    "CAREER_ROWS": 300,
    "RUN_ROWS": 5,
    "ROLLING_GAMES": 7,
    "BROADCAST_BYTES": 0,
    "FILTER_GAMES": 2,
    "FOLD_WRITES": 2,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="which folder of TEST_DATA_DIR to test on"
    )


def patch_limits(overrides: dict):
    return mock.patch.multiple(limits, **overrides) if overrides else nullcontext()


class InputTables:
    """Run queries against a directory of input tables and cache the results."""

    def __init__(self, spark: SparkSession, data_dir: str, size_limits: dict):
        self.spark = spark
        self.data_dir = data_dir
        self._limits = size_limits
        self._results = {}

    def run_together(self, queries) -> None:
        """Run uncached queries concurrently, since planning dominates runtime on small tables."""

        def run_query(query) -> list[dict]:
            with scratch_scope():
                return collect_rows(query(self.spark, self.data_dir))

        with patch_limits(self._limits), ThreadPoolExecutor(5) as pool:
            for query in queries:
                if query not in self._results:
                    self._results[query] = pool.submit(run_query, query)

    def run(self, query) -> list[dict]:
        self.run_together([query])
        return self._results[query].result()

    def sql(self, statement: str) -> list[dict]:
        return run_sql(statement, self.data_dir)

    @cached_property
    def points(self) -> list[dict]:
        return self.sql(PERFORMANCE_POINTS)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SPARK_TUNING_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _prepared(tables: InputTables, request) -> InputTables:
    """Precompute all query results when the test session is large enough to need them."""
    if len(request.session.items) > len(catalogue()):
        tables.run_together(catalogue().values())
    return tables


@pytest.fixture(scope="session")
def realistic(spark, request) -> InputTables:
    """Four seasons of realistic data, with the default limits."""
    data_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )
    return _prepared(InputTables(spark, data_dir, {}), request)


@pytest.fixture(scope="session")
def messy(spark, request, tmp_path_factory) -> InputTables:
    """Small tables full of edge cases, with limits low enough to trigger hot-key splitting."""
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir)
    return _prepared(InputTables(spark, str(data_dir), TIGHT_LIMITS), request)


@pytest.fixture(params=["realistic", "messy"])
def tables(request) -> InputTables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_limits():
    with patch_limits(TIGHT_LIMITS):
        yield
