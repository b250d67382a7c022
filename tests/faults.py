"""Test helpers for concurrent execution, Spark config overrides and fault injection."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest

from courtform.sources import files


def run_concurrently(jobs: Iterable[Callable]) -> list:
    """Run jobs concurrently and return their results; planning dominates on small tables."""
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(lambda job: job(), jobs))


@contextmanager
def configured(spark, settings: dict[str, str]):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def stop_before_writing(table: str):
    """Inject a failure just before a write to ``table`` commits, and assert the block raises it."""
    create_marker = files.create_marker

    def fail_for_table(spark, path):
        if f"/{table}/_writes/" in path:
            raise InterruptedError("stopped by the test")
        create_marker(spark, path)

    with mock.patch.object(files, "create_marker", fail_for_table):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
