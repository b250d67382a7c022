"""Serialise the package's Python functions so that they ship to executors with their tasks."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def register_pickle_by_value(*functions: Callable) -> None:
    """Register the functions' modules for pickling by value so executors don't need the package."""
    for function in functions:
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
