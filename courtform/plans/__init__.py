"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

For queries expressible in plain SQL, ``<module>_sql`` provides reference implementations for tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in this package's modules) by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        for name, function in functions:
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return queries
