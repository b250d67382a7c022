"""Every query with a reference SQL definition returns the same rows as that SQL."""

import importlib
import importlib.util

import pytest

from courtform.plans import catalogue
from tests.compare import assert_same_rows


def _discover_sql_definitions():
    for name, query in catalogue().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            statements = vars(importlib.import_module(f"{query.__module__}_sql"))
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_definitions()))
def test_query_matches_reference_sql(tables, query, sql):
    actual = tables.run(query)
    expected = tables.sql(sql)
    assert list(actual[0]) == list(expected[0])
    assert_same_rows(actual, expected)
