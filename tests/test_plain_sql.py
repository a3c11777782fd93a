"""Check that each query with a reference SQL file returns the same columns and rows as that SQL."""

from __future__ import annotations

from importlib.resources import files

import pytest

from slideloom.queries import get_query_registry
from tests.conftest import DATA_SETS
from tests.helpers import assert_rows_equal, run_reference_sql

QUERIES_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in (files("slideloom.queries") / "sql").iterdir()
)


@pytest.mark.parametrize("data_dir", sorted({*DATA_SETS, "sf0.01"}), indirect=True)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name != "shared_views"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_reference_sql(data_dir, name)
    result = get_query_registry()[name](spark, data_dir)
    assert result.columns == expected_columns
    assert_rows_equal(result, expected_rows)
