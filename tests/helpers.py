"""Test helpers for reading and comparing tables."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from slideloom.queries import load_reference_sql
from slideloom.sources.tables import SCHEMAS


def run_reference_sql(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run a query's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() - {"slide_levels"}:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(load_reference_sql(name))
        return [column[0] for column in result.description], result.fetchall()


@cache
def table_rows(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Return the distinct rows of a Parquet table."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in {repr(row): row for row in rows}.values()]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_by_slide(rows: Iterable) -> dict:
    return group_by(rows, lambda row: row.slide_id)


def collect_tuples(df) -> list[tuple]:
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(df, expected: Iterable[tuple], tolerance: float = 1e-9) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats within `tolerance`."""
    actual = df if isinstance(df, list) else collect_tuples(df)
    expected = list(expected)
    assert len(actual) == len(expected)
    n_columns = len(actual[0]) if actual else 0
    sort_columns = [
        i
        for i in range(n_columns)
        if not any(isinstance(row[i], float | list) for row in actual)
    ]

    def sort_key(row):
        return [(row[i] is not None, row[i]) for i in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def read_csv_rows(directory) -> list[dict[str, str]]:
    """Read all CSV files under a directory, adding partition columns from `name=value` path segments."""
    rows = []
    for file in sorted(Path(directory).rglob("*.csv")):
        partition_values = dict(
            part.split("=", 1)
            for part in file.relative_to(directory).parts
            if "=" in part
        )
        with file.open(encoding="utf-8", newline="") as csv_file:
            rows += [row | partition_values for row in csv.DictReader(csv_file)]
    return rows


def list_parquet_files(directory) -> set[Path]:
    """Return the Parquet files under a directory. Used to check that a rerun writes no new files."""
    return {file for file in Path(directory).rglob("*.parquet") if file.is_file()}


def with_row_counter(df):
    """Add a row-counting step that blocks predicate pushdown, and return the DataFrame and its accumulator."""
    row_count = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_count


def count_shuffles(df, column_pattern: str) -> int:
    """Count the shuffles in the physical plan that have an input column matching `column_pattern`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(rf"\) Exchange\nInput .*\b({column_pattern})#", plan.getvalue())
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
