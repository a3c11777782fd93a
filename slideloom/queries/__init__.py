"""Predefined queries: each is a function of (spark, data_dir) that runs a job with its standard settings.

`data_dir` contains the tables defined in `slideloom.sources.tables`. Job output is written to a new directory under
`spark.checkpoint.dir`, so every call starts from scratch; use `slideloom.plans` or the CLI to set the output directory
or resume a run.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from slideloom.queries import (
    attention,
    catalogue,
    images,
    metrics,
    models,
    outlines,
    splits,
    streams,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name, in pipeline order."""
    return {
        name: member
        for module in (
            catalogue,
            images,
            outlines,
            splits,
            models,
            metrics,
            attention,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which is written for clarity rather than scalability.

    The tests compare each query against its reference. The shared CTEs in `shared_views.sql` are prepended.
    """
    sql_dir = files(__package__) / "sql"
    shared_ctes, query_sql = (
        (sql_dir / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("shared_views", name)
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{query_sql})"
