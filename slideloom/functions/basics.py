"""Common column expressions used throughout the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL strings to Columns, for `agg` and other methods with no `selectExpr` equivalent."""
    return [F.expr(sql) for sql in sql_exprs]


def is_finite(value: str) -> Column:
    """Check that the value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"{value} IS NOT NULL AND abs({value}) < double('inf')")


def random_key(seed: int, *key_cols: str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and the key columns.

    Unlike `rand`, the result is deterministic across task retries and independent of partitioning.
    """
    return F.expr(f"xxhash64(bigint({seed}), {', '.join(key_cols)})")
