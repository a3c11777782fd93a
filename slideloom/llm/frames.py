"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from slideloom.runtime import materialise


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def passthrough_struct(df: DataFrame, output_columns: Collection[str]) -> Column:
    """Pack the input columns into a `row` struct so they cannot collide with intermediate columns.

    Columns whose lowercased name is in `output_columns` are excluded.
    """
    return F.struct(
        *(column(name) for name in df.columns if name.lower() not in output_columns)
    ).alias("row")


def content_hash(df: DataFrame) -> Column:
    """Hash a row's numeric, string and binary columns, as a tie-breaker that is deterministic across task retries."""
    hash_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType | BinaryType)
    ]
    return F.xxhash64(F.lit(0), *map(column, hash_columns))


def with_salt_counts(df: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    """Add `n_parts`, the number of salt buckets of at most about `rows_per_salt` rows needed for the row's key.

    The lookup table contains only the hot keys. It is materialised so that Spark can broadcast it if its actual size
    allows, and otherwise split the join's skewed partitions.
    """
    hot_keys = df.groupBy(key).count().filter(F.col("count") > rows_per_salt)
    salt_counts = materialise(
        hot_keys.select(key, F.ceil(F.col("count") / rows_per_salt).alias("n_parts"))
    )
    return df.join(salt_counts, key, "left").fillna(1, ["n_parts"])
