"""Ranks and running totals for groups that may be too large for one task.

A window sorts each group in a single task. Here a group is first split into *buckets*, contiguous ranges of its sort
order, which are sorted independently. Only the bucket totals are gathered in one task, to compute each bucket's offset.
Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs, random_key
from slideloom.operators.lookups import NUM_SALTS, with_salt
from slideloom.runtime import create_local_df, get_parallelism

# Groups of up to this many rows are faster to sort in one task than to bucket.
SKEW_THRESHOLD_ROWS = 50_000

_MAX_BOUNDARIES = 1024
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(keys: Sequence[str], order_by: str | None = None, frame: str = "") -> str:
    """Build a SQL window clause partitioned by `keys`."""
    return f"OVER (PARTITION BY {', '.join(keys)}{f' ORDER BY {order_by}' if order_by else ''} {frame})"


def cumulative_window_sql(keys: Sequence[str], order_by: str) -> str:
    """Build a SQL window clause from the start of the group through the current row."""
    return over(keys, order_by, _CUMULATIVE_FRAME)


def magnitude_bucket(value: str) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in `value`, which must be finite.

    Each power of two spans 1024 buckets, so a bucket holds at most about 12,000 distinct 32-bit floats,
    however narrow the range of the data is.
    """
    return F.expr(
        f"if({value} = 0, 0, bigint(sign({value})) * floor(1024 * (1100 + log2(abs(double({value}))))))"
    )


def range_bucket(column: str, boundaries: Sequence[object]) -> Column:
    """Count the sorted `boundaries` that are at or below the column's value, using binary search."""
    boundary_array = F.lit(list(boundaries))
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + step) <= F.col(column),
            index + step,
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def sampled_range_bucket(df: DataFrame, column: str) -> Column:
    """Return a bucket ID for a column of any orderable type, with boundaries sampled from its distinct values in `df`."""
    n_boundaries = min(4 * get_parallelism(df.sparkSession), _MAX_BOUNDARIES)
    boundaries = [
        value
        for (value,) in df.select(column)
        .distinct()
        .orderBy(random_key(0, column))
        .take(n_boundaries)
    ]
    return F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary <= F.col(column))
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_id: Column,
    order_by: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running total `<name>` and a group total `<name>_total` for each measure.

    `order_by` is SQL that sorts a group without ties, and `bucket_id` must be non-decreasing in that order.
    """
    bucket_keys = [*keys, "slice_no"]
    bucketed = df.withColumn("slice_no", bucket_id)
    subtotals = bucketed.groupBy(*bucket_keys).agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in measures.items()))
    )
    offsets = subtotals.selectExpr(
        *bucket_keys,
        *(
            f"sum({name}) {cumulative_window_sql(keys, 'slice_no')} - {name} AS {name}_before"
            for name in measures
        ),
        *(f"sum({name}) {over(keys)} AS {name}_total" for name in measures),
    )
    # Force a shuffle join: size estimates can make Spark broadcast the rows, putting each group back in one task.
    return bucketed.join(offsets.hint("shuffle_hash"), bucket_keys).selectExpr(
        *df.columns,
        *(
            f"{name}_before + sum({expr}) {cumulative_window_sql(bucket_keys, order_by)} AS {name}"
            for name, expr in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], bucket_id: Column, order_by: str
) -> DataFrame:
    """Add `group_size` and `position`, the zero-based row number within each group sorted by `order_by`."""
    totals = with_running_totals(df, keys, bucket_id, order_by, {"n_rows": "1"})
    return totals.selectExpr(
        *df.columns, "n_rows - 1 AS position", "n_rows_total AS group_size"
    )


def shuffle_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, seed: int
) -> DataFrame:
    """Apply `number_rows` in a seeded random order, independently per group. `id_col` must be unique within a group."""
    with_random_key = df.withColumn("lot", random_key(seed, *keys, id_col))
    return number_rows(
        with_random_key, keys, F.expr("shiftright(lot, 54)"), f"lot, {id_col}"
    ).drop("lot")


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 0 in `pick_no`.

    Spark also applies the limit before the shuffle, so a large group shuffles only `limit` rows per task.
    """
    numbered = df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS pick_no"
    ).filter(f"pick_no <= {limit}")
    return numbered.withColumn("pick_no", F.expr("pick_no - 1"))


def sample_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, limit: int, seed: int
) -> DataFrame:
    """Sample up to `limit` rows per group without replacement, adding `pick_no` and `group_size`."""
    with_random_key = df.withColumn("lot", random_key(seed, *keys, id_col))
    group_sizes = df.groupBy(*keys).agg(F.expr("count(*) AS group_size"))
    return (
        limit_per_group(with_random_key, keys, f"lot, {id_col}", limit)
        .drop("lot")
        .join(group_sizes, list(keys))
    )


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    among: str = "true",
    tolerance: float = 0.0,
    skew_threshold_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Rank each row's finite `value_col` against the rows of its group that match the SQL predicate `among`.

    Adds `n_below`, `n_equal` (within `tolerance`) and `n_ranked`. Groups are counted first to detect skew. Only the
    largest are bucketed; the rest use a plain window, which takes a single shuffle. Hot keys are capped at one per
    task: this bounds the broadcast, and any group excluded by the cap is no larger than an average task's input.
    """
    spark = df.sparkSession
    skewed_groups = df.groupBy(*keys).count().filter(f"count > {skew_threshold_rows}")
    largest_groups = (
        skewed_groups.orderBy(F.desc("count"))
        .limit(get_parallelism(spark))
        .select(*keys)
    )
    weight = f"if({among}, 1L, 0L)"
    if not (hot_keys := largest_groups.collect()):
        return _rank_by_window(df, keys, value_col, weight, tolerance)
    hot_keys_df = F.broadcast(create_local_df(spark, hot_keys, largest_groups.schema))
    window_ranks = _rank_by_window(
        df.join(hot_keys_df, list(keys), "left_anti"),
        keys,
        value_col,
        weight,
        tolerance,
    )
    bucket_ranks = _rank_by_buckets(
        df.join(hot_keys_df, list(keys), "left_semi"),
        keys,
        value_col,
        weight,
        tolerance,
    )
    return window_ranks.unionByName(bucket_ranks).select(
        *df.columns, "n_below", "n_equal", "n_ranked"
    )


def _rank_by_window(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str, tolerance: float
) -> DataFrame:
    def count_sql(bounds: str) -> str:
        return f"coalesce(sum({weight}) {over(keys, value_col, f'RANGE BETWEEN {bounds}')}, 0)"

    if tolerance:
        at_or_below = count_sql(f"UNBOUNDED PRECEDING AND {tolerance}D FOLLOWING")
        below = count_sql(f"UNBOUNDED PRECEDING AND {tolerance}D PRECEDING")
    else:
        at_or_below = count_sql("UNBOUNDED PRECEDING AND CURRENT ROW")
        below = f"{at_or_below} - {count_sql('CURRENT ROW AND CURRENT ROW')}"
    total = count_sql("UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
    with_counts = df.selectExpr(
        "*",
        f"{below} AS n_below",
        f"{at_or_below} AS n_through",
        f"{total} AS n_ranked",
    )
    return with_counts.selectExpr(
        *df.columns, "n_below", "n_through - n_below AS n_equal", "n_ranked"
    )


def _rank_by_buckets(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str, tolerance: float
) -> DataFrame:
    """Rank each distinct value once, then join the ranks back on a salted key to avoid skew from ties."""
    salted = with_salt(df)
    value_keys = [*keys, value_col, "salts"]
    value_counts = salted.groupBy(*keys, value_col).agg(
        *exprs("bit_or(shiftleft(1, salt)) AS salts", f"sum({weight}) AS n_tied")
    )
    if tolerance:
        # Add zero-weight marker rows at value +/- tolerance to read the running total at both bounds.
        markers = f"stack(3, {value_col} - {tolerance}D, 0, 0L, double({value_col}), 1, n_tied, {value_col} + {tolerance}D, 2, 0L)"
        with_markers = value_counts.selectExpr(
            *value_keys, f"{markers} AS (mark, side, n_tied)"
        )
        totals = with_running_totals(
            with_markers,
            keys,
            magnitude_bucket("mark"),
            f"mark, side, {value_col}",
            {"n": "n_tied"},
        )
        counts = exprs(
            "min(n) AS n_below",
            "max(n) - min(n) AS n_equal",
            "max(n_total) AS n_ranked",
        )
        ranks = totals.groupBy(*value_keys).agg(*counts)
    else:
        totals = with_running_totals(
            value_counts, keys, magnitude_bucket(value_col), value_col, {"n": "n_tied"}
        )
        ranks = totals.selectExpr(
            *value_keys,
            "n - n_tied AS n_below",
            "n_tied AS n_equal",
            "n_total AS n_ranked",
        )
    salted_ranks = ranks.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS salt"
    ).filter("getbit(salts, salt) = 1")
    return salted.join(salted_ranks, [*keys, value_col, "salt"], "left").drop(
        "salt", "salts"
    )
