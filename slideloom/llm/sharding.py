"""Split rows into contiguous shards of nearly equal byte size using global prefix sums. Uses built-in functions only.

Rows are range-partitioned by sort key. Only the per-range totals are moved to a single partition, to compute each
range's offset; the rows themselves are shuffled once and their running totals are computed within each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slideloom.llm.frames import column, content_hash, passthrough_struct
from slideloom.runtime import materialise, get_parallelism

# These two limits bound the size of the broadcast tables, which have one row per range and one row per shard.
MAX_RANGES = 1 << 18
MAX_SHARDS = 1 << 20
_RANGES_PER_TASK = 16


def text_bytes(row_overhead: int = 0) -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus `row_overhead`."""
    return F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + row_overhead


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None, order_by: str = "doc_id"
) -> DataFrame:
    """Add `size` (the text's byte length by default), `shard` and `slot` (the row's 0-based position in its shard).

    Rows are sorted by `order_by` and their cumulative size is split into `n_shards` equal intervals. Each row goes to
    the interval containing its midpoint, so no shard deviates from the target size by more than the largest row; a row
    larger than the target may leave a shard empty. Duplicate texts are assigned individually, so they cannot skew the
    shard sizes.

    Null keys sort first, ties are broken by size and then by content hash, and duplicate rows get adjacent positions.
    A null or negative size is treated as 0. Other columns pass through, unless replaced by a new column of the same
    name. Empty input gives an empty result.
    """
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")
    size = F.greatest(
        (text_bytes() if size is None else size).cast("long"), F.lit(0)
    ).alias("size")
    # Include size and content hash in the sort key so that a skewed `order_by` value is also split across ranges.
    sort_key = F.struct(
        column(order_by).alias("value"), size, content_hash(docs).alias("content")
    ).alias("key")
    rows = docs.select(
        passthrough_struct(docs, ["size", "shard", "slot"]), sort_key, size
    )
    sizes = materialise(rows.select("key", "size"))
    range_no = _range_number(sizes)
    rows = rows.withColumn("range_no", range_no)
    sizes = sizes.withColumn("range_no", range_no)
    offsets = F.broadcast(materialise(_range_offsets(sizes)))
    shard_starts = (
        _with_shard_assignment(sizes, offsets, n_shards)
        .groupBy("shard")
        .agg(F.min("row_no").alias("first_row_no"))
    )
    sharded = _with_shard_assignment(rows, offsets, n_shards).join(
        F.broadcast(shard_starts), "shard"
    )
    return sharded.select(
        "row.*", "size", "shard", F.expr("row_no - first_row_no AS slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    size: Column | None = None,
    order_by: str = "doc_id",
) -> None:
    """Write the output of `assign_shards` as a new Parquet table partitioned by `shard`."""
    sharded = assign_shards(docs, n_shards, size, order_by)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _range_number(sizes: DataFrame) -> Column:
    """Return each row's range index: the number of sampled boundary keys <= `key`, found by binary search.

    The sample only affects load balancing. It is embedded as a literal, so every pass and retry sees the same ranges.
    """
    target_ranges = min(
        _RANGES_PER_TASK * get_parallelism(sizes.sparkSession), MAX_RANGES
    )
    sample = sizes.sample(
        min(1.0, target_ranges / max(1, sizes.count())), seed=0
    ).limit(MAX_RANGES)
    n_bounds, bounds_json = sample.agg(
        F.count("key"), F.to_json(F.sort_array(F.collect_list("key")))
    ).first()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(sizes.schema["key"].dataType))
    steps = F.lit([1 << bit for bit in range(n_bounds.bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)


def _range_offsets(sizes: DataFrame) -> DataFrame:
    totals = sizes.groupBy("range_no").agg(
        F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows")
    )
    return totals.selectExpr(
        "range_no",
        "sum(n_bytes) OVER (ORDER BY range_no) - n_bytes AS bytes_before",
        "sum(n_rows) OVER (ORDER BY range_no) - n_rows AS rows_before",
        "sum(n_bytes) OVER () AS all_bytes",
    )


def _with_shard_assignment(
    df: DataFrame, offsets: DataFrame, n_shards: int
) -> DataFrame:
    """Add the global `row_no` and the `shard`. The order of rows with equal keys does not affect any other row."""
    range_window = Window.partitionBy("range_no").orderBy("key")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_prefix_sums = df.join(offsets, "range_no").withColumns(
        {
            "row_no": F.col("rows_before") + F.row_number().over(range_window),
            "row_end": F.col("bytes_before") + F.sum("size").over(cumulative_window),
        }
    )
    shard_expr = f"cast(2 * row_end - size AS decimal(20)) * {n_shards} div (2 * greatest(all_bytes, 1))"
    return with_prefix_sums.withColumn(
        "shard", F.expr(f"int(least({shard_expr}, {n_shards - 1}))")
    )
