"""Tests that shards are contiguous and balanced, with consecutively numbered slots."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from slideloom.llm.sharding import assign_shards, text_bytes, write_shards
from slideloom.runtime import create_local_df
from tests.helpers import group_by, session_settings
from tests.llm.samples import documents, sort_rows, make_edge_case_rows


def test_shard_boundaries_match_hand_computed_example(spark):
    # The total is 100, so the shard boundaries are 25, 50 and 75; the row midpoints are 5, 20, 50, 72.5 and 87.5.
    df = create_local_df(
        spark, zip("abcde", [10, 20, 40, 5, 25], strict=True), "name string, weight int"
    )
    assignments_df = assign_shards(df, 4, F.col("weight"), order_by="name").select(
        "name", "shard", "slot"
    )
    assert sort_rows(assignments_df.collect()) == [
        ("a", 0, 0),
        ("b", 0, 1),
        ("c", 2, 0),
        ("d", 2, 1),
        ("e", 3, 0),
    ]


def test_matches_cumulative_sum_reference_on_edge_case_rows(spark):
    rows = make_edge_case_rows(300)
    docs_df = documents(spark, rows, ["key", "Shard", "size", "row", "range_no", "a.b"])
    assignments_df = assign_shards(docs_df, 7, text_bytes(16))
    assert assignments_df.columns == [
        "doc_id",
        "text",
        "key",
        "row",
        "range_no",
        "a.b",
        "size",
        "shard",
        "slot",
    ]
    assignments = sorted(
        assignments_df.collect(), key=lambda row: (row.shard, row.slot)
    )
    assert sort_rows(row[:2] for row in assignments) == sort_rows(rows)
    assert [row.doc_id for row in assignments] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]

    sizes = [len((row.text or "").encode()) + 16 for row in assignments]
    midpoints = [
        end - size / 2 for end, size in zip(accumulate(sizes), sizes, strict=True)
    ]
    assert [row["size"] for row in assignments] == sizes
    assert [row.shard for row in assignments] == [
        int(7 * midpoint / sum(sizes)) for midpoint in midpoints
    ]
    for shard_rows in group_by(assignments, lambda row: row.shard).values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 7) <= max(
            sizes
        )


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    rows = make_edge_case_rows(100)
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    assert sorted(
        shard_dir.name for shard_dir in (tmp_path / "shards").glob("shard=*")
    ) == ["shard=0", "shard=1", "shard=2"]
    assert sort_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect()
    ) == sort_rows(rows)


def test_skewed_sort_key_is_spread_across_partitions(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, string(id), 'hot') AS source"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = (
            assign_shards(docs_df, 8, F.lit(1), "source")
            .selectExpr("shard", "spark_partition_id()")
            .collect()
        )
    assert Counter(shard for shard, _ in assignments) == dict.fromkeys(range(8), 2500)
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values()) < 10_000
    )


def test_handles_empty_input_and_zero_total_size(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    assignments_df = assign_shards(
        documents(spark, [(None, None), (None, "")]), 4
    ).select("size", "shard", "slot")
    assert sort_rows(assignments_df.collect()) == [(0, 0, 0), (0, 0, 1)]


def test_large_totals_do_not_overflow(spark):
    assignments_df = assign_shards(
        spark.range(4).toDF("doc_id"), 1 << 20, F.lit(1 << 50)
    )
    assert sorted(row.shard for row in assignments_df.collect()) == [
        eighths << 17 for eighths in (1, 3, 5, 7)
    ]
