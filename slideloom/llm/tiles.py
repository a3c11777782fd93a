"""Tiled vector search: each query block is searched against each corpus shard, and the top-k results are merged.

Neither side is broadcast or collected, and a task holds one block and one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.runtime import materialise, spread

# Takes a query block and a corpus shard sorted by id. Returns the query row index, shard row index and cost of each
# hit, sorted by query row index.
TileSearch = Callable[[pa.Table, pa.Table], Sequence[np.ndarray]]

# Query ids may not be unique, so the key also includes a hash of the vector.
QUERY_KEY = ["query_id", "query_hash"]


@dataclass(frozen=True)
class TilingConfig:
    """Approximate number of query and corpus rows per tile, and the number of top-k lists merged at once."""

    block_rows: int = 4096
    shard_rows: int = 8192
    fan_in: int = 64

    def __post_init__(self) -> None:
        if min(self.block_rows, self.shard_rows) < 1 or self.fan_in < 2:
            raise ValueError(
                "tiles need at least one row on each side, and a merge at least two lists"
            )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `width` for rows with a non-null id and an embedding of finite values."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )


def prepare_queries(vectors: DataFrame) -> DataFrame:
    """Key the output of `filter_valid_vectors` by `QUERY_KEY`, then deduplicate and materialise it."""
    keyed = vectors.selectExpr(
        "vec_id AS query_id", "xxhash64(embedding) AS query_hash", "embedding", "width"
    )
    return materialise(keyed.distinct())


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the embeddings to a float64 matrix. Requires at least one row and embeddings of equal length."""
    values = (
        pc.list_flatten(batch["embedding"])
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
    )
    return values.reshape(batch.num_rows, len(values) // batch.num_rows)


def search_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    join_keys: list[str],
    search_fn: TileSearch,
    cost_type: str,
    k: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Return each query's `hits`: the `k` smallest (cost, vec_id) pairs found by `search_fn`.

    Only corpus rows that match the query on `join_keys` are searched. Both sides must be deduplicated, so that hashing
    splits a skewed key evenly.
    """
    block_counts = queries.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / tiling.block_rows).alias("n_blocks")
    )
    shard_counts = corpus.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / tiling.shard_rows).alias("n_shards")
    )
    grid = materialise(block_counts.join(shard_counts, join_keys))
    tile_keys = [*join_keys, "block", "shard"]
    n_lists = grid.agg(F.sum("n_shards")).first()[0] or 1
    tiled_queries = queries.join(grid, join_keys).selectExpr(
        *queries.columns,
        "pmod(xxhash64(query_id, query_hash), n_blocks) AS block",
        "explode(sequence(0, n_shards - 1)) AS shard",
    )
    tiled_corpus = corpus.join(grid, join_keys).selectExpr(
        *corpus.columns,
        "explode(sequence(0, n_blocks - 1)) AS block",
        "pmod(xxhash64(vec_id, embedding), n_shards) AS shard",
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_indices, shard_indices, costs = search_fn(block, shard)
        hits = pa.StructArray.from_arrays(
            [costs, shard["vec_id"].to_numpy()[shard_indices]], ["cost", "vec_id"]
        )
        offsets = np.searchsorted(query_indices, np.arange(block.num_rows + 1)).astype(
            np.int32
        )
        return block.select([*QUERY_KEY, "branch"]).append_column(
            "hits", pa.ListArray.from_arrays(offsets, hits)
        )

    with_branch = tiled_queries.withColumn(
        "branch", (F.pmod(F.xxhash64(*join_keys), n_lists) + F.col("shard")) % n_lists
    )
    schema = f"query_id long, query_hash long, branch long, hits array<struct<cost: {cost_type}, vec_id: long>>"
    tiles = (
        spread(with_branch, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(spread(tiled_corpus, *tile_keys).groupBy(*tile_keys))
    )
    hit_lists = tiles.applyInArrow(search_tile, schema)
    while n_lists > tiling.fan_in:
        hit_lists = merge_top_k(
            hit_lists.withColumn("branch", F.expr(f"branch div {tiling.fan_in}")),
            k,
            "branch",
        )
        n_lists = -(-n_lists // tiling.fan_in)
    return merge_top_k(hit_lists, k)


def merge_top_k(hit_lists: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Merge the `hits` lists for each query and `group_cols` into one top-`k` list. Expects few lists per group."""
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    return hit_lists.groupBy(*QUERY_KEY, *group_cols).agg(merged.alias("hits"))


def explode_ranked_hits(hit_lists: DataFrame, score_expr: str) -> DataFrame:
    """Return one row per hit with `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score_expr` is a SQL expression that computes the score from `hit.cost`.
    """
    hits = hit_lists.selectExpr("query_id", "posexplode(hits) AS (place, hit)")
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", f"{score_expr} AS score"
    )
