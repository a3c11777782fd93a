"""Exact top-k inner product search: a matrix product and a partial selection per tile, followed by a tree merge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slideloom.llm.tiles import (
    TilingConfig,
    prepare_queries,
    to_embedding_matrix,
    explode_ranked_hits,
    search_tiles,
    filter_valid_vectors,
)
from slideloom.runtime import materialise

_MAX_SCORES_PER_BATCH = 1 << 21
_MAX_SCORE = np.iinfo(np.int64).max
_NO_CANDIDATE = np.iinfo(np.int64).min


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    scale: int = 1024,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for up to `k` top-scoring corpus rows per query.

    Each component x is quantised to the integer floor(`scale` * x), so scores are exact and independent of the
    tiling; scores that overflow 64 bits saturate. Ties are broken by the smaller `vec_id`.

    A query's candidates are the rows with a different id and the same vector dimension. Rows with a null id, a null
    vector, or a null or non-finite component are dropped, and identical rows are deduplicated. Different vectors with
    the same id are treated as separate rows. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tile(query_block: pa.Table, shard: pa.Table) -> list[np.ndarray]:
        left = np.floor(scale * to_embedding_matrix(query_block))
        right = np.floor(scale * to_embedding_matrix(shard))
        query_ids = query_block["query_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        left, right = _cast_for_exact_matmul(left, right)
        hits = []
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(right))
        for start in range(0, len(left), batch_size):
            products = left[start : start + batch_size] @ right.T
            scores = np.clip(products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            scores[query_ids[start : start + batch_size, None] == vec_ids] = (
                _NO_CANDIDATE
            )
            rows, columns = _select_top_k(scores, k)
            hits.append((start + rows, columns, -scores[rows, columns]))
        return [np.concatenate(arrays) for arrays in zip(*hits, strict=True)]

    vectors = materialise(filter_valid_vectors(corpus).distinct())
    hit_lists = search_tiles(
        prepare_queries(filter_valid_vectors(queries)),
        vectors,
        ["width"],
        search_tile,
        "long",
        k,
        tiling,
    )
    return explode_ranked_hits(hit_lists, "-hit.cost")


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast two integer-valued matrices to the fastest dtype in which their product is exact."""
    dot_product_bound = np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
    if dot_product_bound < 2.0**53:
        return left, right
    if dot_product_bound < 2.0**62:
        return left.astype(np.int64), right.astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(np.nan_to_num(left)), to_python_int(np.nan_to_num(right))


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top `k` scores, without a full sort. Ties go to the lower column."""
    kth = max(0, scores.shape[1] - k)
    threshold = np.maximum(np.partition(scores, kth, axis=1)[:, kth, None], -_MAX_SCORE)
    rows, columns = np.nonzero(scores >= threshold)
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k]
