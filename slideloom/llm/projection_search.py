"""Approximate nearest neighbour search using a kd-tree over a few Gaussian random projections.

The Gaussian distribution is 2-stable: under m projections, the squared distance between two vectors is their true
squared distance times a chi-square variable with m degrees of freedom. A query verifies candidates in order of
projected distance and stops once a chi-square test rules out anything closer than its current k-th best. Each true
neighbour is therefore found with at least the test's confidence, for any data (Sun, Wang, Qin, Zhang and Lin, "SRS",
2014). The stopping point does depend on the data: the closer the neighbours relative to other rows, the earlier it is.

The top levels of the tree partition the corpus into cells, which Spark groups by; the lower levels are built in the
task that processes a cell. A query searches its home cell first, then only the cells that the test has not pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slideloom.llm.kd_tree import KdTree, required_depth, squared_norms
from slideloom.llm.tiles import (
    QUERY_KEY,
    TilingConfig,
    prepare_queries,
    to_embedding_matrix,
    merge_top_k,
    explode_ranked_hits,
    search_tiles,
    filter_valid_vectors,
)
from slideloom.runtime import materialise

_SAMPLE_ROWS_PER_CELL = 128
_MAX_ROUTES_PER_BATCH = 1 << 18
# Identical vectors must stay within each other's search radius even if their projections are rounded differently.
_ROUNDING_TOLERANCE = 1e-24


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for an index over `n_projections` random projections generated from `seed`.

    Cells hold about `cell_rows` rows, and the leaves below them about `leaf_rows`. Cell boundaries are fitted on a
    sample of at most `max_sample_rows` rows; every row is then indexed.
    """

    n_projections: int = 12
    seed: int = 0
    cell_rows: int = 6144
    leaf_rows: int = 64
    max_sample_rows: int = 1 << 19

    def project(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Project each row's vector. Vectors of the same dimension share a projection matrix."""
        dims = rows["width"].to_numpy()
        points = np.empty((rows.num_rows, self.n_projections))
        for dim in np.unique(dims):
            projection_matrix = np.random.default_rng(self.seed).standard_normal(
                (dim, self.n_projections)
            )
            points[dims == dim] = (
                to_embedding_matrix(rows.filter(dims == dim)) @ projection_matrix
            )
        return points


@dataclass(frozen=True)
class ProjectionIndex:
    """The materialised corpus `rows` with their `cell` column, and the `tree` whose leaves define those cells."""

    rows: DataFrame
    tree: KdTree
    settings: IndexConfig


def build_index(
    corpus: DataFrame, settings: IndexConfig = IndexConfig()
) -> ProjectionIndex:
    """Index every valid (`vec_id`, `embedding`) row; see `nearest_neighbours` for the validity rules."""
    vectors_df = _nonzero_vectors(corpus)
    n_rows = vectors_df.count()
    max_cells = max(1, settings.max_sample_rows // _SAMPLE_ROWS_PER_CELL)
    depth = min(required_depth(n_rows, settings.cell_rows), max_cells.bit_length() - 1)
    is_sampled = F.pmod(F.xxhash64("vec_id", "embedding"), max(1, n_rows)) < (
        _SAMPLE_ROWS_PER_CELL << depth
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"point": pa.array(list(settings.project(batch)))})

    sample_df = (
        vectors_df.filter(is_sampled)
        .mapInArrow(project_batches, "point array<double>")
        .limit(settings.max_sample_rows)
    )
    points = sample_df.toArrow()["point"].combine_chunks().flatten().to_numpy()
    tree = KdTree(points.reshape(-1, settings.n_projections), depth)
    return ProjectionIndex(
        materialise(_with_home_cell(vectors_df.distinct(), tree, settings)),
        tree,
        settings,
    )


def nearest_neighbours(
    queries: DataFrame,
    index: ProjectionIndex,
    k: int = 10,
    confidence: float = 0.98,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` approximate nearest neighbours per query.

    `score` is the exact Euclidean distance in double precision, and ties go to the smaller `vec_id`. `confidence` is
    a lower bound on the expected recall.

    A query's candidates are the rows with a different id and the same vector dimension. Rows with a null id, a null,
    empty or zero vector, or a null or non-finite component are excluded, and duplicate rows count once. Different
    vectors with the same id are separate rows. Other columns are ignored; if either input is empty, so is the result.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, and the confidence strictly between 0 and 1"
        )
    tree, settings = index.tree, index.settings
    stretch = chi_square_quantile(confidence, settings.n_projections)
    search_fn = partial(_search_shard, settings=settings, k=k, stretch=stretch)

    def search_cells(routed_df: DataFrame) -> DataFrame:
        return search_tiles(
            routed_df, index.rows, ["width", "cell"], search_fn, "double", k, tiling
        )

    prepared_df = prepare_queries(_nonzero_vectors(queries))
    home_hits_df = materialise(
        search_cells(
            _with_home_cell(
                prepared_df.withColumn("reach", F.lit(math.inf)), tree, settings
            )
        )
    )
    radius = F.coalesce(F.get("hits", k - 1)["cost"], F.lit(math.inf))
    bounded_df = (
        prepared_df.join(home_hits_df, QUERY_KEY, "left")
        .withColumn("reach", radius)
        .drop("hits")
    )
    other_hits_df = search_cells(
        _with_candidate_cells(materialise(bounded_df), tree, settings, stretch)
    )
    return explode_ranked_hits(
        merge_top_k(home_hits_df.unionByName(other_hits_df), k), "hit.cost"
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile for `probability`, by bisection on the incomplete gamma series for the CDF."""

    def cdf(x: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(100 + int(x)))
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).filter(F.exists("embedding", lambda x: x != 0))


def _with_home_cell(
    vectors_df: DataFrame, tree: KdTree, settings: IndexConfig
) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.leaf_of(settings.project(batch)))
            )

    return vectors_df.mapInArrow(
        assign_cells, StructType(list(vectors_df.schema)).add("cell", "long")
    )


def _with_candidate_cells(
    queries: DataFrame, tree: KdTree, settings: IndexConfig, stretch: float
) -> DataFrame:
    """Return one row per query and non-home cell that may contain a row within the query's search radius (`reach`)."""
    chunk_size = max(1, _MAX_ROUTES_PER_BATCH // tree.n_leaves)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                points = settings.project(chunk)
                max_sq_dists = stretch * chunk[
                    "reach"
                ].to_numpy() ** 2 + _ROUNDING_TOLERANCE * squared_norms(points)
                query_indices, cells, _ = tree.leaves_near(points, max_sq_dists)
                is_other_cell = cells != tree.leaf_of(points)[query_indices]
                yield chunk.take(query_indices[is_other_cell]).append_column(
                    "cell", pa.array(cells[is_other_cell])
                )

    return queries.mapInArrow(
        route_queries, StructType(list(queries.schema)).add("cell", "long")
    )


class _Subtree:
    """The kd-tree levels below a cell, built over the projected `points` of one shard."""

    def __init__(self, points: np.ndarray, leaf_rows: int) -> None:
        self._points = points
        self._tree = KdTree(points, required_depth(len(points), leaf_rows))
        leaves = self._tree.leaf_of(points)
        leaf_sizes = np.bincount(leaves, minlength=self._tree.n_leaves)
        self._members = np.split(
            np.argsort(leaves, kind="stable"), np.cumsum(leaf_sizes)[:-1]
        )

    def nearest_first(
        self, point: np.ndarray, max_sq_dist: float, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and their squared distances, in ascending order up to `max_sq_dist`.

        The batch size starts at `batch_size` and doubles after each batch. Leaves are visited nearest first, and a row
        is yielded once no unvisited leaf can contain a closer one.
        """
        _, leaves, lower_bounds = self._tree.leaves_near(
            point[None], np.array([max_sq_dist])
        )
        leaves, lower_bounds = leaves[np.argsort(lower_bounds)], np.sort(lower_bounds)
        rows, sq_dists, n_visited = np.empty(0, np.int64), np.empty(0), 0
        while n_visited < len(leaves):
            new_rows = np.concatenate(
                [self._members[leaf] for leaf in leaves[n_visited : 4 * n_visited + 2]]
            )
            n_visited = 4 * n_visited + 2
            rows = np.concatenate([rows, new_rows])
            sq_dists = np.concatenate(
                [sq_dists, squared_norms(self._points[new_rows] - point)]
            )
            is_ready = sq_dists <= (
                lower_bounds[n_visited] if n_visited < len(leaves) else max_sq_dist
            )
            ready_indices = np.flatnonzero(is_ready)[np.argsort(sq_dists[is_ready])]
            while len(ready_indices):
                yield rows[ready_indices[:batch_size]], sq_dists[
                    ready_indices[:batch_size]
                ]
                ready_indices = ready_indices[batch_size:]
                batch_size = 2 * batch_size
            rows = rows[~is_ready]
            sq_dists = sq_dists[~is_ready]


def _search_shard(
    block: pa.Table, shard: pa.Table, settings: IndexConfig, k: int, stretch: float
) -> list[np.ndarray]:
    """Find the top `k` rows of `shard` for each query in `block`, verifying candidates in projected distance order.

    A query stops once the squared projected distance exceeds `stretch` (the chi-square quantile) times its squared
    search radius.
    """
    subtree = _Subtree(settings.project(shard), settings.leaf_rows)
    vectors = to_embedding_matrix(shard)
    vec_ids = shard["vec_id"].to_numpy()
    results = []
    query_columns = (
        block["query_id"].to_numpy(),
        to_embedding_matrix(block),
        settings.project(block),
        block["reach"].to_numpy(),
    )
    for query_idx, (query_id, query_vector, point, radius) in enumerate(
        zip(*query_columns, strict=True)
    ):
        best_rows = np.empty(0, np.int64)
        best_dists = np.empty(0)
        tolerance = _ROUNDING_TOLERANCE * (point @ point)
        for rows, projected_sq_dists in subtree.nearest_first(
            point, stretch * radius**2 + tolerance, 4 * k
        ):
            if projected_sq_dists[0] > stretch * radius**2 + tolerance:
                break
            rows = rows[vec_ids[rows] != query_id]
            exact_dists = np.sqrt(squared_norms(vectors[rows] - query_vector))
            best_rows = np.append(best_rows, rows[exact_dists <= radius])
            best_dists = np.append(best_dists, exact_dists[exact_dists <= radius])
            top_k = np.lexsort((best_rows, best_dists))[:k]
            best_rows = best_rows[top_k]
            best_dists = best_dists[top_k]
            radius = best_dists[-1] if len(best_rows) == k else radius
        results.append((np.full(len(best_rows), query_idx), best_rows, best_dists))
    return [np.concatenate(arrays) for arrays in zip(*results, strict=True)]
