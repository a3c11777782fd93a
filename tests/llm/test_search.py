"""Tests that exact search matches brute force and approximate search meets its recall target."""

from __future__ import annotations

import math

import numpy as np
import pytest

from slideloom.llm.exact_search import top_inner_products
from slideloom.llm.kd_tree import KdTree, squared_norms
from slideloom.llm.projection_search import (
    IndexConfig,
    build_index,
    chi_square_quantile,
    nearest_neighbours,
)
from slideloom.llm.tiles import TilingConfig
from slideloom.runtime import create_local_df
from tests.helpers import assert_rows_equal, group_by
from tests.llm.samples import sort_rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 0.0]),
    (902, [math.nan, 0.0, 0.0]),
    (903, [1.0, -math.inf, 0.0]),
]
SMALL_TILES = TilingConfig(block_rows=8, shard_rows=16, fan_in=2)


def table(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
    return df.selectExpr("*", "'extra' AS score", "0 AS width", "1 AS cell")


def make_vector_rows(vectors):
    return list(enumerate(np.float32(vectors).tolist()))


def brute_force_top_k(queries, rows, cost_fn, k):
    for query_id, query in queries:
        same_dim_rows = (
            (vec_id, vector) for vec_id, vector in rows if len(vector) == len(query)
        )
        candidates = [
            (cost_fn(query, vector), vec_id)
            for vec_id, vector in same_dim_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        )


def top_k_inner_products(queries, rows, k):
    def negative_inner_product(a, b):
        product = sum(
            math.floor(1024 * x) * math.floor(1024 * y)
            for x, y in zip(a, b, strict=True)
        )
        return -max(1 - 2**63, min(product, 2**63 - 1))

    return [
        (*hit[:3], -hit[3])
        for hit in brute_force_top_k(queries, rows, negative_inner_product, k)
    ]


@pytest.mark.parametrize("tiling", [TilingConfig(), SMALL_TILES])
def test_exact_search_handles_ties_and_edge_case_rows(spark, tiling):
    rows = make_vector_rows(np.random.default_rng(0).integers(-2, 3, (120, 3)) / 3)
    rows += [(500, [1.0]), (501, [-0.25]), (505, []), (5, [2.0, 2.0, 2.0])]
    vectors_df = table(
        spark, [*rows, *rows[:6], *INVALID_VECTORS, (None, [9.0, 9.0, 9.0])]
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, tiling=tiling
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        top_k_inner_products([row for row in rows if row[0] % 5 == 0], rows, 7)
    )


def test_large_components_are_multiplied_exactly(spark):
    rows = make_vector_rows(
        [[2.0**19, 1 / 1024], [2.0**19, 2 / 1024], [2.0**19, 3 / 1024]]
    )
    rows += [
        (10, [2.0**100, 2.0**100, 1.0]),
        (11, [2.0**100, -(2.0**100), 1.0]),
        (12, [-(2.0**100), 0.0, 0.0]),
    ]
    vectors_df = table(spark, rows)
    assert sort_rows(top_inner_products(vectors_df, vectors_df).collect()) == sort_rows(
        top_k_inner_products(rows, rows, 10)
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_prunes_leaves_without_false_negatives():
    points = np.random.default_rng(1).random((2000, 3))
    tree = KdTree(points[:500], 6)
    rows, leaves, _ = tree.leaves_near(points[:20], np.full(20, 0.01))
    assert len(leaves) < 20 * tree.n_leaves / 4
    for row in range(20):
        assert set(
            tree.leaf_of(points[squared_norms(points - points[row]) <= 0.01])
        ) <= set(leaves[rows == row])


@pytest.mark.parametrize("spread", [0.0, 8.0])
def test_recall_on_uniform_and_clustered_vectors(spark, spread):
    rng = np.random.default_rng(2)
    centres = spread * rng.normal(size=(30, 32))
    rows = make_vector_rows(rng.choice(centres, 2000) + rng.normal(size=(2000, 32)))
    vectors_df = table(spark, rows)
    index = build_index(vectors_df, IndexConfig(cell_rows=300, leaf_rows=16))
    actual = nearest_neighbours(vectors_df.filter("vec_id % 40 = 0"), index).collect()
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows[::40], rows, math.dist, 10)
    }
    assert index.rows.count() == 2000
    assert len(
        ground_truth & {(hit.query_id, hit.vec_id) for hit in actual}
    ) >= 0.95 * len(ground_truth)
    distances = [
        math.dist(rows[hit.query_id][1], rows[hit.vec_id][1]) for hit in actual
    ]
    assert [hit.score for hit in actual] == pytest.approx(distances, 1e-12)
    for hits in group_by(actual, lambda hit: hit.query_id).values():
        assert [
            hit.rank for hit in sorted(hits, key=lambda hit: (hit.score, hit.vec_id))
        ] == list(range(1, 11))


def test_nearest_neighbours_handles_many_duplicates_and_edge_case_rows(spark):
    rows = make_vector_rows([[0.1, 0.2, 0.3]] * 100) + [
        (200, [1.0]),
        (201, [-3.0]),
        (202, [5.0]),
        (210, [1.0, 2.0]),
    ]
    vectors_df = table(
        spark,
        [
            *rows,
            *rows[:6],
            *INVALID_VECTORS,
            (910, [0.0, -0.0, 0.0]),
            (920, []),
            (None, [2.0]),
        ],
    )
    index = build_index(vectors_df, IndexConfig(cell_rows=10, leaf_rows=4))
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), index, 4, tiling=SMALL_TILES
    )
    assert_rows_equal(
        result_df,
        brute_force_top_k(
            [row for row in rows if row[0] % 10 == 0], rows, math.dist, 4
        ),
    )


def test_empty_input_returns_no_hits(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    for queries_df, corpus_df in [(empty_df, single_row_df), (single_row_df, empty_df)]:
        assert top_inner_products(queries_df, corpus_df).collect() == []
        assert nearest_neighbours(queries_df, build_index(corpus_df)).collect() == []
