"""Connected components of a distributed graph, computed without collecting it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from slideloom.runtime import materialise


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each non-root `node` to its `root`, the smallest node in its component.

    Every edge points from a node to a smaller parent. In each iteration a node keeps its smallest parent and relinks
    its other parents to that one, then pointer jumping moves every edge to its grandparent. Both steps preserve the
    components and shorten paths geometrically, until only stars remain. Edges are grouped by their larger endpoint,
    so a root's many children share a key only in a join of materialised tables, whose skewed partitions Spark splits.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        ranked_edges = materialise(
            edges.distinct().selectExpr(
                "*", "min(parent) OVER (PARTITION BY node) AS least"
            )
        )
        relinked = ranked_edges.selectExpr(
            "if(parent = least, node, parent) AS node",
            "least AS parent",
            "parent != least AS moved",
        )
        grandparents = ranked_edges.filter("parent = least").selectExpr(
            "node AS parent", "least AS grandparent"
        )
        joined = relinked.join(grandparents, "parent", "left")
        if joined.filter("moved OR grandparent IS NOT NULL").isEmpty():
            return ranked_edges.selectExpr("node", "parent AS root")
        edges = joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left` and `right` pair in place, within one task. `roots` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
