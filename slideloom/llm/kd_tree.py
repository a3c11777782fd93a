"""A balanced, array-backed kd-tree with vectorised traversal."""

from __future__ import annotations

import numpy as np


class KdTree:
    """A kd-tree with `depth` levels of splits, each at the median of the node's highest-variance axis.

    Node 1 is the root and node n has children 2n and 2n + 1. Leaves are numbered from 0. Their bounding boxes cover
    the whole space, so a tree fitted on a sample can assign any point to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.n_leaves = depth, 1 << depth
        self._axis, self._cut = np.zeros(self.n_leaves, np.int64), np.zeros(
            self.n_leaves
        )
        self._high = np.full((2 * self.n_leaves, points.shape[1]), np.inf)
        self._low = -self._high
        points_by_node = {1: points}
        for node in range(1, self.n_leaves):
            node_points = points_by_node.pop(node)
            children = [2 * node, 2 * node + 1]
            axis = node_points.var(axis=0).argmax() if len(node_points) else 0
            median = np.median(node_points[:, axis]) if len(node_points) else 0.0
            split_value = np.clip(median, self._low[node, axis], self._high[node, axis])
            self._axis[node], self._cut[node] = axis, split_value
            self._low[children], self._high[children] = (
                self._low[node],
                self._high[node],
            )
            self._high[2 * node, axis] = self._low[2 * node + 1, axis] = split_value
            goes_right = node_points[:, axis] > split_value
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~goes_right],
                node_points[goes_right],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axis[nodes]] > self._cut[nodes])
        return nodes - self.n_leaves

    def leaves_near(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point index, leaf and squared distance for each leaf box within a point's radius, sorted by point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_distances = np.zeros(len(points))
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            sq_distances = squared_norms(
                points[rows]
                - np.clip(points[rows], self._low[nodes], self._high[nodes])
            )
            is_near = sq_distances <= sq_radii[rows]
            rows = rows[is_near]
            nodes = nodes[is_near]
            sq_distances = sq_distances[is_near]
        return rows, nodes - self.n_leaves, sq_distances


def required_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which even splits leave at most `leaf_size` points per leaf."""
    return (max(0, n_points - 1) // leaf_size).bit_length()


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
