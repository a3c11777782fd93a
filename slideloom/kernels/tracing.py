"""Contour tracing for a filled shape, given only the endpoints of its horizontal runs."""

from __future__ import annotations

import numpy as np


def trace_border(
    y: np.ndarray, x: np.ndarray, is_hole: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (x, y) coordinates of the tissue pixels along a shape's border, in traversal order.

    Row `y` enters or exits the shape between pixels x - 1 and `x`. These transitions are the vertical boundary edges.
    The horizontal edges are derived by pairing their endpoints from left to right on each line between two rows.
    The tissue is inside the shape, or outside it if `is_hole` is set. The result matches Suzuki-Abe border following
    with 8-connected tissue, but does not require an image.
    """
    order = np.lexsort((x, y))
    y, x = y[order], x[order]
    n = len(x)
    is_entry = np.arange(n) % 2 == 0

    # Traverse clockwise: up where a row enters the shape and down where it exits.
    head_y, tail_y = y + ~is_entry, y + is_entry
    # Where two pixels touch only diagonally, this tie-break connects tissue and separates background.
    corner_order = np.tile(is_entry == is_hole, 2)
    pairs = np.sort(
        np.lexsort((corner_order, np.tile(x, 2), np.append(head_y, tail_y))).reshape(
            n, 2
        ),
        axis=1,
    )
    next_edge = dict(zip(pairs[:, 0].tolist(), (pairs[:, 1] - n).tolist(), strict=True))
    path = [0]
    for _ in range(n - 1):
        path.append(next_edge[path[-1]])
    x = x[path]
    y = y[path]
    is_entry = is_entry[path]
    head_y = head_y[path]

    # Emit one pixel for each vertical edge, then one per step of the following horizontal edge.
    dx = np.roll(x, -1) - x
    lengths = np.abs(dx) + 1
    edge_idx = np.repeat(np.arange(n), lengths)
    step = np.arange(len(edge_idx)) - (np.cumsum(lengths) - lengths)[edge_idx]
    is_rightward = dx[edge_idx] > 0
    pixel_x = x[edge_idx] - np.where(
        step == 0, is_entry[edge_idx] == is_hole, np.where(is_rightward, 1 - step, step)
    )
    pixel_y = np.where(
        step == 0, y[edge_idx], head_y[edge_idx] - (is_rightward == is_hole)
    )

    keep_mask = (pixel_x != np.roll(pixel_x, 1)) | (pixel_y != np.roll(pixel_y, 1))
    keep_mask[0] |= not keep_mask.any()
    return pixel_x[keep_mask], pixel_y[keep_mask]
