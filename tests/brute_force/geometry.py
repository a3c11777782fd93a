"""Reference geometry routines that test every point against every polygon edge."""

from __future__ import annotations

import numpy as np


def scale_vertices(ring, downsample: int = 1) -> list[tuple[int, int]]:
    return [(point["x"] // downsample, point["y"] // downsample) for point in ring]


def _iter_edges(ring):
    return zip(ring, ring[1:] + ring[:1], strict=True)


def area(ring) -> float:
    return abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in _iter_edges(ring))) / 2


def _ray_cast(ring, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: points whose ray crosses the ring an odd number of times, and points on the boundary."""
    if np.ptp(np.array(ring, float), axis=0).max() > 2**30:
        x, y = x.astype(object), y.astype(object)
    odd_crossings = np.zeros(x.shape, bool)
    on_edge = np.zeros(x.shape, bool)
    for (x1, y1), (x2, y2) in _iter_edges(ring):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_edge |= (
            (cross_product == 0)
            & (min(x1, x2) <= x)
            & (x <= max(x1, x2))
            & (min(y1, y2) <= y)
            & (y <= max(y1, y2))
        )
        odd_crossings ^= ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    return odd_crossings, on_edge


def ring_covers(ring, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.logical_or(*_ray_cast(ring, x, y))


def ring_contains(ring, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    odd_crossings, on_edge = _ray_cast(ring, x, y)
    return odd_crossings & ~on_edge


def passes_tissue_test(
    tissue_test: str,
    in_tissue,
    x: np.ndarray,
    y: np.ndarray,
    size: int = 256,
    shift: int | None = None,
) -> np.ndarray:
    centre, shift = size // 2, size // 4 if shift is None else shift
    if tissue_test in ("basic", "center"):
        return (
            in_tissue(x, y)
            if tissue_test == "basic"
            else in_tissue(x + centre, y + centre)
        )
    point_masks = [
        in_tissue(x + centre + dx, y + centre + dy)
        for dx in (-shift, shift)
        for dy in (-shift, shift)
    ]
    return (
        np.all(point_masks, axis=0)
        if tissue_test == "four_pt_hard"
        else np.any(point_masks, axis=0)
    )


def grid(min_xy, max_xy, step) -> tuple[np.ndarray, np.ndarray]:
    axes = (
        np.arange(start, stop + 1, stride)
        for start, stop, stride in zip(min_xy, max_xy, step, strict=True)
    )
    return tuple(axis.ravel() for axis in np.meshgrid(*axes))


def corners(
    contour, tissue_test="four_pt", step=(256, 256), size=256, shift=None, roi=None
) -> list[tuple[int, int]]:
    ring = scale_vertices(contour.ring)
    min_xy = np.min(ring, axis=0)
    max_xy = np.max(ring, axis=0)
    if roi:
        min_xy = np.maximum(min_xy, roi[:2])
        max_xy = np.minimum(max_xy, np.subtract(roi[2:], 1))
    x, y = grid(min_xy, max_xy, step)
    mask = passes_tissue_test(
        tissue_test, lambda *point: ring_covers(ring, *point), x, y, size, shift
    )
    for hole in contour.holes or ():
        mask &= ~ring_contains(scale_vertices(hole), x + size // 2, y + size // 2)
    return list(zip(x[mask].tolist(), y[mask].tolist(), strict=True))


def rasterise_ring(ring) -> set[tuple[int, int]]:
    x, y = grid(np.min(ring, axis=0), np.max(ring, axis=0), (1, 1))
    inside = ring_covers(ring, x, y)
    return set(zip(x[inside].tolist(), y[inside].tolist(), strict=True))


def rasterise_tissue(
    contours, downsample: int, use_holes: bool = True
) -> set[tuple[int, int]]:
    tissue = set()
    for contour in sorted(
        contours,
        key=lambda c: (-area(scale_vertices(c.ring, downsample)), c.contour_no),
    ):
        tissue |= rasterise_ring(scale_vertices(contour.ring, downsample))
        for hole in (contour.holes or ()) if use_holes else ():
            tissue -= rasterise_ring(scale_vertices(hole, downsample))
    return tissue


def runs(points: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
    starts = sorted((y, x) for x, y in points if (x - 1, y) not in points)
    ends = sorted((y, x) for x, y in points if (x + 1, y) not in points)
    return [
        (y, x_start, x_end)
        for (y, x_start), (_, x_end) in zip(starts, ends, strict=True)
    ]
