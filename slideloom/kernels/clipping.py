"""Compute the exact tissue area of each patch in a set of grid rows, from the edges that intersect those rows.

Each row is split into horizontal *slabs* at every vertex and edge intersection. Within a slab the edges can then be
sorted from left to right, and the even-odd rule determines which of them enter or exit tissue. The tissue area is the
total area to the right of entering edges minus that to the right of exiting edges. Rings may therefore self-intersect
or have either winding order, and holes may overlap each other or extend beyond their exterior ring.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Edges that cross by less than this many pixels are treated as parallel.
_TOLERANCE = 1e-7
_MAX_SEGMENTS_PER_BATCH = 1 << 19


class Edges(NamedTuple):
    """Edges from (x1, y1) down to (x2, y2), relative to the origin of their `row`. Ring 0 is the exterior ring."""

    row: np.ndarray
    ring_no: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray


class _Segments(NamedTuple):
    """Edge segments that each span one `slab` of the given `height`, from x = `top` to x = `bottom`."""

    row: np.ndarray
    ring_no: np.ndarray
    slab: np.ndarray
    height: np.ndarray
    top: np.ndarray
    bottom: np.ndarray

    def at(self, index: np.ndarray) -> _Segments:
        return _Segments(*(column[index] for column in self))


def compute_tissue_areas(
    edges: Edges, n_patches: np.ndarray, width: int, height: int, step: int
) -> np.ndarray:
    """Return each patch's tissue area in row-major order. Each row has `n_patches` patches, `step` apart from x = 0."""
    row_offsets = np.cumsum(n_patches) - n_patches
    areas = np.zeros(n_patches.sum() + 1)
    for segments in _resolve_crossings(_split_at_vertices(edges, height)):
        transitions = _tissue_transitions(segments)
        segments, weight = (
            segments.at(transitions != 0),
            (transitions * segments.height)[transitions != 0],
        )
        left, right = np.minimum(segments.top, segments.bottom), np.maximum(
            segments.top, segments.bottom
        )
        offset, n = row_offsets[segments.row], n_patches[segments.row]
        # The segment intersects the patches in [start, stop); those from `stop` on lie entirely to its right.
        start, stop = (
            np.clip(np.ceil(x / step), 0, n).astype(np.int64)
            for x in (left - width, right)
        )
        deltas = np.bincount(offset + stop, weight, len(areas)) - np.bincount(
            offset + n, weight, len(areas)
        )
        seg_idx, column = _expand_ranges(start, stop)
        near, far = (
            _mean_right_offset(column * step + dx, left[seg_idx], right[seg_idx])
            for dx in (0, width)
        )
        areas += width * np.cumsum(deltas) + np.bincount(
            offset[seg_idx] + column, weight[seg_idx] * (far - near), len(areas)
        )
    return areas[:-1]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges [start, end) into flat arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (ends - np.cumsum(ends - starts))[range_idx],
    )


def _split_at_vertices(edges: Edges, height: int) -> Iterator[_Segments]:
    """Split edges at the y coordinate of every vertex in their row, yielding bounded-size batches of segments."""
    endpoints = [
        edges.row * (height + 1) + np.clip(y, 0, height) for y in (edges.y1, edges.y2)
    ]
    boundaries = np.unique(endpoints)
    first, last = np.searchsorted(boundaries, endpoints)
    n_segments = np.cumsum(
        np.bincount(first, minlength=len(boundaries))
        - np.bincount(last, minlength=len(boundaries))
    )
    batch_starts = np.unique(
        np.cumsum(n_segments) // _MAX_SEGMENTS_PER_BATCH, return_index=True
    )[1]
    for start, end in zip(
        batch_starts, [*batch_starts[1:], len(boundaries)], strict=True
    ):
        edge_idx, slab = _expand_ranges(
            np.clip(first, start, end), np.clip(last, start, end)
        )
        row, ring_no, x1, y1, x2, y2 = (column[edge_idx] for column in edges)
        upper, lower = boundaries[slab] % (height + 1), boundaries[slab + 1] % (
            height + 1
        )
        top, bottom = (x1 + (y - y1) / (y2 - y1) * (x2 - x1) for y in (upper, lower))
        yield _Segments(row, ring_no, slab, (lower - upper).astype(float), top, bottom)


def _resolve_crossings(batches: Iterator[_Segments]) -> Iterator[_Segments]:
    """Split slabs until no segments cross within them, yielding segments sorted by slab and then left to right.

    Checking adjacent pairs is sufficient: if any two segments in a slab cross, so do two that are adjacent at
    mid-height.
    """
    for batch in batches:
        stack = [batch]
        while stack:
            segments = stack.pop()
            segments = segments.at(
                np.lexsort((segments.top + segments.bottom, segments.slab))
            )
            top_gap = np.diff(segments.top)
            bottom_gap = np.diff(segments.bottom)
            tol = _TOLERANCE + 8 * np.spacing(
                np.abs(segments.top[1:]) + np.abs(segments.bottom[1:])
            )
            crossings = np.flatnonzero(
                (np.diff(segments.slab) == 0) & (np.minimum(top_gap, bottom_gap) < -tol)
            )
            fractions = top_gap[crossings] / (
                top_gap[crossings] - bottom_gap[crossings]
            )
            order = np.argsort(np.abs(fractions - 0.5))
            slabs_to_split, nearest = np.unique(
                segments.slab[crossings[order]], return_index=True
            )
            needs_split = np.isin(segments.slab, slabs_to_split)
            yield segments.at(~needs_split)
            if len(slabs_to_split):
                slab = np.searchsorted(slabs_to_split, segments.slab[needs_split])
                stack += _bisect_segments(
                    segments.at(needs_split), slab, fractions[order][nearest][slab]
                )


def _bisect_segments(
    segments: _Segments, slab: np.ndarray, fraction: np.ndarray
) -> list[_Segments]:
    """Split each segment at a fraction of its height. Large results are returned as two batches to bound memory."""
    split_x = segments.top + fraction * (segments.bottom - segments.top)
    upper = segments._replace(
        slab=2 * slab, height=fraction * segments.height, bottom=split_x
    )
    lower = segments._replace(
        slab=2 * slab + 1, height=(1 - fraction) * segments.height, top=split_x
    )
    if 2 * len(slab) > _MAX_SEGMENTS_PER_BATCH:
        return [upper, lower]
    return [_Segments(*map(np.concatenate, zip(upper, lower, strict=True)))]


def _tissue_transitions(segments: _Segments) -> np.ndarray:
    """Return 1 for segments that enter tissue, -1 for those that exit it, and 0 otherwise.

    A ring crosses each slab an even number of times, so its entries and exits alternate.
    """
    signs = np.empty(len(segments.slab), np.int64)
    signs[np.argsort(segments.ring_no, kind="stable")] = 1 - 2 * (
        np.arange(len(signs)) % 2
    )
    in_exterior, in_holes = (
        np.cumsum(signs * mask)
        for mask in (segments.ring_no == 0, segments.ring_no > 0)
    )
    return np.diff(in_exterior * (in_holes == 0), prepend=0)


def _mean_right_offset(
    x: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the distance of `x` to the right of a segment, clamped at 0 and averaged over the segment's height."""
    overlap = np.clip(x, left, right) - left
    return overlap**2 / np.maximum(2 * (right - left), _TOLERANCE) + np.maximum(
        x - right, 0
    )
