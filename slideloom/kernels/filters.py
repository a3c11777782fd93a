"""Neighbourhood filters for a single image block.

Each filter treats the array boundary as the image boundary. At interior block edges the result is invalid within the
filter radius, so callers must include a halo of that width and crop it afterwards.
"""

from __future__ import annotations

import numpy as np

# Windows up to this size have fewer than 256 pixels, so their counts fit in a uint8.
_SMALL_WINDOW = 15


def saturation(rgb: np.ndarray) -> np.ndarray:
    """Compute HSV saturation as 255 * (max - min) / max over the channels, rounded half up; 0 for black."""
    red, green, blue = np.moveaxis(rgb, -1, 0)
    high = np.maximum(np.maximum(red, green), blue).astype(np.uint32)
    low = np.minimum(np.minimum(red, green), blue)
    return ((510 * (high - low) + high) // np.maximum(2 * high, 1)).astype(np.uint8)


def _vertical_window_sum(values: np.ndarray, before: int, after: int) -> np.ndarray:
    """Compute a sliding sum down each column over offsets [-before, after]."""
    n = len(values)
    prefix_sums = np.zeros((n + 1, values.shape[1]), np.int32)
    np.cumsum(values, axis=0, out=prefix_sums[1:])
    rows = np.arange(n)
    return (
        prefix_sums[np.minimum(rows + after + 1, n)]
        - prefix_sums[np.maximum(rows - before, 0)]
    )


def window_count(mask: np.ndarray, before: int, after: int) -> np.ndarray:
    """Count the set pixels at offsets [-before, after] on both axes. The cost is independent of the window size."""
    return _vertical_window_sum(
        _vertical_window_sum(mask, before, after).T, before, after
    ).T


def median_exceeds(values: np.ndarray, kernel_size: int, threshold: int) -> np.ndarray:
    """Return a mask of where `median_filter` would exceed the threshold, i.e. where most pixels in the window do."""
    radius, (h, w) = kernel_size // 2, values.shape
    n_above = window_count(
        np.pad(values > threshold, radius, mode="edge"), radius, radius
    )
    return (
        n_above[radius : radius + h, radius : radius + w]
        > kernel_size * kernel_size // 2
    )


def median_filter(values: np.ndarray, kernel_size: int) -> np.ndarray:
    """Apply a median filter with an odd `kernel_size` to a uint8 image, padding by edge replication."""
    if kernel_size > _SMALL_WINDOW:
        levels = np.unique(values)
        return levels[
            sum(
                median_exceeds(values, kernel_size, level).astype(np.intp)
                for level in levels
            )
        ]
    # Binary search for the medians, one bit at a time. Flattening makes each window offset a contiguous slice.
    h, w = values.shape
    stride = w + kernel_size - 1
    flat = np.append(
        np.pad(values, kernel_size // 2, mode="edge"), np.zeros(kernel_size, np.uint8)
    )
    neighbours = [
        flat[dy * stride + dx :][: h * stride]
        for dy in range(kernel_size)
        for dx in range(kernel_size)
    ]
    median = np.zeros(h * stride, np.uint8)
    for bit in range(7, -1, -1):
        candidate = median | np.uint8(1 << bit)
        n_at_least = np.zeros_like(median)
        for neighbour in neighbours:
            n_at_least += (neighbour >= candidate).view(np.uint8)
        median = np.where(
            n_at_least > kernel_size * kernel_size // 2, candidate, median
        )
    return median.reshape(h, stride)[:, :w]


def dilate(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    """Dilate a binary mask with a square kernel anchored at `kernel_size // 2`."""
    return window_count(mask, kernel_size // 2, (kernel_size - 1) // 2) > 0


def dilate_vertical(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    """Dilate along columns only. Applying this to both axes, in either order, is equivalent to `dilate`."""
    return _vertical_window_sum(mask, kernel_size // 2, (kernel_size - 1) // 2) > 0


def morphological_close(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    """Dilate and then erode with the same kernel. This is a no-op unless `kernel_size` is positive."""
    return ~dilate(~dilate(mask, kernel_size), kernel_size) if kernel_size > 0 else mask


def spread_squares(
    values: np.ndarray, size: int, combine: np.ufunc = np.add
) -> np.ndarray:
    """Expand each value into a square with that pixel as its top-left corner, reducing overlaps with `combine`.

    The result is `size - 1` smaller on both axes: it starts at the first pixel whose contributing corners are all
    inside the input.
    """
    for _ in range(2):
        n = len(values) - size + 1
        acc = values[:n].copy()
        for offset in range(1, size):
            combine(acc, values[offset : offset + n], out=acc)
        values = np.ascontiguousarray(acc.T)
    return values


def gaussian_blur(values: np.ndarray, radius: int) -> np.ndarray:
    """Apply a Gaussian blur of the given radius to the first two axes, reflecting about the edge pixels."""
    # Conventional default sigma when only the kernel size is specified.
    sigma = 0.3 * (radius - 1) + 0.8
    weights = np.exp(-np.arange(-radius, radius + 1) ** 2 / (2 * sigma**2))
    weights /= weights.sum()
    for _ in range(2):
        n = len(values)
        period = max(2 * n - 2, 1)
        wrapped_idx = np.arange(-radius, n + radius) % period
        padded = values[np.minimum(wrapped_idx, period - wrapped_idx)]
        values = sum(
            weight * padded[i : i + n] for i, weight in enumerate(weights)
        ).swapaxes(0, 1)
    return values


def cell_sums(
    values: np.ndarray, row_starts: np.ndarray, column_starts: np.ndarray
) -> np.ndarray:
    """Sum the values in each grid cell. The last row and column of cells extend to the end of the array."""
    return np.add.reduceat(
        np.add.reduceat(values, row_starts, axis=0, dtype=np.int64),
        column_starts,
        axis=1,
    )
