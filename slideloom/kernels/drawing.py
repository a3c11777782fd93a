"""Rasterisation of lines and numeric labels."""

from __future__ import annotations

import numpy as np

# 3x5 bitmap font for the digits 0 to 9 and the minus sign. Each glyph is followed by a blank column.
_FONT = (
    "### .#. ### ### #.# ### ### ### ### ### ... ",
    "#.# ##. ..# ..# #.# #.. #.. ..# #.# #.# ... ",
    "#.# .#. ### ### ### ### ### ..# ### ### ### ",
    "#.# .#. #.. ..# ..# ..# #.# ..# #.# ..# ... ",
    "### ### ### ### ..# ### ### ..# ### ### ... ",
)
_GLYPHS = dict(
    zip(
        "0123456789-",
        np.hsplit(np.array([list(line) for line in _FONT]) == "#", 11),
        strict=True,
    )
)


def rasterise_lines(
    starts: np.ndarray, ends: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return one (x, y) pixel per step along each line's major axis, clipping only that axis to [0, `size`)."""
    lines = np.arange(len(starts))
    axis = np.abs(ends - starts).argmax(axis=1)
    first = np.maximum(np.minimum(starts, ends)[lines, axis], 0)
    n_steps = np.maximum(
        np.minimum(np.maximum(starts, ends)[lines, axis] + 1, size[axis]) - first, 0
    )
    line_idx = np.repeat(lines, n_steps)
    offsets = (
        np.arange(len(line_idx))
        - (np.cumsum(n_steps) - n_steps - first + starts[lines, axis])[line_idx]
    )
    length = (ends - starts)[lines, axis]
    slope = (ends - starts) / np.where(length == 0, 1, length)[:, None]
    return starts[line_idx] + np.floor(offsets[:, None] * slope[line_idx] + 0.5).astype(
        np.int64
    )


def round_stroke_mask(
    points: np.ndarray, width: int, shape: tuple[int, int]
) -> np.ndarray:
    """Return a mask of the pixels within `width` / 2 of any (x, y) point. Memory use is independent of `width`."""
    (h, w), (x, y) = shape, points.T
    deltas = np.zeros((h, w + 1), np.int32)
    first_row = np.maximum(y - width // 2, 0)
    for row in (first_row + dy for dy in range(min(width + 1, h))):
        half_chord_sq = width**2 / 4 - (row - y) ** 2.0
        in_stroke = (half_chord_sq >= 0) & (row < h)
        half_chord = np.sqrt(half_chord_sq[in_stroke]).astype(np.int64)
        np.add.at(deltas, (row[in_stroke], np.clip(x[in_stroke] - half_chord, 0, w)), 1)
        np.add.at(
            deltas, (row[in_stroke], np.clip(x[in_stroke] + half_chord + 1, 0, w)), -1
        )
    return np.cumsum(deltas[:, :-1], axis=1) > 0


def rasterise_number(number: int) -> np.ndarray:
    """Return the (x, y) pixels of a rendered number, relative to its centre."""
    bitmap = np.hstack([_GLYPHS[character] for character in str(number)])
    return np.argwhere(bitmap.T) - (bitmap.shape[1] // 2 - 1, len(bitmap) // 2)
