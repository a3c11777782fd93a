"""Tissue segmentation by thresholding colour saturation.

Tiles may carry per-slide `mthresh`, `sthresh` and `close_size` columns; missing columns default to the preset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.kernels.filters import (
    morphological_close,
    dilate_vertical,
    median_exceeds,
    median_filter,
    saturation,
)
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.blocks import (
    BLOCK,
    TILE_COLUMNS,
    TILE_SCHEMA,
    Box,
    get_block_box,
    build_image_blocks,
    read_pixels,
    to_tiles,
)
from slideloom.operators.lookups import join_lookup
from slideloom.operators.masks import merge_adjacent_runs
from slideloom.operators.ordering import over, cumulative_window_sql
from slideloom.presets import DEFAULT_PRESET, Preset
from slideloom.runtime import materialise

# Morphological closing runs within each block for kernels up to this size.
LARGE_CLOSING_SIZE = 128


def _with_settings(tiles: DataFrame, preset: Preset, *names: str) -> DataFrame:
    return tiles.withColumns(
        {
            name: F.lit(getattr(preset, name))
            for name in names
            if name not in tiles.columns
        }
    )


def _build_smoothing_blocks(
    tiles: DataFrame, preset: Preset, block_size: int
) -> DataFrame:
    return build_image_blocks(
        _with_settings(tiles, preset, "mthresh"), "mthresh div 2", block_size
    )


def _smooth_block(block: KernelRow) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's saturation before and after median filtering."""
    window = get_block_box(block, block.mthresh // 2)
    raw = saturation(read_pixels(block, window))
    block_slice = get_block_box(block).within(window)
    return raw[block_slice], median_filter(raw, block.mthresh)[block_slice]


def compute_pixel_saturation(
    tiles: DataFrame, preset: Preset = DEFAULT_PRESET, block_size: int = BLOCK
) -> DataFrame:
    """Compute each pixel's `saturation` and its `smoothed` value, median-filtered to remove dust."""

    def smooth(block: KernelRow) -> Columns:
        raw, smoothed = _smooth_block(block)
        return get_block_box(block).positions() | {
            "saturation": raw.ravel(),
            "smoothed": smoothed.ravel(),
        }

    return map_rows(
        _build_smoothing_blocks(tiles, preset, block_size),
        smooth,
        "x int, y int, saturation int, smoothed int",
    )


def find_otsu_thresholds(
    tiles: DataFrame, preset: Preset = DEFAULT_PRESET, block_size: int = BLOCK
) -> DataFrame:
    """Find the Otsu `threshold` of each slide's smoothed saturation and count the pixels above it.

    Each block is reduced to a histogram, so the search runs over at most 256 rows per slide.
    """

    def compute_histogram(block: KernelRow) -> Columns:
        counts = np.bincount(_smooth_block(block)[1].ravel())
        return {"level": np.flatnonzero(counts), "n": counts[counts > 0]}

    histograms = map_rows(
        _build_smoothing_blocks(tiles, preset, block_size),
        compute_histogram,
        "level int, n bigint",
    )
    cumulative_window = cumulative_window_sql(["slide_id"], "level")
    slide_window = over(["slide_id"])
    candidates = (
        histograms.groupBy("slide_id", "level")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "slide_id",
            "level",
            f"sum(n) {cumulative_window} AS n_low",
            f"sum(n) {slide_window} - sum(n) {cumulative_window} AS n_high",
            f"sum(n * level) {cumulative_window} AS sum_low",
            f"sum(n * level) {slide_window} - sum(n * level) {cumulative_window} AS sum_high",
        )
    )
    between_class_variance = (
        "try_divide(pow(sum_high * n_low - sum_low * n_high, 2), n_low * n_high)"
    )
    best = candidates.groupBy("slide_id").agg(
        *exprs(
            f"max_by(struct(level, n_low, n_high), struct({between_class_variance}, -level)) AS cut"
        )
    )
    # A uniform image cannot be split. Its threshold is 0, so any non-zero saturation counts as tissue.
    n_tissue = "if(cut.n_high = 0 AND cut.level > 0, cut.n_low, cut.n_high)"
    return best.selectExpr(
        "slide_id",
        "if(cut.n_high = 0, 0, cut.level) AS threshold",
        "cut.n_low + cut.n_high AS n_pixels",
        f"{n_tissue} AS n_tissue",
        f"{n_tissue} / (cut.n_low + cut.n_high) AS tissue_fraction",
    )


def _dilate_along_axis(
    masks: DataFrame, axis: str, mask_values: Sequence[bool]
) -> DataFrame:
    """Dilate tissue (True) or background (False) by `close_size` along one axis, for each of `mask_values` in order.

    The mask is stored in the tiles' red channel. Each task holds one row or column of tiles at a time.
    """
    shared_columns = [column for column in masks.columns if column not in TILE_COLUMNS]
    strip_key = "tile_y" if axis == "x" else "tile_x"

    def dilate_strip(strip: KernelRow) -> Columns:
        x, y, w, h = (strip.tiles[name] for name in TILE_COLUMNS[:4])
        box = Box(x.min(), y.min(), (x + w).max(), (y + h).max())
        pixels = read_pixels(strip, box)
        for line in pixels[..., 0] if axis == "x" else pixels[..., 0].T:
            for value in mask_values:
                line[
                    dilate_vertical(line[:, None] == value, strip.close_size)[:, 0]
                ] = value
        return to_tiles(pixels, box)

    strips = masks.groupBy(*shared_columns, strip_key).agg(
        F.collect_list(F.struct(*TILE_COLUMNS)).alias("tiles")
    )
    return map_rows(strips, dilate_strip, TILE_SCHEMA, shared_columns)


def _close_in_strips(tiles: DataFrame, block_size: int) -> DataFrame:
    """Threshold the tiles and apply a separable closing. The returned settings make further masking a no-op."""

    def apply_threshold(block: KernelRow) -> Columns:
        box = get_block_box(block)
        window = get_block_box(block, block.mthresh // 2)
        is_tissue = median_exceeds(
            saturation(read_pixels(block, window)), block.mthresh, block.sthresh
        )
        return to_tiles(
            is_tissue[box.within(window)][..., None] * np.uint8([1, 0, 0]), box
        )

    shared_columns = [column for column in tiles.columns if column not in TILE_COLUMNS]
    masks = map_rows(
        build_image_blocks(tiles, "mthresh div 2", block_size),
        apply_threshold,
        TILE_SCHEMA,
        shared_columns,
    )
    for axis, mask_values in (("x", [True]), ("y", [True, False]), ("x", [False])):
        masks = _dilate_along_axis(masks, axis, mask_values)
    return materialise(
        masks.withColumns(
            {"mthresh": F.lit(1), "sthresh": F.lit(0), "close_size": F.lit(0)}
        )
    )


def build_mask_blocks(tiles: DataFrame, preset: Preset, block_size: int) -> DataFrame:
    """Build blocks with their slide's threshold and enough margin for `compute_tissue_mask`.

    Large-kernel closings are applied up front, as their margins would replicate much of the image to each block.
    """
    if preset.use_otsu and "sthresh" not in tiles.columns:
        thresholds = find_otsu_thresholds(tiles, preset, block_size).selectExpr(
            "slide_id", "threshold AS sthresh"
        )
        tiles = join_lookup(tiles, materialise(thresholds))
    configured = _with_settings(tiles, preset, "mthresh", "sthresh", "close_size")
    has_large_kernel = F.col("close_size") > LARGE_CLOSING_SIZE
    if not (large_kernel_tiles := configured.filter(has_large_kernel)).isEmpty():
        configured = configured.filter(~has_large_kernel).unionByName(
            _close_in_strips(large_kernel_tiles, block_size)
        )
    with_margin = configured.selectExpr(
        "*", "1L + mthresh div 2 + greatest(close_size, 0) AS margin"
    )
    return build_image_blocks(with_margin, "margin", block_size)


def compute_tissue_mask(block: KernelRow, box: Box) -> np.ndarray:
    """Return the thresholded and closed mask for `box`, which may extend one pixel beyond the block."""
    window = get_block_box(block, block.margin)
    is_tissue = median_exceeds(
        saturation(read_pixels(block, window)), block.mthresh, block.sthresh
    )
    return morphological_close(is_tissue, block.close_size)[box.within(window)]


def compute_tissue_runs(
    tiles: DataFrame, preset: Preset = DEFAULT_PRESET, block_size: int = BLOCK
) -> DataFrame:
    """Run-length encode each slide's tissue mask as maximal horizontal runs (y, x_start, x_end)."""

    def find_runs(block: KernelRow) -> Columns:
        box = get_block_box(block)
        edges = box.positions(
            np.diff(
                compute_tissue_mask(block, box), axis=1, prepend=False, append=False
            )
        )
        return {
            "y": edges["y"][::2],
            "x_start": edges["x"][::2],
            "x_end": edges["x"][1::2] - 1,
        }

    return merge_adjacent_runs(
        map_rows(
            build_mask_blocks(tiles, preset, block_size),
            find_runs,
            "y int, x_start int, x_end int",
        )
    )
