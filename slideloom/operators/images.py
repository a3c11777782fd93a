"""Whole-image operations: colour statistics, downsampling, cropping and export."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.pyramid import scale_side_to_fit
from slideloom.functions.rings import ring_extent
from slideloom.kernels.colour import encode_png
from slideloom.kernels.filters import cell_sums, saturation
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.blocks import (
    BLOCK,
    IMAGE_COLUMNS,
    TILE_SCHEMA,
    Box,
    get_block_box,
    split_channels,
    build_image_blocks,
    collect_chunks_with_tiles,
    read_pixels,
    get_image_metadata,
    to_tiles,
    unpack_bits,
)
from slideloom.operators.lookups import join_lookup
from slideloom.operators.masks import rasterise_rings
from slideloom.operators.patching import PATCH_SIZE
from slideloom.operators.scanlines import WORD_BITS


@dataclass(frozen=True)
class BlankThresholds:
    """Thresholds for detecting patches with no tissue, by mean colour or by the fraction of dark or bright pixels."""

    white_saturation: float = 5
    black_level: float = 40
    dark_level: int = 20
    dark_share: float = 0.05
    bright_level: int = 220
    bright_share: float = 0.2


DEFAULT_BLANK_THRESHOLDS = BlankThresholds()


def patch_side_sql(patch_size: int | str) -> str:
    """Return a SQL expression for the side length of a full-resolution patch, in pixels of the row's image."""
    return f"int(ceil({patch_size} / downsample))"


def measure_patch_colours(
    tiles: DataFrame,
    thresholds: BlankThresholds = DEFAULT_BLANK_THRESHOLDS,
    patch_size: int = PATCH_SIZE,
    block_size: int = BLOCK,
) -> DataFrame:
    """Compute colour statistics per patch and flag blank patches by mean colour and by dark or bright pixel fraction.

    The patch grid starts at the image origin, and edge patches are padded with black.
    """
    stat_columns = [
        "mean_saturation",
        "mean_r",
        "mean_g",
        "mean_b",
        "dark_fraction",
        "bright_fraction",
    ]

    def compute_patch_stats(block: KernelRow) -> Columns:
        side = block.side
        patch_grid = Box(*(-(-edge // side) for edge in get_block_box(block)))
        pixels = read_pixels(block, Box(*(edge * side for edge in patch_grid)))
        channels = np.ascontiguousarray(np.moveaxis(pixels, -1, 0))
        is_dark = channels.max(axis=0) < thresholds.dark_level
        is_bright = channels.min(axis=0) > thresholds.bright_level
        n_rows, n_columns = patch_grid.shape
        values = np.stack([saturation(pixels), *channels, is_dark, is_bright]).reshape(
            6, n_rows, side, n_columns, side
        )
        means = (
            values.sum(axis=2, dtype=np.int64)
            .sum(axis=3)
            .reshape(6, n_rows * n_columns)
            / side**2
        )
        origins = {
            axis: index * side * block.downsample
            for axis, index in patch_grid.positions().items()
        }
        return origins | dict(zip(stat_columns, means, strict=True))

    tiles_with_side = tiles.selectExpr("*", f"{patch_side_sql(patch_size)} AS side")
    blocks = build_image_blocks(
        tiles_with_side, f"if({block_size} % side = 0, 0, side)", block_size
    )
    return map_rows(
        blocks,
        compute_patch_stats,
        "x int, y int, " + ", ".join(f"{name} double" for name in stat_columns),
    ).selectExpr(
        "*",
        f"mean_saturation < {thresholds.white_saturation} AS is_white",
        f"greatest(mean_r, mean_g, mean_b) < {thresholds.black_level} AS is_black",
        f"dark_fraction > {thresholds.dark_share} AS too_dark",
        f"bright_fraction > {thresholds.bright_share} AS too_bright",
    )


def _sum_masked_saturation(block: KernelRow) -> Columns:
    box, words = get_block_box(block), block.words
    aligned_box = box._replace(right=box.right + -box.right % WORD_BITS)
    saturation_by_word = saturation(read_pixels(block, aligned_box)).reshape(
        box.shape[0], -1, WORD_BITS
    )
    mask = unpack_bits(words["bits"])
    totals = (
        saturation_by_word[words["y"] - box.top, words["word"] - box.left // WORD_BITS]
        * mask
    ).sum(axis=1)
    contour_nos, contour_index = np.unique(words["contour_no"], return_inverse=True)
    return {
        "contour_no": contour_nos,
        "n": np.bincount(contour_index, mask.sum(axis=1)),
        "total": np.bincount(contour_index, totals),
    }


def classify_contours_by_saturation(
    contours: DataFrame,
    tiles: DataFrame,
    min_saturation: float = 15.5,
    large_percent: int = 5,
    block_size: int = BLOCK,
) -> DataFrame:
    """Return each contour's `n_pixels`, `mean_saturation` and a `keep` flag that marks stained tissue.

    Contours that are too large to be a pen mark, or too small to classify, are kept regardless of colour.
    """
    keys = ["slide_id", "contour_no"]
    contours_with_metadata = join_lookup(
        contours.drop("holes"), get_image_metadata(tiles)
    )
    words = (
        rasterise_rings(contours_with_metadata, keys)
        .groupBy(*keys, "y", "word")
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    block_exprs = (
        f"int(word * {WORD_BITS} div {block_size}) AS block_x",
        f"int(y div {block_size}) AS block_y",
    )
    words_by_block = join_lookup(
        words, get_image_metadata(tiles).select("slide_id", "level_w", "level_h")
    ).selectExpr("*", *block_exprs)
    blocks = collect_chunks_with_tiles(
        words_by_block,
        "words",
        ["contour_no", "y", "word", "bits"],
        tiles,
        "0",
        block_size,
    )
    partial_sums = map_rows(
        blocks, _sum_masked_saturation, "contour_no bigint, n bigint, total bigint"
    )
    saturation_stats = partial_sums.groupBy(*keys).agg(
        *exprs("sum(n) AS n", "try_divide(sum(total), sum(n)) AS mean_saturation")
    )
    contours_with_extent = contours_with_metadata.withColumns(
        {"w": ring_extent("ring", "x"), "h": ring_extent("ring", "y")}
    )
    is_large = (
        f"100D * w * h > {large_percent}D * level_w * level_h * downsample * downsample"
    )
    keep_expr = f"{is_large} OR least(w, h) < downsample OR coalesce(mean_saturation > {min_saturation}, true) AS keep"
    return contours_with_extent.join(saturation_stats, keys, "left").selectExpr(
        *keys, "coalesce(n, 0) AS n_pixels", "mean_saturation", keep_expr
    )


def _downsample_bin_edges(
    source_start: int, source_end: int, n_source: int, n_target: int
) -> tuple[int, np.ndarray]:
    """Return the first target pixel and the source edges of the bins that start in [`source_start`, `source_end`)."""
    start, stop = (
        min(-(-edge * n_target // n_source), n_target)
        for edge in (source_start, source_end)
    )
    return start, np.arange(start, stop + 1) * n_source // n_target


def _downsample_block(block: KernelRow) -> Columns:
    box = get_block_box(block)
    left, xs = _downsample_bin_edges(box.left, box.right, block.used_w, block.new_w)
    top, ys = _downsample_bin_edges(box.top, box.bottom, block.used_h, block.new_h)
    sums = cell_sums(
        read_pixels(block, Box(xs[0], ys[0], xs[-1], ys[-1])),
        ys[:-1] - ys[0],
        xs[:-1] - xs[0],
    )
    counts = np.outer(np.diff(ys), np.diff(xs))[..., None]
    means = ((2 * sums + counts) // (2 * counts)).astype(np.uint8)
    return to_tiles(means, Box(left, top, left + len(xs) - 1, top + len(ys) - 1))


def _downsample(tiles: DataFrame, block_size: int) -> DataFrame:
    """Downsample the top-left `used_w` by `used_h` pixels of each image to `new_w` by `new_h` by averaging."""
    factor = "greatest(ceil(used_w / new_w), ceil(used_h / new_h))"
    is_block_aligned = f"used_w = {factor} * new_w AND used_h = {factor} * new_h AND {block_size} % {factor} = 0"
    blocks = build_image_blocks(
        tiles.filter("new_w > 0 AND new_h > 0"),
        f"if({is_block_aligned}, 0, {factor})",
        block_size,
    )
    downsampled = map_rows(
        blocks, _downsample_block, TILE_SCHEMA, keep=("slide_id", "new_w", "new_h")
    )
    return downsampled.withColumnsRenamed({"new_w": "level_w", "new_h": "level_h"})


def downsample_by_factor(
    tiles: DataFrame, factor: int, block_size: int = BLOCK
) -> DataFrame:
    """Downsample each tiled image by averaging `factor` by `factor` windows, dropping leftover rows and columns."""
    target_size_exprs = [f"int(level_{dim} div {factor}) AS new_{dim}" for dim in "wh"]
    used_size_exprs = [
        f"level_{dim} - level_{dim} % {factor} AS used_{dim}" for dim in "wh"
    ]
    return _downsample(
        tiles.selectExpr("*", *target_size_exprs, *used_size_exprs), block_size
    )


def downsample_to_fit(
    tiles: DataFrame, max_side: int, block_size: int = BLOCK
) -> DataFrame:
    """Downsample each tiled image by averaging, if needed, so that neither side exceeds `max_side`."""
    target_sizes = {
        "new_w": F.greatest(
            scale_side_to_fit("level_w", "level_h", max_side), F.lit(1)
        ),
        "new_h": F.greatest(
            scale_side_to_fit("level_h", "level_w", max_side), F.lit(1)
        ),
    }
    return _downsample(
        tiles.selectExpr("*", "level_w AS used_w", "level_h AS used_h").withColumns(
            target_sizes
        ),
        block_size,
    )


def crop_to_roi(
    tiles: DataFrame, rois: DataFrame, block_size: int = BLOCK
) -> DataFrame:
    """Crop each tiled image to its slide's `roi`. Images without one are left uncropped."""
    crop_columns = {}
    for axis, size_column in (("x", "level_w"), ("y", "level_h")):
        offset = f"int(greatest(roi.{axis}1 div downsample, 0))"
        crop_columns[f"tile_{axis}"] = F.expr(f"tile_{axis} - {offset}")
        crop_columns[size_column] = F.expr(
            f"int(least(roi.{axis}2 div downsample, {size_column})) - {offset}"
        )
    cropped = join_lookup(tiles, rois, "left").withColumns(crop_columns).drop("roi")
    return blocks_to_tiles(build_image_blocks(cropped, block_size=block_size))


def blocks_to_tiles(blocks: DataFrame) -> DataFrame:
    """Convert blocks back to unique tiles, filling with black where source data is missing or corrupt."""

    def retile(block: KernelRow) -> Columns:
        return to_tiles(read_pixels(block, get_block_box(block)), get_block_box(block))

    return map_rows(blocks, retile, TILE_SCHEMA, keep=IMAGE_COLUMNS)


def explode_tile_pixels(tiles: DataFrame) -> DataFrame:
    """Return one (slide_id, x, y, r, g, b) row per pixel. The tiles must be valid and deduplicated."""

    def unpack_pixels(tile: KernelRow) -> Columns:
        box = Box(tile.tile_x, tile.tile_y, tile.tile_x + tile.w, tile.tile_y + tile.h)
        return box.positions() | split_channels(np.frombuffer(tile.rgb, np.uint8))

    return map_rows(tiles, unpack_pixels, "x int, y int, r int, g int, b int")


def explode_covered_pixels(
    tiles: DataFrame, record_dtype: np.dtype, schema: str
) -> DataFrame:
    """Like `explode_tile_pixels`, but only for the covered pixels of tiles that have `figures`.

    A pixel is covered if the first field of its record is nonzero. Record fields listed in `schema` are included.
    """

    def unpack_pixels(tile: KernelRow) -> Columns:
        box = Box(tile.tile_x, tile.tile_y, tile.tile_x + tile.w, tile.tile_y + tile.h)
        records = np.frombuffer(tile.figures, record_dtype)
        pixels = np.frombuffer(tile.rgb, np.uint8).reshape(-1, 3)
        is_covered = records[record_dtype.names[0]] != 0
        record_columns = {
            name: records[name][is_covered] for name in record_dtype.names
        }
        return (
            box.positions(is_covered.reshape(box.shape))
            | record_columns
            | split_channels(pixels[is_covered])
        )

    return map_rows(tiles.filter("figures IS NOT NULL"), unpack_pixels, schema)


def encode_png_pages(tiles: DataFrame, page_size: int = 2048) -> DataFrame:
    """Encode each image as `png` for viewing. Images larger than `page_size` are split into pages at (page_x, page_y)."""

    def encode_page(page: KernelRow) -> Columns:
        box = get_block_box(page)
        (h, w), png = box.shape, encode_png(read_pixels(page, box))
        return {
            "page_x": [box.left],
            "page_y": [box.top],
            "w": [w],
            "h": [h],
            "png": [png],
        }

    return map_rows(
        build_image_blocks(tiles, "0", page_size),
        encode_page,
        "page_x int, page_y int, w int, h int, png binary",
    )
