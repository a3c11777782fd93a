"""Render heatmap overlays on slide images."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.kernels.colour import colour_ramp, apply_colour_map
from slideloom.kernels.filters import gaussian_blur
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    TILE_WITH_STATS_SCHEMA,
    IMAGE_COLUMNS,
    TILE_SCHEMA,
    Box,
    join_to_blocks,
    get_block_box,
    gather,
    build_image_blocks,
    read_pixels,
    get_image_metadata,
    to_tiles_with_stats,
    explode_to_blocks,
    unpack_bits,
)
from slideloom.operators.heat import (
    accumulate_squares,
    group_squares_by_block,
    to_squares,
)
from slideloom.operators.images import (
    explode_covered_pixels,
    crop_to_roi,
    patch_side_sql,
    downsample_by_factor,
    downsample_to_fit,
)
from slideloom.operators.lookups import join_lookup, materialize_unless_small
from slideloom.operators.masks import build_tissue_bitmask
from slideloom.operators.patching import PATCH_SIZE
from slideloom.operators.scanlines import WORD_BITS
from slideloom.runtime import materialise

_PIXEL_STATS_DTYPE = np.dtype(
    [("n_patches", "<i8"), ("heat", "<f8"), ("painted", bool)]
)


@dataclass(frozen=True)
class HeatmapStyle:
    """Heatmap rendering options.

    Attributes:
        colour_map: a name in `COLOUR_MAPS`, or colours from low to high, such as "#000000,#ff0000,#ffff00".
        alpha: opacity of the overlay when blended with the slide.
        white_canvas: render on a white background instead of the slide.
        inside_tissue: restrict the overlay to the tissue contours.
        use_holes: exclude contour holes from the overlay.
        blur: blur heat and colours with a radius of one patch stride.
        overlap: the fraction by which neighbouring patches overlap, which determines the stride.
        threshold: if set, binarise patch values and render only those at or above it. A negative threshold means
            1 divided by the slide's patch count.
        shrink_factor: downsample the output image by this factor.
        max_size: if set, downsample the output image so that neither side exceeds it.
        patch_size: the patch side length at full resolution, or the name of the tile column that holds it per slide.
        keep_figures: also store per-pixel heat and patch counts for `explode_heatmap_pixels`. They take six times
            as much storage.
    """

    colour_map: str = "jet"
    alpha: float = 0.4
    white_canvas: bool = False
    inside_tissue: bool = True
    use_holes: bool = True
    blur: bool = False
    overlap: float = 0.5
    threshold: float | None = None
    shrink_factor: int = 1
    max_size: int | None = None
    patch_size: int | str = PATCH_SIZE
    keep_figures: bool = False

    def __post_init__(self) -> None:
        colour_ramp(self.colour_map)
        if not (
            0 <= self.alpha <= 1 and 0 <= self.overlap < 1 and self.shrink_factor >= 1
        ):
            raise ValueError(
                "alpha and overlap must be fractions, and shrink_factor at least 1"
            )


def _blur_margin_sql(style: HeatmapStyle) -> str:
    """Return SQL for the combined radius of the two blur passes (heat, then colours)."""
    return f"2 * int(side * (1 - {style.overlap}D))" if style.blur else "0"


def build_heatmap_canvas(
    tiles: DataFrame, contours: DataFrame, style: HeatmapStyle, block_size: int = BLOCK
) -> DataFrame:
    """Build the image blocks and `tissue` masks shared by all heatmaps of a slide."""
    tiles_with_margin = tiles.selectExpr(
        "*", f"{patch_side_sql(style.patch_size)} AS side"
    ).selectExpr("*", f"{_blur_margin_sql(style)} margin")
    blocks = build_image_blocks(tiles_with_margin, "margin", block_size)
    if not style.inside_tissue:
        return blocks
    image_metadata = materialize_unless_small(get_image_metadata(tiles_with_margin))
    polygons = contours.select("slide_id", "contour_no", "ring", "holes")
    polygons = join_lookup(
        polygons, image_metadata.select("slide_id", "downsample", "level_w", "level_h")
    )
    mask_words = explode_to_blocks(
        join_lookup(build_tissue_bitmask(polygons, style.use_holes), image_metadata),
        (
            f"word * {WORD_BITS} - margin",
            f"word * {WORD_BITS} + {WORD_BITS - 1} + margin",
        ),
        ("y - margin", "y + margin"),
        block_size,
    )
    return join_to_blocks(blocks, gather(mask_words, "tissue", ["y", "word", "bits"]))


def add_heat(
    canvas: DataFrame,
    ranked_patches: DataFrame,
    image_metadata: DataFrame,
    style: HeatmapStyle,
    block_size: int = BLOCK,
) -> DataFrame:
    """Join patches (slide_id, x, y, percentile) to the `build_heatmap_canvas` blocks they overlap."""
    patch_values = ranked_patches.selectExpr(
        "slide_id", "x", "y", "percentile / 100 AS value"
    )
    if style.threshold is not None:
        threshold_sql = f"{style.threshold}D"
        if style.threshold < 0:
            patch_values = join_lookup(
                patch_values, patch_values.groupBy("slide_id").count()
            )
            threshold_sql = "1 / count"
        patch_values = patch_values.withColumn(
            "value", F.expr(f"double(value >= {threshold_sql})")
        )
    squares = to_squares(join_lookup(patch_values, image_metadata), style.patch_size)
    return join_to_blocks(
        canvas,
        group_squares_by_block(squares, _blur_margin_sql(style), block_size).select(
            *BLOCK_KEY, "squares"
        ),
    )


def _tissue_mask(mask_words: Columns, box: Box) -> np.ndarray:
    aligned_box = box._replace(
        left=box.left - box.left % WORD_BITS, right=box.right + -box.right % WORD_BITS
    )
    h, w = aligned_box.shape
    bits = np.zeros((h, w // WORD_BITS), np.int64)
    bits[mask_words["y"] - box.top, mask_words["word"] - box.left // WORD_BITS] = (
        mask_words["bits"]
    )
    return unpack_bits(bits.ravel()).reshape(h, w)[box.within(aligned_box)]


def _render_block(block: KernelRow, style: HeatmapStyle) -> Columns:
    window = get_block_box(block, block.margin)
    blur_radius = block.margin // 2
    counts, totals = accumulate_squares(block, window)
    heat = totals / np.maximum(counts, 1)
    overlay_mask = counts > 0
    if style.threshold is not None:
        heat, overlay_mask = np.rint(heat), totals > 0
    if style.inside_tissue:
        overlay_mask &= _tissue_mask(block.tissue, window)
    if blur_radius:
        heat = gaussian_blur(heat, blur_radius)

    canvas = (
        np.full((*window.shape, 3), 255.0)
        if style.white_canvas
        else read_pixels(block, window).astype(float)
    )
    colours = canvas.copy()
    colours[overlay_mask] = apply_colour_map(heat[overlay_mask], style.colour_map)
    if blur_radius:
        colours = gaussian_blur(colours, blur_radius)
    pixels = np.rint(canvas + style.alpha * (colours - canvas)).astype(np.uint8)
    interior = get_block_box(block).within(window)
    pixel_stats = np.rec.fromarrays(
        [counts[interior], heat[interior], overlay_mask[interior]], _PIXEL_STATS_DTYPE
    )
    tiles = to_tiles_with_stats(
        pixels[interior], np.asarray(pixel_stats), get_block_box(block)
    )
    stats_by_tile = [
        np.frombuffer(buffer or b"", _PIXEL_STATS_DTYPE) for buffer in tiles["figures"]
    ]
    overlay_heat = [records["heat"][records["painted"]] for records in stats_by_tile]
    return tiles | {
        "n_painted": [len(values) for values in overlay_heat],
        "total_heat": [values.sum() for values in overlay_heat],
    }


def render_tiles(blocks: DataFrame, style: HeatmapStyle) -> DataFrame:
    """Render blocks from `add_heat` into tiles of the full images, each with its `n_painted` and `total_heat`."""
    schema = f"{TILE_WITH_STATS_SCHEMA if style.keep_figures else TILE_SCHEMA}, n_painted int, total_heat double"
    return map_rows(
        blocks, lambda block: _render_block(block, style), schema, IMAGE_COLUMNS
    )


def crop_and_resize_images(
    images: DataFrame, style: HeatmapStyle, rois: DataFrame | None = None
) -> DataFrame:
    """Crop materialised heatmap tiles to `rois`, if given, and downsample them according to `style`."""
    if rois is not None:
        images = materialise(crop_to_roi(images, rois))
    if style.shrink_factor > 1:
        images = materialise(downsample_by_factor(images, style.shrink_factor))
    return (
        images if style.max_size is None else downsample_to_fit(images, style.max_size)
    )


def explode_heatmap_pixels(tiles: DataFrame) -> DataFrame:
    """Explode tiles rendered with `keep_figures` into covered pixels with `n_patches`, `heat`, `painted` and colour."""
    schema = "x int, y int, n_patches bigint, heat double, painted boolean, r int, g int, b int"
    return explode_covered_pixels(tiles, _PIXEL_STATS_DTYPE, schema)


def summarise_rendered_tiles(tiles: DataFrame) -> DataFrame:
    """Aggregate `render_tiles` output into the overlay pixel count `n_painted` and `mean_heat` per slide."""
    agg_exprs = exprs(
        "sum(n_painted) AS n_painted",
        "try_divide(sum(total_heat), sum(n_painted)) AS mean_heat",
    )
    return tiles.groupBy("slide_id").agg(*agg_exprs)
