"""Contour overlays on slide images, for visual review of a segmentation."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from slideloom.functions.basics import exprs
from slideloom.kernels.drawing import (
    rasterise_lines,
    rasterise_number,
    round_stroke_mask,
)
from slideloom.operators import scanlines
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    IMAGE_COLUMNS,
    TILE_SCHEMA,
    join_to_blocks,
    get_block_box,
    gather,
    collect_in_chunks,
    build_image_blocks,
    read_pixels,
    get_image_metadata,
    to_tiles,
    explode_to_blocks,
)
from slideloom.operators.contours import measure_contours
from slideloom.operators.lookups import join_lookup, materialize_unless_small

# Layers are listed in drawing order, so later ones cover earlier ones.
OVERLAY_COLOURS = {
    "tissue": (0, 255, 0),
    "hole": (0, 0, 255),
    "annotation": (255, 0, 0),
    "number": (0, 0, 0),
}
_LAYER_BITS = {name: 1 << index for index, name in enumerate(OVERLAY_COLOURS)}
_STROKE_COLUMNS = ["pen", "number", "x1", "y1", "x2", "y2"]


def _rasterise_strokes(lot: KernelRow) -> Columns:
    """Rasterise one chunk of a block's strokes into a per-pixel bitmask with one bit per layer."""
    box = get_block_box(lot)
    strokes = lot.strokes
    width = lot.pen_width
    origin = np.subtract(box[:2], width // 2)
    size = np.add(box.shape[::-1], 2 * (width // 2))
    starts, ends = (
        np.column_stack([strokes[f"x{end}"], strokes[f"y{end}"]]) - origin
        for end in "12"
    )
    layer_mask = np.zeros(box.shape, np.uint8)
    for layer_bit in np.unique(strokes["pen"]):
        indices = np.flatnonzero(strokes["pen"] == layer_bit)
        if layer_bit == _LAYER_BITS["number"]:
            points = np.concatenate(
                [
                    starts[i] + width * rasterise_number(strokes["number"][i])
                    for i in indices
                ]
            )
        else:
            points = rasterise_lines(starts[indices], ends[indices], size)
        layer_mask[
            round_stroke_mask(points - width // 2, width, box.shape)
        ] |= np.uint8(layer_bit)
    return {"pens": [layer_mask.tobytes()]}


def _merge_overlay_masks(block: KernelRow) -> np.ndarray:
    return reduce(
        np.bitwise_or, (np.frombuffer(mask, np.uint8) for mask in block.ink["pens"])
    )


def _apply_overlay(block: KernelRow) -> Columns:
    box = get_block_box(block)
    pixels = read_pixels(block, box)
    if len(block.ink["pens"]):
        layer_mask = _merge_overlay_masks(block).reshape(box.shape)
        for name, colour in OVERLAY_COLOURS.items():
            pixels[layer_mask & _LAYER_BITS[name] > 0] = colour
    return to_tiles(pixels, box)


def _build_number_strokes(contours: DataFrame, images: DataFrame) -> DataFrame:
    """Anchor each contour's number with a zero-length stroke at its centroid, or its box centre if it has no area."""
    measured = join_lookup(
        measure_contours(join_lookup(contours, images, "left_semi")), images
    )
    x = "floor(coalesce(centroid_x, x + w / 2) / downsample)"
    y = "floor(coalesce(centroid_y, y + h / 2) / downsample)"
    endpoints = f"{x} AS x1", f"{y} AS y1", f"{x} AS x2", f"{y} AS y2"
    return measured.selectExpr(
        *images.columns,
        f"{_LAYER_BITS['number']} AS pen",
        "contour_no AS number",
        *endpoints,
    )


def build_outline_overlay(
    tiles: DataFrame,
    contours: DataFrame,
    annotations: DataFrame | None = None,
    line_thickness: int | str = 50,
    block_size: int = BLOCK,
) -> DataFrame:
    """Rasterise contours, their holes and numbers, and `annotations` into masks (`ink`) for each block they touch.

    `line_thickness` is in full-resolution pixels and may be a SQL expression over the tiles. Strokes are round and
    at least one image pixel wide.
    """
    width_sql = f"greatest({line_thickness} div downsample, 1) AS pen_width"
    images = materialize_unless_small(
        get_image_metadata(tiles).selectExpr(
            "*", width_sql, f"{block_size} AS block_size"
        )
    )
    layer_sql = (
        f"if(ring_no = 0, {_LAYER_BITS['tissue']}, {_LAYER_BITS['hole']}) AS pen"
    )
    rings = scanlines.explode_rings(contours).selectExpr(
        "slide_id", layer_sql, "0L AS number", "ring"
    )
    if annotations is not None:
        rings = rings.union(
            annotations.selectExpr(
                "slide_id", str(_LAYER_BITS["annotation"]), "0L", "ring"
            )
        )
    strokes = scanlines.explode_edges(
        join_lookup(rings, images), "downsample"
    ).unionByName(_build_number_strokes(contours, images))

    padding = (
        f"pen_width * if(pen = {_LAYER_BITS['number']}, 1 + 2 * length(number), 1)"
    )
    extents = [
        (
            f"least({axis}1, {axis}2) - {padding}",
            f"greatest({axis}1, {axis}2) + {padding}",
        )
        for axis in "xy"
    ]
    shared_columns = ["level_w", "level_h", "pen_width", "block_size"]
    chunks = collect_in_chunks(
        explode_to_blocks(strokes, *extents, block_size),
        "strokes",
        _STROKE_COLUMNS,
        shared_columns,
    )
    return gather(
        map_rows(chunks, _rasterise_strokes, "pens binary", BLOCK_KEY), "ink", ["pens"]
    )


def draw_overlay(
    tiles: DataFrame, overlay: DataFrame, block_size: int = BLOCK
) -> DataFrame:
    """Return each image's tiles with the output of `build_outline_overlay` drawn on them in `OVERLAY_COLOURS`."""
    return map_rows(
        join_to_blocks(build_image_blocks(tiles, "0", block_size), overlay),
        _apply_overlay,
        TILE_SCHEMA,
        IMAGE_COLUMNS,
    )


def count_overlay_pixels(overlay: DataFrame) -> DataFrame:
    """Count each layer's visible pixels per overlaid slide, ignoring numbers: `n_tissue`, `n_hole`, `n_annotation`."""
    bits_by_column = {
        f"n_{name}": bit for name, bit in _LAYER_BITS.items() if name != "number"
    }

    def count_pixels(block: KernelRow) -> Columns:
        layer_mask = _merge_overlay_masks(block) % _LAYER_BITS["number"]
        return {
            name: [np.count_nonzero(layer_mask // bit == 1)]
            for name, bit in bits_by_column.items()
        }

    counts = map_rows(
        overlay, count_pixels, ", ".join(f"{name} bigint" for name in bits_by_column)
    )
    return counts.groupBy("slide_id").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in bits_by_column))
    )
