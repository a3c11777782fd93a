"""Heat grids: the mean value of the overlapping patches that cover each cell.

Input rows are *squares*: (slide_id, cell_x, cell_y, side, value) with the grid size in `level_w` and `level_h`. They
are aggregated by top-left corner and grouped by the blocks they overlap, so patches are shuffled rather than cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from slideloom.functions.basics import exprs
from slideloom.functions.pyramid import DISPLAY_DOWNSAMPLE
from slideloom.kernels.filters import gaussian_blur, spread_squares
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    Box,
    get_block_box,
    explode_to_blocks,
)
from slideloom.operators.images import patch_side_sql
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import PATCH_SIZE
from slideloom.operators.scores import AVERAGE_RANK, clip_to_roi, with_percentiles

_UNLIMITED = 2**31 - 1


def to_squares(patches: DataFrame, patch_size: int | str = PATCH_SIZE) -> DataFrame:
    """Convert patches to squares. Requires `x`, `y`, `value` and the grid's `downsample`, `level_w` and `level_h`."""
    corner_exprs = (f"ceil({axis} / downsample) AS cell_{axis}" for axis in "xy")
    return patches.selectExpr(
        "slide_id",
        *corner_exprs,
        f"{patch_side_sql(patch_size)} AS side",
        "value",
        "level_w",
        "level_h",
    )


def group_squares_by_block(
    squares: DataFrame, margin: str, block_size: int
) -> DataFrame:
    """Return each block's `side`, grid size and the `squares` that overlap it or its margin, aggregated by corner."""
    block_squares = explode_to_blocks(
        squares.filter("cell_x < level_w AND cell_y < level_h"),
        (f"cell_x - {margin}", f"cell_x + side - 1 + {margin}"),
        (f"cell_y - {margin}", f"cell_y + side - 1 + {margin}"),
        block_size,
    )
    grid_exprs = [f"max({name}) AS {name}" for name in ("side", "level_w", "level_h")]
    agg_exprs = exprs(*grid_exprs, "count(*) AS n", "sum(value) AS total")
    corner_totals = block_squares.groupBy(*BLOCK_KEY, "cell_x", "cell_y").agg(
        *agg_exprs
    )
    return corner_totals.groupBy(*BLOCK_KEY).agg(
        *exprs(*grid_exprs, "collect_list(struct(cell_x, cell_y, n, total)) AS squares")
    )


def accumulate_squares(block: KernelRow, box: Box) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each cell of `box`, the number of the block's squares that cover it and the sum of their values."""
    squares = block.squares
    padded_box = box._replace(
        left=box.left - block.side + 1, top=box.top - block.side + 1
    )
    rows = squares["cell_y"] - padded_box.top
    columns = squares["cell_x"] - padded_box.left
    in_bounds = (
        (rows >= 0)
        & (rows < padded_box.shape[0])
        & (columns >= 0)
        & (columns < padded_box.shape[1])
    )

    def sum_per_cell(values: np.ndarray) -> np.ndarray:
        corners = np.zeros(padded_box.shape, values.dtype)
        corners[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
        return spread_squares(corners, block.side)

    return sum_per_cell(squares["n"]), sum_per_cell(squares["total"])


def compute_heat_cells(
    squares: DataFrame, blur_reach: int = 0, block_size: int = BLOCK
) -> DataFrame:
    """Compute `n_patches` and mean `heat` per covered cell, plus `blurred` heat if the radius `blur_reach` is set."""

    def compute_block_heat(block: KernelRow) -> Columns:
        xs = block.squares["cell_x"]
        ys = block.squares["cell_y"]
        bounds = Box(
            xs.min(), ys.min(), xs.max() + block.side, ys.max() + block.side
        ).grown(blur_reach)
        window = get_block_box(block, blur_reach).clipped(bounds)
        box = get_block_box(block).clipped(bounds)
        counts, totals = accumulate_squares(block, window)
        heat = totals / np.maximum(counts, 1)
        grids = {
            "n_patches": counts,
            "heat": heat,
            "blurred": gaussian_blur(heat, blur_reach) if blur_reach else heat,
        }
        covered = counts[box.within(window)] > 0
        cells = {
            f"cell_{axis}": values for axis, values in box.positions(covered).items()
        }
        return cells | {
            name: grid[box.within(window)][covered] for name, grid in grids.items()
        }

    blocks = group_squares_by_block(squares, str(blur_reach), block_size).selectExpr(
        "*", f"{block_size} AS block_size"
    )
    schema = "cell_x int, cell_y int, n_patches bigint, heat double" + (
        ", blurred double" if blur_reach else ""
    )
    return map_rows(blocks, compute_block_heat, schema)


def to_percentile_squares(
    scores: DataFrame,
    pyramids: DataFrame | None = None,
    downsample: int = DISPLAY_DOWNSAMPLE,
) -> DataFrame:
    """Build squares from per-slide percentile ranks (0 to 1). If `pyramids` is given, clip grids to the slide bounds."""
    ranked = with_percentiles(scores).selectExpr(
        "*", f"{AVERAGE_RANK} / n_ranked AS value", f"{downsample} downsample"
    )
    if pyramids is None:
        return to_squares(
            ranked.selectExpr(
                "*", f"{_UNLIMITED} AS level_w", f"{_UNLIMITED} AS level_h"
            )
        )
    grid_sizes = pyramids.selectExpr(
        "slide_id", *(f"int(levels[0].{s} div {downsample}) AS level_{s}" for s in "wh")
    )
    return to_squares(join_lookup(ranked, grid_sizes))


def threshold_roi_cells(
    scores: DataFrame,
    rois: DataFrame,
    threshold: float = 0.5,
    downsample: int = DISPLAY_DOWNSAMPLE,
) -> DataFrame:
    """Return the cells of each region of interest, relative to its origin, flagging those with mostly positive patches.

    Scores are ranked within the region, and a patch is positive if its percentile rank (0 to 1) is at least `threshold`.
    """
    roi_patches = with_percentiles(
        clip_to_roi(scores, rois).filter("roi IS NOT NULL")
    ).selectExpr(
        "slide_id",
        "bigint(x) - roi.x1 AS x",
        "bigint(y) - roi.y1 AS y",
        f"double({AVERAGE_RANK} >= {threshold}D * n_ranked) AS value",
        f"{downsample} AS downsample",
        f"int(roi.x2 div {downsample} - roi.x1 div {downsample}) AS level_w",
        f"int(roi.y2 div {downsample} - roi.y1 div {downsample}) AS level_h",
    )
    cells = compute_heat_cells(to_squares(roi_patches))
    return cells.selectExpr(
        "*", "bigint(rint(heat * n_patches)) AS n_positive", "heat > 0.5 AS hot"
    ).drop("heat")
