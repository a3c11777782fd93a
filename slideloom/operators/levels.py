"""Pyramid level selection for multi-level tiles. Pixel operators expect a single level per slide."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slideloom.functions.basics import exprs
from slideloom.operators.blocks import IMAGE_COLUMNS, TILE_COLUMNS, get_image_metadata
from slideloom.operators.images import downsample_by_factor
from slideloom.operators.lookups import join_lookup


def select_tiles_at_level(
    tiles: DataFrame, slides: DataFrame, level: str, *columns: str
) -> DataFrame:
    """Return each slide's tiles at `level`, with extra `columns`. Both are SQL expressions evaluated on `slides`."""
    slide_levels = slides.selectExpr("slide_id", f"{level} AS level_no", *columns)
    return join_lookup(tiles, slide_levels, keys=["slide_id", "level_no"])


def get_available_levels(tiles: DataFrame) -> DataFrame:
    """Return each slide's available level numbers (`held`) and its `finest` and `coarsest` level."""
    level_aggs = exprs(
        "collect_set(level_no) AS held",
        "min(level_no) AS finest",
        "max(level_no) AS coarsest",
    )
    return tiles.groupBy("slide_id").agg(*level_aggs)


def build_next_level(tiles: DataFrame, factor: int = 2) -> DataFrame:
    """Build tiles for the next coarser level, downsampled by `factor`, for scans with too few pyramid levels."""
    next_level_exprs = (
        "level_no + 1 AS level_no",
        f"downsample * {factor} AS downsample",
    )
    level_metadata = get_image_metadata(tiles).selectExpr("slide_id", *next_level_exprs)
    return join_lookup(downsample_by_factor(tiles, factor), level_metadata).select(
        *IMAGE_COLUMNS, *TILE_COLUMNS
    )
