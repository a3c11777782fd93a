"""Column expressions for slide image pyramids. `levels` is an array of (w, h) sizes, with full resolution first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area thresholds are expressed in units of 512 x 512 full-resolution pixels.
AREA_UNIT = 512 * 512
# Maximum image size for segmentation.
MAX_LEVEL_PIXELS = 100_000_000
SEGMENTATION_DOWNSAMPLE = 64
DISPLAY_DOWNSAMPLE = 32


def _downsample_sql(levels: str, size: str) -> str:
    return f"({levels}[0].w / {size}.w + {levels}[0].h / {size}.h) / 2"


def _pixel_count_sql(size: str) -> str:
    return f"(cast({size}.w AS decimal(10, 0)) * {size}.h)"


def level_downsample(levels: str, level: str) -> Column:
    """Return the level's downsample factor relative to full resolution, averaged over both axes."""
    return F.expr(_downsample_sql(levels, f"get({levels}, {level})"))


def best_level(levels: str, downsample: float) -> Column:
    """Return the highest level index whose downsample factor does not exceed `downsample`."""
    candidate_levels = f"transform({levels}, (size, level) -> if({_downsample_sql(levels, 'size')} <= {downsample}, level, 0))"
    return F.expr(f"array_max({candidate_levels})")


def is_too_large(levels: str, level: str) -> Column:
    """Check whether the level exceeds the pixel limit for segmentation."""
    return F.expr(f"{_pixel_count_sql(f'get({levels}, {level})')} > {MAX_LEVEL_PIXELS}")


def pixels_per_unit(levels: str, level: str) -> Column:
    """Return the number of pixels per area unit at the given level, rounded down."""
    return F.expr(
        f"({AREA_UNIT} * {_pixel_count_sql(f'get({levels}, {level})')}) div {_pixel_count_sql(f'{levels}[0]')}"
    )


def pixels_to_units(pixels: str, levels: str, level: str) -> Column:
    """Convert an area in pixels at the given level to area units, rounded down."""
    return F.expr(
        f"({pixels} * {_pixel_count_sql(f'{levels}[0]')}) div ({AREA_UNIT} * {_pixel_count_sql(f'get({levels}, {level})')})"
    )


def scale_side_to_fit(side: str, other_side: str, max_side: int) -> Column:
    """Return the length of `side` after downscaling the image, if needed, so that neither side exceeds `max_side`."""
    return F.expr(
        f"int(bigint({side}) * {max_side} div greatest({side}, {other_side}, {max_side}))"
    )
