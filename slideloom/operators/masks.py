"""Rasterise contours into tissue masks and run-length encode them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.rings import ring_area, ring_extent
from slideloom.operators import scanlines
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import cumulative_window_sql
from slideloom.runtime import spread


def _estimate_row_count(rings: DataFrame) -> float:
    """Estimate the exploded row count: one per vertex, plus two intersections and the bitmask words per scanline."""
    width, height = (ring_extent("ring", axis) / F.col("downsample") for axis in "xy")
    if "level_w" in rings.columns:
        width = F.least(width, "level_w")
        height = F.least(height, "level_h")
    return (
        rings.agg(
            F.sum(F.size("ring") + height * (2 + width / scanlines.WORD_BITS))
        ).first()[0]
        or 0
    )


def rasterise_rings(rings: DataFrame, ring_keys: Sequence[str]) -> DataFrame:
    """Rasterise each `ring`, boundary included, at its `downsample` into `bits` indexed by `y` and `word`.

    The same word may appear in several rows. If the rings have `level_w` and `level_h`, cells are clipped to those
    image bounds. The result is partitioned by `slide_id` and `y`.
    """
    edges = scanlines.explode_edges(rings, "downsample")
    has_bounds = "level_w" in rings.columns
    edge_scanlines = scanlines.explode_range(
        edges, "y", "y1", "least(y2, level_h - 1)" if has_bounds else "y2"
    )
    intersections = spread(
        scanlines.intersect_scanlines(edge_scanlines),
        "slide_id",
        "y",
        n_rows=_estimate_row_count(rings),
    )
    spans = scanlines.compute_scanline_spans(intersections, ring_keys)
    last_x = "least(last_x, level_w - 1)" if has_bounds else "last_x"
    words = scanlines.explode_words(spans, "first_x", last_x)
    return words.selectExpr(
        "*", f"{scanlines.word_mask_sql('first_x', last_x)} AS bits"
    ).drop("first_x", "last_x")


def build_tissue_bitmask(contours: DataFrame, use_holes: bool = True) -> DataFrame:
    """Build each slide's tissue bitmask at the contours' `downsample`, as (slide_id, y, word, bits).

    Contours are filled from largest to smallest, each clearing its holes, so a contour nested in a hole is tissue.
    Equivalently, a cell is tissue if some contour contains it and no hole drawn later does.
    """
    with_area = contours.withColumn("area", ring_area("ring", "downsample"))
    rings = scanlines.explode_rings(with_area).filter(
        "true" if use_holes else "ring_no = 0"
    )
    keys = ["slide_id", "y", "word"]
    hole_mask = f"bit_or(if(ring_no > 0, bits, 0L)) {cumulative_window_sql(keys, 'area, contour_no DESC, ring_no DESC')}"
    masked = rasterise_rings(rings, ["slide_id", "contour_no", "ring_no"]).selectExpr(
        *keys, f"bits & ~({hole_mask}) AS bits"
    )
    return masked.filter("bits != 0").groupBy(*keys).agg(F.expr("bit_or(bits) AS bits"))


def bitmask_to_runs(bitmask: DataFrame) -> DataFrame:
    """Convert a (slide_id, y, word, bits) bitmask to maximal horizontal runs."""
    run_starts = scanlines.explode_bits(
        bitmask.selectExpr("*", "bits & ~shiftleft(bits, 1) AS starts"), "starts"
    )
    # Adding 1 flips a number's trailing ones and the zero above them.
    length = "bit_count(shiftright(bits, bit) ^ (shiftright(bits, bit) + 1)) - 1"
    start = f"word * {scanlines.WORD_BITS} + bit"
    return merge_adjacent_runs(
        run_starts.selectExpr(
            "slide_id", "y", f"{start} AS x_start", f"{start} + {length} - 1 AS x_end"
        )
    )


def merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent, disjoint (slide_id, y, x_start, x_end) runs by grouping on the total gap width to their left."""
    gaps = f"x_end - sum(x_end - x_start + 1) {cumulative_window_sql(['slide_id', 'y'], 'x_start')} AS gaps"
    bounds = exprs("int(min(x_start)) AS x_start", "int(max(x_end)) AS x_end")
    merged = runs.selectExpr("*", gaps).groupBy("slide_id", "y", "gaps").agg(*bounds)
    return merged.selectExpr("slide_id", "int(y) AS y", "x_start", "x_end")


def rasterise(
    contours: DataFrame, downsample: int, use_holes: bool = True
) -> DataFrame:
    """Return each slide's tissue mask as maximal runs, scaled down by a factor of `downsample`."""
    return bitmask_to_runs(
        build_tissue_bitmask(
            contours.withColumn("downsample", F.lit(downsample)), use_holes
        )
    )


def count_cells(runs: DataFrame) -> DataFrame:
    """Count the cells in each slide's runs as `n_cells`."""
    return runs.groupBy("slide_id").agg(F.expr("sum(1L + x_end - x_start) AS n_cells"))


def measure_coverage(
    contours: DataFrame, pyramids: DataFrame, downsample: int
) -> DataFrame:
    """Compute `n_cells`, `n_tissue` and `tissue_fraction` at `downsample` for each slide with a pyramid."""
    sizes = (f"levels[0].{dim} div {downsample} AS level_{dim}" for dim in "wh")
    grids = pyramids.selectExpr("slide_id", f"{downsample} AS downsample", *sizes)
    tissue_counts = (
        build_tissue_bitmask(join_lookup(contours, grids))
        .groupBy("slide_id")
        .agg(F.expr("sum(bit_count(bits)) AS n"))
    )
    return (
        grids.join(tissue_counts, "slide_id", "left")
        .selectExpr(
            "slide_id", "level_w * level_h AS n_cells", "coalesce(n, 0) AS n_tissue"
        )
        .selectExpr("*", "try_divide(n_tissue, n_cells) AS tissue_fraction")
    )
