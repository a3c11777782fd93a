"""Label patches by the exact fraction of their area covered by annotations.

Patches may have arbitrary positions. Aligned patches on the same row form a short *run*, which is a single-row grid for
`slideloom.operators.shares`. Edges are equi-joined to runs on slide and band, so a large slide is distributed across
tasks and no patch-to-polygon join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import PATCH_SIZE
from slideloom.operators.scanlines import explode_range, explode_edges
from slideloom.operators.shares import compute_patch_coverage
from slideloom.runtime import materialise, spread

# Coverage is rounded so that floating-point error does not break comparisons at exactly 0.5 or 0.
FRACTION_DECIMALS = 6

_PATCHES_PER_RUN = 64
_RUN_KEY = ["slide_id", "run_x", "run_y", "n_x"]


def compute_annotation_coverage(
    patches: DataFrame, annotation_rings: DataFrame, size: int = PATCH_SIZE
) -> DataFrame:
    """Return the `patches` of annotated slides with `marked_share`, the annotated fraction of each, from 0 to 1.

    `annotation_rings` comes from `slideloom.operators.annotations.rank_rings_by_area`. Ring interiors follow the
    even-odd rule, and overlaps count once, whether from one annotator or several. Zero-area rings cover nothing.
    Slides without rings are dropped because they have not been reviewed. Duplicate patches are preserved. Both inputs
    are read more than once, so persist them first if they are expensive to compute.
    """
    if size < 1:
        raise ValueError("the side of a patch must be positive")
    reviewed_patches = join_lookup(
        patches, annotation_rings.select("slide_id").distinct(), "left_semi"
    )
    runs = materialise(_build_patch_runs(reviewed_patches, size))
    # Treat annotations as holes in the run's bounding box, so `tissue_share` is the unannotated fraction.
    bbox_sides = runs.selectExpr(
        "*", f"explode(array(run_x, run_x + n_x * {size})) AS x1"
    )
    bbox_edges = bbox_sides.selectExpr(
        *_RUN_KEY,
        "0L AS ring_no",
        "x1",
        "run_y AS y1",
        "x1 AS x2",
        f"run_y + {size} AS y2",
    )
    grid = {"grid_x": F.col("run_x"), "grid_y": F.col("run_y"), "n_y": F.lit(1)}
    grid |= {name: F.lit(size) for name in ("size_x", "size_y", "step_x", "step_y")}
    edges = bbox_edges.unionByName(
        _edges_by_run(annotation_rings, runs, size)
    ).withColumns(grid)
    coverage_expr = f"round(1 - tissue_share, {FRACTION_DECIMALS}) AS marked_share"
    coverage = compute_patch_coverage(edges, ["slide_id", "run_x"]).selectExpr(
        "slide_id", "x", "y", coverage_expr
    )
    return reviewed_patches.join(coverage, ["slide_id", "x", "y"]).select(
        *patches.columns, "marked_share"
    )


def label_by_coverage(patches: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Add a `label`: 1 if `marked_share` is at least `min_coverage`, 0 if it is zero, and null in between."""
    if not 0 < min_coverage <= 1:
        raise ValueError("the least marked share must be above 0 and at most 1")
    coverage = F.col("marked_share")
    return patches.withColumn(
        "label", F.when(coverage >= min_coverage, 1).when(coverage == 0, 0)
    )


def _build_patch_runs(patches: DataFrame, size: int) -> DataFrame:
    """Return each run's origin and number of patch positions. No position belongs to two runs."""
    group_keys = exprs(
        "bigint(y) AS run_y",
        f"pmod(x, {size}) AS phase",
        f"floor(x / {_PATCHES_PER_RUN * size}) AS stretch",
    )
    extent = exprs(
        "bigint(min(x)) AS run_x", f"(max(x) - min(x)) div {size} + 1 AS n_x"
    )
    return patches.groupBy("slide_id", *group_keys).agg(*extent).select(*_RUN_KEY)


def _edges_by_run(annotation_rings: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """Join each run to the edges in its y-range whose ring overlaps its x-range. `ring_no` becomes a positive hash."""
    extents = runs.groupBy("slide_id").agg(
        *exprs("min(run_y) AS first_y", "max(run_y) AS last_y")
    )
    ring_id = "shiftrightunsigned(xxhash64(file_path, ring_no), 2) + 1 AS ring_no"
    rings = annotation_rings.selectExpr(
        "slide_id",
        ring_id,
        "array_min(ring.x) AS min_x",
        "array_max(ring.x) AS max_x",
        "ring",
    )
    edges = explode_edges(join_lookup(rings, extents)).filter("y1 < y2")
    band_range = (
        f"floor(greatest(y1 - {size}, first_y) / {size})",
        f"floor(least(y2, last_y) / {size})",
    )
    return (
        spread(explode_range(edges, "band", *band_range), "slide_id", "band")
        .join(
            runs.selectExpr("*", f"floor(run_y / {size}) AS band").hint("shuffle_hash"),
            ["slide_id", "band"],
        )
        .filter(
            f"y1 < run_y + {size} AND y2 > run_y AND min_x < run_x + n_x * {size} AND max_x > run_x"
        )
        .select(*_RUN_KEY, "ring_no", "x1", "y1", "x2", "y2")
    )
