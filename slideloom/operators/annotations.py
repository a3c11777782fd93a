"""Parse and query the regions annotated on slides."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.rings import ring_area
from slideloom.kernels.markup import text_rings, xml_rings
from slideloom.operators import scanlines
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import over
from slideloom.operators.patching import PATCH_SIZE
from slideloom.runtime import spread
from slideloom.sources.tables import RING_TYPE

# Side length of the grid cells used as join keys, so the edge-to-scanline and span-to-point joins are equi-joins.
_GRID_CELL_SIZE = 256


def _parse_file(file: KernelRow) -> Columns:
    try:
        if file.body is None:
            raise ValueError("the file has no text")
        parse_rings = xml_rings if file.file_path.endswith(".xml") else text_rings
        rings, reason = [ring for ring in parse_rings(file.body) if ring], None
    except ValueError as error:
        rings, reason = [[]], str(error)
    vertices = [np.array(ring, np.int32).reshape(-1, 2) for ring in rings]
    return {
        "place": np.arange(len(rings)),
        "ring": [{"x": ring[:, 0], "y": ring[:, 1]} for ring in vertices],
        "reason": [reason] * len(rings),
    }


def parse_annotations(files_df: DataFrame) -> DataFrame:
    """Parse each .xml or .txt file into one row per `ring`, with the ring's index within the file in `place`.

    A file that fails to parse produces a single row with the error in `reason`. File contents are never executed.
    """
    schema = f"place int, ring {RING_TYPE}, reason string"
    return map_rows(
        files_df.select("file_path", "slide_id", "body"),
        _parse_file,
        schema,
        keep=("file_path", "slide_id"),
    )


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return (file_path, slide_id, reason) for each file that failed to parse."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_path", "slide_id", "reason"
    )


def rank_rings_by_area(parsed_df: DataFrame) -> DataFrame:
    """Rank the rings of each successfully parsed file by descending area."""
    with_area_df = parsed_df.filter("reason IS NULL").withColumn(
        "area", ring_area("ring")
    )
    ring_no_expr = (
        f"row_number() {over(['file_path'], 'area DESC, place')} - 1 AS ring_no"
    )
    return with_area_df.selectExpr(
        "file_path",
        ring_no_expr,
        "slide_id",
        "size(ring) AS n_vertices",
        "area",
        "ring",
    )


def _explode_cells(
    df: DataFrame, output_col: str, start_expr: str, end_expr: str
) -> DataFrame:
    return scanlines.explode_range(
        df,
        output_col,
        f"floor({start_expr} / {_GRID_CELL_SIZE})",
        f"floor({end_expr} / {_GRID_CELL_SIZE})",
    )


def find_points_in_annotations(
    points_df: DataFrame, annotations_df: DataFrame
) -> DataFrame:
    """Return the distinct (slide_id, x, y) points inside or on the boundary of any ring on their slide.

    `annotations_df` is the output of `rank_rings_by_area`.
    """
    points_df = points_df.select("slide_id", "x", "y").distinct()
    scanlines_df = points_df.groupBy("slide_id", "y").agg(
        *exprs("min(x) AS min_x", "max(x) AS max_x")
    )
    extents_df = points_df.groupBy("slide_id").agg(
        *exprs("min(y) AS min_y", "max(y) AS max_y")
    )
    edges_df = scanlines.explode_edges(
        join_lookup(
            annotations_df.select("slide_id", "file_path", "ring_no", "ring"),
            extents_df,
        )
    )
    banded_edges_df = _explode_cells(
        edges_df, "band", "greatest(y1, min_y)", "least(y2, max_y)"
    )
    crossings_df = (
        spread(banded_edges_df, "slide_id", "band")
        .join(
            scanlines_df.selectExpr("*", f"y div {_GRID_CELL_SIZE} AS band").hint(
                "shuffle_hash"
            ),
            ["slide_id", "band"],
        )
        .filter("y BETWEEN y1 AND y2")
    )
    spans_df = scanlines.compute_scanline_spans(
        scanlines.intersect_scanlines(crossings_df),
        ["slide_id", "band", "file_path", "ring_no"],
    )
    cells_df = _explode_cells(
        spans_df, "cell", "greatest(first_x, min_x)", "least(last_x, max_x)"
    ).selectExpr("slide_id AS marked_slide", "y AS line", "cell", "first_x", "last_x")
    join_condition = f"slide_id = marked_slide AND y = line AND x div {_GRID_CELL_SIZE} = cell AND x BETWEEN first_x AND last_x"
    return points_df.join(cells_df, F.expr(join_condition), "left_semi")


def compare_attention_by_annotation(
    ranked_df: DataFrame, annotations_df: DataFrame, patch_size: int = PATCH_SIZE
) -> DataFrame:
    """Per annotated slide, return the count and mean `percentile` of patches centred inside and outside annotations."""
    centres_df = ranked_df.selectExpr(
        "slide_id",
        "percentile",
        *(f"{axis} + {patch_size // 2}L AS {axis}" for axis in "xy"),
    )
    matched_df = find_points_in_annotations(centres_df, annotations_df).selectExpr(
        "*", "true AS marked"
    )
    agg_exprs = exprs(
        "count(marked) AS n_marked",
        "count_if(marked IS NULL) AS n_unmarked",
        "avg(percentile) FILTER (WHERE marked) AS mean_marked",
        "avg(percentile) FILTER (WHERE marked IS NULL) AS mean_unmarked",
    )
    stats_df = (
        centres_df.join(matched_df, ["slide_id", "x", "y"], "left")
        .groupBy("slide_id")
        .agg(*agg_exprs)
    )
    return stats_df.join(annotations_df, "slide_id", "left_semi")
