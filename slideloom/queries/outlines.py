"""Queries on saved tissue contours, reader annotations, and the patches and masks derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slideloom.functions.pyramid import DISPLAY_DOWNSAMPLE
from slideloom.functions.tables import register_sql_functions
from slideloom.operators import patching
from slideloom.operators.contours import drop_small_contours, measure_contours
from slideloom.operators.images import classify_contours_by_saturation, encode_png_pages
from slideloom.operators.ledger import get_rois, resolve_settings, get_slide_pyramids
from slideloom.operators.lookups import join_lookup
from slideloom.operators.masks import count_cells, measure_coverage, rasterise
from slideloom.plans.tissue import (
    import_annotations,
    write_outline_previews,
    store_patches,
    store_patches_with_coverage,
)
from slideloom.runtime import new_scratch_path, write_and_read
from slideloom.sources.csv_files import write_csv
from slideloom.sources.tables import read_table, read_tables

GRID_CANDIDATES_SQL = """
SELECT slide_id, contour_no, x, y
FROM {contours}, LATERAL patch_grid(array_min(ring.x), array_min(ring.y), array_max(ring.x), array_max(ring.y))"""


def _load_annotation_rings(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    files = read_table(spark, data_dir, "annotation_files").filter(
        f"endswith(file_path, '{extension}')"
    )
    return import_annotations(files, new_scratch_path(spark, "annotations"))


def parse_xml_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse polygons from XML annotation files, largest first."""
    return _load_annotation_rings(spark, data_dir, ".xml")


def parse_text_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse polygons from text annotation files, largest first."""
    return _load_annotation_rings(spark, data_dir, ".txt")


def contour_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contour's bounding box, area, area excluding holes and centroid."""
    return measure_contours(read_table(spark, data_dir, "tissue_contours"))


def filter_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out small contours and holes, and write the result as a new contour table."""
    filtered_contours = drop_small_contours(
        read_table(spark, data_dir, "tissue_contours")
    )
    return write_and_read(
        filtered_contours,
        f"{new_scratch_path(spark, 'outlines')}/tissue_contours.parquet",
    ).drop("ring", "holes")


def filter_grey_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify contours by saturation to distinguish stained tissue from grey pen marks and background."""
    return classify_contours_by_saturation(
        *read_tables(spark, data_dir, "tissue_contours", "slide_tiles")
    )


def list_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate patch coordinates per contour using `patch_grid`, the table function for custom SQL tissue tests."""
    register_sql_functions(spark)
    return spark.sql(
        GRID_CANDIDATES_SQL, contours=read_table(spark, data_dir, "tissue_contours")
    )


def patch_saved_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the patch coordinates for each saved contour."""
    return store_patches(
        read_table(spark, data_dir, "tissue_contours"),
        new_scratch_path(spark, "patches"),
    )


def patch_by_tissue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tissue coverage per candidate patch and write patches with at least 60% coverage for encoding."""
    grid = patching.PatchGrid(test=patching.ShareTest.at_least(0.6))
    return store_patches_with_coverage(
        read_table(spark, data_dir, "tissue_contours"),
        new_scratch_path(spark, "patches"),
        grid,
    )


def compare_contour_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patches each of the four tissue tests accepts per contour, to help choose between them."""
    return patching.count_by_test(read_table(spark, data_dir, "tissue_contours"))


def patch_with_slide_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate patch coordinates using each pending slide's contour lists, tissue test and padding setting."""
    process_list, slides, contours = read_tables(
        spark, data_dir, "process_list", "slides", "tissue_contours"
    )
    selected_contours = patching.apply_slide_settings(
        contours, resolve_settings(process_list), get_slide_pyramids(slides)
    )
    return patching.contours_to_patches(selected_contours).select(
        "slide_id", "contour_no", "x", "y", "contour_fn"
    )


def patch_at_coarser_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-resolution coordinates and sizes of patches at pyramid level 1, falling back to half resolution."""
    slides, contours = read_tables(spark, data_dir, "slides", "tissue_contours")
    patches = patching.contours_to_patches(
        join_lookup(contours, patching.get_level_scales(get_slide_pyramids(slides), 1))
    )
    size_exprs = (
        f"int({patching.PATCH_SIZE} * scale_x) AS patch_w",
        f"int({patching.PATCH_SIZE} * scale_y) AS patch_h",
    )
    return patches.selectExpr("slide_id", "contour_no", "x", "y", *size_exprs)


def overlap_patch_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a tissue patch grid with 50% overlap, restricted to the slide's region of interest if it has one."""
    contours, process_list = read_tables(
        spark, data_dir, "tissue_contours", "process_list"
    )
    contours_with_roi = join_lookup(
        contours, get_rois(process_list), "left"
    ).selectExpr("*", "roi IS NOT NULL AS has_roi")
    patches = patching.contours_to_patches(
        contours_with_roi, patching.PatchGrid.overlapping(0.5)
    )
    return patches.select("slide_id", "contour_no", "x", "y", "has_roi")


def rasterise_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise contours into run-length encoded tissue masks at display resolution, and write cell counts to CSV."""
    contours = read_table(spark, data_dir, "tissue_contours")
    output_dir = new_scratch_path(spark, "masks")
    runs = write_and_read(rasterise(contours, DISPLAY_DOWNSAMPLE), f"{output_dir}/runs")
    write_csv(count_cells(runs), f"{output_dir}/cell_counts")
    return runs


def tissue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each slide covered by its tissue contours. Extreme values suggest a bad segmentation."""
    contours, slides = read_tables(spark, data_dir, "tissue_contours", "slides")
    return measure_coverage(contours, get_slide_pyramids(slides), DISPLAY_DOWNSAMPLE)


def draw_outline_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG preview of each slide with numbered contours in green, holes in blue and annotations in red."""
    tables = read_tables(
        spark, data_dir, "slide_tiles", "tissue_contours", "annotation_files"
    )
    return encode_png_pages(
        write_outline_previews(*tables, new_scratch_path(spark, "previews"))
    )
