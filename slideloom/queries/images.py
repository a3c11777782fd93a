"""Slide image queries: tissue segmentation and patch extraction, encoding and stitching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slideloom.functions.basics import exprs
from slideloom.operators import segmentation, thresholding
from slideloom.operators.encoders import build_encoder
from slideloom.operators.faults import inspect_images
from slideloom.operators.images import (
    DEFAULT_BLANK_THRESHOLDS,
    measure_patch_colours,
    encode_png_pages,
    downsample_by_factor,
    explode_tile_pixels,
)
from slideloom.operators.patching import patch_regions
from slideloom.operators.pictures import cut_pictures, mosaic_images, stitched_pixels
from slideloom.operators.sampling import lay_out_mosaic
from slideloom.plans import tissue
from slideloom.plans.work_list import (
    WorkListOptions,
    process_work_list,
    initialise_work_list,
)
from slideloom.runtime import materialise, new_scratch_path
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import read_table, read_tables


def audit_slide_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt or missing tiles per image to identify scans that need repair before feature extraction."""
    inspected = inspect_images(
        read_table(spark, data_dir, "slide_tiles"), whole_only=True
    )
    return inspected.selectExpr(
        "slide_id", "level_w", "level_h", "n_bad_tiles", "fault IS NULL AS is_whole"
    )


def smooth_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's saturation before and after the median filter that removes dust artefacts."""
    return thresholding.compute_pixel_saturation(
        read_table(spark, data_dir, "slide_tiles")
    )


def otsu_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slide's Otsu tissue threshold and the fraction of pixels above it."""
    return thresholding.find_otsu_thresholds(read_table(spark, data_dir, "slide_tiles"))


def close_tissue_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slide's tissue mask as horizontal runs, after thresholding and morphological closing."""
    return thresholding.compute_tissue_runs(read_table(spark, data_dir, "slide_tiles"))


def _label_slide_tissue(spark: SparkSession, data_dir: str) -> segmentation.Labelling:
    return segmentation.label_tissue(read_table(spark, data_dir, "slide_tiles"))


def label_tissue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the connected tissue components of each slide."""
    return segmentation.list_components(_label_slide_tissue(spark, data_dir))


def find_tissue_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holes enclosed by each tissue component."""
    return segmentation.list_holes(_label_slide_tissue(spark, data_dir))


def segment_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each slide's tissue regions and their largest holes, in full-resolution coordinates."""
    tiles = read_table(spark, data_dir, "slide_tiles")
    return tissue.store_segmentation(
        tiles, new_scratch_path(spark, "regions")
    ).regions.drop("downsample")


def trace_tissue_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions and their holes as polygons, and save them as outlines for viewers and patching."""
    regions = segmentation.select_regions(_label_slide_tissue(spark, data_dir))
    return tissue.export_outlines(regions, new_scratch_path(spark, "outlines"))


def patches_from_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate patch corner coordinates directly from the segmented regions."""
    return patch_regions(
        *segmentation.select_regions(_label_slide_tissue(spark, data_dir))
    )


def segment_and_patch_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the work list and report each pending slide's status, region count and patch count."""
    tables = read_tables(spark, data_dir, "process_list", "slides", "slide_tiles")
    ledger = process_work_list(
        *tables, new_scratch_path(spark, "work-list"), WorkListOptions(preview=False)
    )
    level_expr = "if(status = 'processed', seg_level, NULL) AS seg_level"
    return ledger.selectExpr("slide_id", "status", level_expr, "n_regions", "n_patches")


def review_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all slides with the preset, apply the work list, and summarise stored regions and previews per slide."""
    entries, slides, tiles = read_tables(
        spark, data_dir, "process_list", "slides", "slide_tiles"
    )
    output = new_scratch_path(spark, "work-list")
    initial_counts = initialise_work_list(tiles, output).selectExpr(
        "slide_id", "n_regions AS first_regions"
    )
    updated_ledger = process_work_list(
        entries, slides, tiles, output, WorkListOptions(patch=False, stitch=False)
    )
    statuses = updated_ledger.select("slide_id", "status").replace(
        "already_exist", "processed", "status"
    )
    agg_exprs = exprs(
        "count(*) AS n_regions", "sum(n_holes) AS n_holes", "sum(n_pixels) AS n_pixels"
    )
    region_stats = (
        SlideStore(spark, f"{output}/regions")
        .read("regions")
        .groupBy("slide_id")
        .agg(*agg_exprs)
    )
    outline_pixel_counts = SlideStore(spark, f"{output}/previews").read("ink")
    return (
        statuses.join(initial_counts, "slide_id", "right")
        .join(region_stats, "slide_id", "left")
        .join(
            outline_pixel_counts.selectExpr(
                "slide_id", "n_tissue AS n_green", "n_hole AS n_blue"
            ),
            "slide_id",
            "left",
        )
        .fillna("not_waiting")
        .fillna(0)
    )


def patch_colour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute colour statistics for every patch position on each slide, and flag blank (white or black) patches."""
    return measure_patch_colours(read_table(spark, data_dir, "slide_tiles"))


def downsample_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each slide by a factor of four and return the pixels."""
    return explode_tile_pixels(
        downsample_by_factor(read_table(spark, data_dir, "slide_tiles"), 4)
    )


def _load_patches_and_tiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    contours, tiles = read_tables(spark, data_dir, "tissue_contours", "slide_tiles")
    return tissue.generate_patches_for_slides(contours, tiles), tiles


def extract_patch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the image of each tissue patch, excluding white and black patches."""
    return tissue.store_patch_images(
        *_load_patches_and_tiles(spark, data_dir), new_scratch_path(spark, "pictures")
    )


def extract_patch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the feature vector of each tissue patch."""
    encoder = build_encoder(spark, data_dir)
    return tissue.store_features(
        *_load_patches_and_tiles(spark, data_dir),
        encoder,
        new_scratch_path(spark, "features"),
    )


def stitch_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch the patches together, save the full canvases as tiles and return the covered pixels."""
    output = new_scratch_path(spark, "stitches")
    return stitched_pixels(
        tissue.write_stitched_images(*_load_patches_and_tiles(spark, data_dir), output)
    )


def draw_patch_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG of each slide stitched from its non-blank patches, with grid lines between them."""
    patches, tiles = _load_patches_and_tiles(spark, data_dir)
    non_blank_patches = cut_pictures(patches, tiles, DEFAULT_BLANK_THRESHOLDS)
    return encode_png_pages(
        tissue.write_stitched_images(
            non_blank_patches,
            tiles,
            new_scratch_path(spark, "stitches"),
            draw_grid=True,
        )
    )


def render_patch_mosaics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG mosaic of up to 100 randomly sampled tissue patches per slide."""
    patches, tiles = _load_patches_and_tiles(spark, data_dir)
    mosaic_layout = lay_out_mosaic(materialise(patches), identity="contour_no, x, y")
    return encode_png_pages(
        materialise(mosaic_images(cut_pictures(mosaic_layout, tiles)))
    )
