"""Extract patch images from an image pyramid, running each stage at its own level."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slideloom.operators.blocks import get_image_metadata
from slideloom.operators.images import BlankThresholds
from slideloom.operators.levels import get_available_levels, select_tiles_at_level
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import PatchGrid
from slideloom.plans import tissue
from slideloom.presets import DEFAULT_PRESET, Preset
from slideloom.runtime import materialise, run_concurrently
from slideloom.sources.csv_files import write_csv
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.versions import VersionedFolder


def extract_multilevel_patches(
    tiles: DataFrame,
    output: str,
    preset: Preset = DEFAULT_PRESET,
    patch_level: int = -1,
    grid: PatchGrid | None = None,
) -> DataFrame:
    """Segment tissue at the preset's `seg_level`, preview it at its `vis_level`, and extract patches at `patch_level`.

    Negative levels default to the slide's coarsest available level, the segmentation level and the finest level,
    respectively. The grid is in full-resolution pixels and uses the preset's tissue test by default. Patch images that
    are white or black by the preset's thresholds are dropped; the rest are stored and returned. Slides missing a
    required level are listed in `<output>/set_aside`.
    """
    spark, grid = tiles.sparkSession, grid or PatchGrid(test=preset.contour_fn)
    seg_level = preset.seg_level if preset.seg_level >= 0 else "coarsest"
    levels = get_available_levels(tiles).selectExpr(
        "slide_id",
        f"{seg_level} AS seg_level",
        f"{preset.vis_level if preset.vis_level >= 0 else seg_level} AS vis_level",
        f"{patch_level if patch_level >= 0 else 'finest'} AS patch_level",
        "array_min(array_except(array(seg_level, vis_level, patch_level), held)) AS lacking_level",
    )
    levels = materialise(levels)
    with VersionedFolder(spark, f"{output}/set_aside").new_version() as path:
        write_csv(levels.filter("lacking_level IS NOT NULL"), path)
    valid_slides = levels.filter("lacking_level IS NULL")

    seg_tiles = select_tiles_at_level(tiles, valid_slides, "seg_level")
    segmentation = tissue.store_segmentation(seg_tiles, f"{output}/regions", preset)
    images = materialise(
        get_image_metadata(seg_tiles).join(
            SlideStore(spark, f"{output}/regions").lineage(), "slide_id"
        )
    )

    def write_previews() -> None:
        outlines = tissue.store_outlines(segmentation, images, f"{output}/outlines")
        vis_tiles = select_tiles_at_level(tiles, valid_slides, "vis_level")
        tissue.write_outline_previews(
            vis_tiles, outlines, None, f"{output}/previews", preset.line_thickness
        )

    def extract_patches() -> DataFrame:
        patches = tissue.store_region_patches(
            segmentation, images, f"{output}/patches", grid, preset.use_padding
        )
        patch_tiles = join_lookup(
            select_tiles_at_level(tiles, valid_slides, "patch_level"),
            SlideStore(spark, f"{output}/patches").lineage(),
        )
        blank_thresholds = BlankThresholds(
            white_saturation=preset.white_thresh, black_level=preset.black_thresh
        )
        return tissue.store_patch_images(
            patches, patch_tiles, f"{output}/pictures", blank_thresholds, grid.size
        )

    return run_concurrently(spark, extract_patches, write_previews)[0]
