"""Incremental stages that turn slide images and contours into patches, patch images and features.

Each stage maintains a `SlideStore` at its `output` and, unless `redo` is set, skips slides already completed with the
same settings. Extra tile columns, such as those from `SlideStore.lineage`, are treated as settings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.operators.annotations import (
    parse_annotations,
    rank_rings_by_area,
    get_unreadable_files,
)
from slideloom.operators.blocks import get_image_metadata
from slideloom.operators.encoders import Encoder, encode_pictures
from slideloom.operators.images import DEFAULT_BLANK_THRESHOLDS, BlankThresholds
from slideloom.operators.ledger import get_slide_pyramids
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import (
    DEFAULT_GRID,
    PATCH_SIZE,
    PatchGrid,
    ShareTest,
    get_level_scales,
    contours_to_patches,
    patch_regions,
    compute_tissue_coverage,
)
from slideloom.operators.pictures import cut_pictures, stitched_images, stitching_blocks
from slideloom.operators.previews import (
    count_overlay_pixels,
    draw_overlay,
    build_outline_overlay,
)
from slideloom.operators.segmentation import (
    Segmentation,
    label_tissue,
    outlines_to_contours,
    select_regions,
    trace_outlines,
)
from slideloom.presets import DEFAULT_PRESET, Preset
from slideloom.runtime import materialise
from slideloom.sources.csv_files import write_csv
from slideloom.sources.scans import (
    ScanOpener,
    open_scan,
    read_patch_images,
    get_scan_paths,
)
from slideloom.sources.slide_store import SlideStore, with_digest


def get_segmentation_store(spark: SparkSession, root: str) -> SlideStore:
    """Return the store for the two `Segmentation` tables."""
    return SlideStore(spark, root, Segmentation._fields)


def store_segmentation(
    tiles: DataFrame, output: str, preset: Preset = DEFAULT_PRESET, redo: bool = False
) -> Segmentation:
    """Segment every image with one preset and store the regions and retained holes used for patching."""

    def segment(pending_tiles: DataFrame) -> Segmentation:
        return select_regions(label_tissue(pending_tiles, preset), preset)

    store = get_segmentation_store(tiles.sparkSession, output)
    settings = preset.for_segmenting()
    return Segmentation(
        *store.update_tables(
            get_image_metadata(tiles), segment, tiles, settings=settings, redo=redo
        )
    )


def store_outlines(
    segmentation: Segmentation, slides: DataFrame, output: str
) -> DataFrame:
    """Trace the regions of `slides` and store them in the `tissue_contours` schema, keeping their region numbers."""

    def trace(*pending_tables: DataFrame) -> DataFrame:
        return outlines_to_contours(trace_outlines(Segmentation(*pending_tables)))

    return SlideStore(slides.sparkSession, output).update(slides, trace, *segmentation)


def store_region_patches(
    segmentation: Segmentation,
    images: DataFrame,
    output: str,
    grid: PatchGrid,
    use_padding: bool = True,
) -> DataFrame:
    """Store patch coordinates for the segmented regions of `images`. Without padding, patches stay within the image."""
    regions, borders = segmentation
    if not use_padding:
        bounds = images.selectExpr(
            "slide_id",
            "level_w * downsample AS limit_w",
            "level_h * downsample AS limit_h",
        )
        regions = join_lookup(regions, bounds)
    metadata = images.selectExpr(
        "*",
        f"{grid.size} AS patch_size",
        "0 AS patch_level",
        f"{grid.size}L AS footprint",
    )
    store = SlideStore(images.sparkSession, output)
    return store.update(
        metadata,
        partial(patch_regions, grid=grid),
        regions,
        borders,
        settings=(grid, use_padding),
    )


def store_patches(
    contours: DataFrame,
    output: str,
    grid: PatchGrid = DEFAULT_GRID,
    level: int = 0,
    slides: DataFrame | None = None,
    redo: bool = False,
) -> DataFrame:
    """Store patch coordinates for saved contours. A `level` above 0 requires the pyramid metadata in `slides`."""
    if level:
        contours = join_lookup(
            contours, get_level_scales(get_slide_pyramids(slides), level)
        )

    def generate_patches(pending_contours: DataFrame) -> DataFrame:
        return contours_to_patches(pending_contours, grid).drop("scale_x", "scale_y")

    store = SlideStore(contours.sparkSession, output)
    return store.update(
        _build_slide_patch_metadata(contours, grid, level),
        generate_patches,
        contours,
        settings=grid,
        redo=redo,
    )


def store_patches_with_coverage(
    contours: DataFrame, output: str, grid: PatchGrid, redo: bool = False
) -> DataFrame:
    """Store patches as `store_patches` does, plus the coverage values needed to tune the grid's `ShareTest`.

    Returns the store's `candidates` table, which has each candidate patch's `tissue_share` and `kept` flag.
    """
    if not isinstance(grid.test, ShareTest):
        raise ValueError("the grid's test must be a ShareTest")

    def compute_coverage(pending_contours: DataFrame) -> list[DataFrame]:
        candidates = materialise(
            compute_tissue_coverage(pending_contours, grid).withColumn(
                "kept", grid.test.accepts()
            )
        )
        return [candidates.filter("kept").drop("tissue_share", "kept"), candidates]

    store = SlideStore(contours.sparkSession, output, ["rows", "candidates"])
    settings = (grid, "candidates")
    return store.update_tables(
        _build_slide_patch_metadata(contours, grid, 0),
        compute_coverage,
        contours,
        settings=settings,
        redo=redo,
    )[1]


def _build_slide_patch_metadata(
    contours: DataFrame, grid: PatchGrid, level: int
) -> DataFrame:
    return contours.groupBy("slide_id").agg(
        F.lit(grid.size).alias("patch_size"),
        F.lit(level).alias("patch_level"),
        F.expr(f"{grid.size}L * {'max(scale_x)' if level else 1} AS footprint"),
        F.expr("bit_xor(xxhash64(contour_no, ring, holes)) AS outlines"),
    )


def with_patch_footprint(tiles: DataFrame, patch_store: SlideStore) -> DataFrame:
    """Return the tiles of slides in `patch_store`, adding the full-resolution patch side length as `footprint`."""
    return join_lookup(tiles, patch_store.lineage("footprint"))


def generate_patches_for_slides(
    contours: DataFrame, slides: DataFrame, grid: PatchGrid = DEFAULT_GRID
) -> DataFrame:
    """Generate patches for the contours whose slide appears in `slides`, which may be a table of tiles."""
    return contours_to_patches(
        join_lookup(contours, slides.select("slide_id").distinct(), "left_semi"), grid
    )


def store_patch_images(
    patches: DataFrame,
    tiles: DataFrame,
    output: str,
    blank_thresholds: BlankThresholds | None = DEFAULT_BLANK_THRESHOLDS,
    patch_size: int | str = PATCH_SIZE,
    redo: bool = False,
) -> DataFrame:
    """Store each patch's image, recording the source pyramid level for each slide."""

    def extract_images(
        pending_patches: DataFrame, pending_tiles: DataFrame
    ) -> DataFrame:
        return cut_pictures(
            pending_patches, pending_tiles, blank_thresholds, patch_size
        )

    metadata = get_image_metadata(tiles).selectExpr(
        "*", f"int({patch_size}) AS patch_size"
    )
    store = SlideStore(tiles.sparkSession, output)
    return store.update(
        metadata, extract_images, patches, tiles, settings=blank_thresholds, redo=redo
    )


def store_features(
    patches: DataFrame,
    tiles: DataFrame,
    encoder: Encoder,
    output: str,
    patch_size: int | str = PATCH_SIZE,
    redo: bool = False,
) -> DataFrame:
    """Extract each patch from its slide's tiles and store its feature vector."""

    def encode(pending_patches: DataFrame, pending_tiles: DataFrame) -> DataFrame:
        return encode_pictures(
            cut_pictures(pending_patches, pending_tiles, patch_size=patch_size), encoder
        )

    store = SlideStore(tiles.sparkSession, output)
    return store.update(
        get_image_metadata(tiles),
        encode,
        patches,
        tiles,
        settings=(encoder, patch_size),
        redo=redo,
    )


def store_patch_image_features(
    image_store: SlideStore, encoder: Encoder, output: str, redo: bool = False
) -> DataFrame:
    """Store the feature vector of each patch image in `image_store`."""
    store = SlideStore(image_store.spark, output)
    encode = partial(encode_pictures, encoder=encoder)
    return store.update(
        image_store.lineage(), encode, image_store.read(), settings=encoder, redo=redo
    )


def store_scan_features(
    patch_store: SlideStore,
    manifest: DataFrame,
    encoder: Encoder,
    output: str,
    opener: ScanOpener = open_scan,
    redo: bool = False,
) -> DataFrame:
    """Read each stored patch from its scan at the recorded level and size, and store its feature vector.

    If any patch cannot be read or encoded, its slide gets no feature bag. The slide is recorded in the store's
    `faults` and retried on the next run.
    """
    store = SlideStore(patch_store.spark, output)
    scans = patch_store.lineage("patch_size", "patch_level").join(
        get_scan_paths(manifest), "slide_id"
    )

    def encode(pending_patches: DataFrame, pending_scans: DataFrame) -> DataFrame:
        patch_images = read_patch_images(pending_patches, pending_scans, opener)
        return store.without_faults(
            encode_pictures(patch_images, encoder, report_faults=True), "features"
        )

    return store.update(
        scans, encode, patch_store.read(), scans, settings=encoder, redo=redo
    )


def export_outlines(segmentation: Segmentation, data_dir: str) -> DataFrame:
    """Trace regions and their holes, write them to `tissue_contours` in `data_dir`, and return the rings."""
    outlines = materialise(trace_outlines(segmentation))
    outlines_to_contours(outlines).write.parquet(f"{data_dir}/tissue_contours.parquet")
    return outlines


def write_stitched_images(
    patches: DataFrame,
    tiles: DataFrame,
    output: str,
    contour_col: str = "contour_no",
    patch_size: int | str = PATCH_SIZE,
    draw_grid: bool = False,
    redo: bool = False,
) -> DataFrame:
    """Stitch each image from its patches and store it as tiles, to visualise patch coverage."""

    def stitch(pending_patches: DataFrame, pending_tiles: DataFrame) -> DataFrame:
        return stitched_images(
            stitching_blocks(pending_patches, pending_tiles, contour_col, patch_size),
            draw_grid,
        )

    store = SlideStore(tiles.sparkSession, output)
    return store.update(
        get_image_metadata(tiles),
        stitch,
        patches,
        tiles,
        settings=(patch_size, draw_grid),
        redo=redo,
    )


def write_outline_previews(
    tiles: DataFrame,
    contours: DataFrame,
    annotation_files: DataFrame | None,
    output: str,
    line_thickness: int | str = DEFAULT_PRESET.line_thickness,
    redo: bool = False,
) -> DataFrame:
    """Overlay numbered outlines, holes and any annotations on each image and store it as tiles.

    The store's `ink` table holds the `count_overlay_pixels` result for each image.
    """

    def draw(
        pending_tiles: DataFrame,
        pending_contours: DataFrame,
        pending_files: DataFrame | None = None,
    ) -> list[DataFrame]:
        annotation_rings = (
            None
            if pending_files is None
            else parse_annotations(pending_files).filter("reason IS NULL")
        )
        overlay = materialise(
            build_outline_overlay(
                pending_tiles, pending_contours, annotation_rings, line_thickness
            ),
            large_rows=True,
        )
        return [draw_overlay(pending_tiles, overlay), count_overlay_pixels(overlay)]

    metadata = with_digest(get_image_metadata(tiles), contours, "outlines")
    inputs = [tiles, contours]
    if annotation_files is not None:
        metadata = with_digest(metadata, annotation_files, "annotations")
        inputs = [*inputs, annotation_files]
    store = SlideStore(tiles.sparkSession, output, ["rows", "ink"])
    return store.update_tables(
        metadata, draw, *inputs, settings=line_thickness, redo=redo
    )[0]


def import_annotations(files: DataFrame, output: str) -> DataFrame:
    """Return the annotation rings ranked by descending area, and list unreadable files in `<output>/unreadable`."""
    parsed = materialise(parse_annotations(files))
    write_csv(get_unreadable_files(parsed), f"{output}/unreadable")
    return rank_rings_by_area(parsed)
