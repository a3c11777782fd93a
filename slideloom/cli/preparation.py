"""Subcommands for preprocessing scan files into feature bags."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from slideloom.cli import options as opt
from slideloom.cli.options import command, option, boolean_option
from slideloom.functions.naming import SLIDE_EXTENSION
from slideloom.functions.pyramid import SEGMENTATION_DOWNSAMPLE
from slideloom.operators.annotations import parse_annotations, rank_rings_by_area
from slideloom.operators.images import DEFAULT_BLANK_THRESHOLDS, BlankThresholds
from slideloom.operators.patching import DEFAULT_GRID, PatchGrid
from slideloom.operators.segmentation import Segmentation
from slideloom.plans import tissue
from slideloom.plans.catalogue import ingest_scans, write_manifest
from slideloom.plans.extraction import BagExtractor
from slideloom.plans.patch_labels import store_patch_labels
from slideloom.plans.pyramids import extract_multilevel_patches
from slideloom.plans.work_list import (
    WorkListOptions,
    process_work_list,
    initialise_work_list,
)
from slideloom.runtime import materialise
from slideloom.settings import load_settings
from slideloom.sources.csv_files import read_case_labels, read_manifest, write_csv
from slideloom.sources.feature_store import FeatureStore
from slideloom.sources.listing import list_files, normalise_path, read_annotation_files
from slideloom.sources.preset_files import read_preset, write_preset
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import FEATURE_DIM, read_levels, read_table


@command(
    option("--root", "folder to search for slide files", required=True),
    opt.OUTPUT,
    option("--labels", "CSV with case_id and label; only its cases are kept"),
    option("--cap", "keep at most this many random slides per case", type=int),
    option("--extension", "ending of slide files", default=SLIDE_EXTENSION),
    opt.SEED,
)
def manifest(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest of the slide files under a directory, with their cases and labels."""
    files_df = list_files(spark, args.root)
    labels_df = read_case_labels(spark, args.labels)
    write_manifest(
        files_df,
        normalise_path(spark, args.root),
        args.output,
        labels_df,
        args.cap,
        args.seed,
        args.extension,
    )


@command(
    option("--manifest", "a manifest as CSV", required=True),
    opt.OUTPUT,
    option(
        "--downsamples",
        "keep a level for each of these",
        type=float,
        nargs="+",
        default=[SEGMENTATION_DOWNSAMPLE],
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a manifest's new and previously failed scans into a data directory. Requires openslide-python on executors."""
    ingest_scans(
        read_manifest(spark, args.manifest), args.output, downsamples=args.downsamples
    ).show(truncate=False)


@command(
    option(
        "--root", "folder of <slide id>.xml and <slide id>.txt files", required=True
    ),
    opt.OUTPUT,
)
def annotations(spark: SparkSession, args: Namespace) -> None:
    """Parse annotation files into polygons and report unreadable files."""
    rings_df = tissue.import_annotations(
        read_annotation_files(spark, args.root), args.output
    )
    rings_df.write.parquet(f"{args.output}/rings.parquet")


@command(opt.PRESET, *opt.SETTINGS_OPTIONS, opt.OUTPUT)
def preset(spark: SparkSession, args: Namespace) -> None:
    """Save segmentation settings as a new preset based on an existing one."""
    write_preset(
        spark,
        load_settings(read_preset(spark, args.preset), args.settings, args.overrides),
        args.output,
    )


@command(
    opt.DATA,
    opt.OUTPUT,
    opt.WORK_LIST,
    opt.PRESET,
    *opt.GRID_OPTIONS,
    opt.TISSUE_TEST,
    boolean_option("--segment", "find tissue regions"),
    boolean_option(
        "--preview",
        "store the regions' outlines, and draw and number them on the image",
    ),
    boolean_option("--patch", "lay patches over the regions"),
    boolean_option("--stitch", "rebuild previews from the patches"),
    opt.SKIP_EXISTING,
)
def segment(spark: SparkSession, args: Namespace) -> None:
    """Segment, preview, patch and stitch each pending slide in the work list."""
    grid = PatchGrid(args.patch_size, args.step, args.test or DEFAULT_GRID.test)
    defaults = read_preset(spark, args.preset)
    if isinstance(args.test, str):
        defaults = replace(defaults, contour_fn=args.test)
    options = WorkListOptions(
        defaults,
        args.segment,
        args.patch,
        args.stitch,
        args.skip,
        grid,
        args.level,
        args.preview,
    )
    slides_df = read_table(spark, args.data, "slides")
    tiles_df = read_levels(spark, args.data)
    ledger_df = process_work_list(
        opt.load_work_list_from_args(spark, args),
        slides_df,
        tiles_df,
        args.output,
        options,
    )
    ledger_df.groupBy("status").count().show()


@command(opt.DATA, opt.OUTPUT, opt.PRESET)
def start_review(spark: SparkSession, args: Namespace) -> None:
    """Segment and preview all slides using a preset, and save an editable work list for `segment`."""
    initialise_work_list(
        read_levels(spark, args.data), args.output, read_preset(spark, args.preset)
    )


@command(
    opt.DATA,
    opt.OUTPUT,
    opt.PRESET,
    option(
        "--seg-level",
        "level to find tissue on (default: the preset's, or the coarsest held)",
        type=int,
    ),
    option(
        "--vis-level",
        "level of the previews (default: the preset's, or the one segmented)",
        type=int,
    ),
    option(
        "--patch-level",
        "level to cut pictures from (default: the finest held)",
        type=int,
        default=-1,
    ),
    option(
        "--patch-size",
        "side of a patch in full-resolution pixels",
        type=int,
        default=DEFAULT_GRID.size,
    ),
    opt.TISSUE_TEST,
)
def cut(spark: SparkSession, args: Namespace) -> None:
    """Segment tissue, render previews and extract patch images, each at its own pyramid level."""
    level_overrides = {
        name: level
        for name in ("seg_level", "vis_level")
        if (level := getattr(args, name)) is not None
    }
    settings = replace(read_preset(spark, args.preset), **level_overrides)
    grid = PatchGrid(args.patch_size, args.patch_size, args.test or settings.contour_fn)
    extract_multilevel_patches(
        read_levels(spark, args.data), args.output, settings, args.patch_level, grid
    )


@command(
    option(
        "--regions",
        "store of regions, such as <output of segment>/regions",
        required=True,
    ),
    opt.OUTPUT,
)
def outlines(spark: SparkSession, args: Namespace) -> None:
    """Convert stored regions to polygons and write them to the `tissue_contours` table in the output directory."""
    store = tissue.get_segmentation_store(spark, args.regions)
    tissue.export_outlines(Segmentation(*map(store.read, store.tables)), args.output)


@command(opt.DATA, opt.OUTPUT, *opt.GRID_OPTIONS, opt.TISSUE_TEST, opt.SKIP_EXISTING)
def patch(spark: SparkSession, args: Namespace) -> None:
    """Generate and store patch coordinates from saved tissue contours."""
    grid = PatchGrid(args.patch_size, args.step, args.test or DEFAULT_GRID.test)
    contours_df = read_table(spark, args.data, "tissue_contours")
    slides_df = read_table(spark, args.data, "slides") if args.level else None
    tissue.store_patches(
        contours_df, args.output, grid, args.level, slides_df, redo=not args.skip
    )


@command(
    opt.DATA,
    option("--patches", "store of patch corners", required=True),
    opt.OUTPUT,
    option(
        "--white",
        "drop patches of a lower mean saturation",
        type=float,
        default=DEFAULT_BLANK_THRESHOLDS.white_saturation,
    ),
    option(
        "--black",
        "drop patches darker than this in all channels",
        type=float,
        default=DEFAULT_BLANK_THRESHOLDS.black_level,
    ),
    opt.SKIP_EXISTING,
)
def pictures(spark: SparkSession, args: Namespace) -> None:
    """Crop and store patch images using the saved patch coordinates and sizes."""
    patch_store = SlideStore(spark, args.patches)
    tiles_df = tissue.with_patch_footprint(
        read_table(spark, args.data, "slide_tiles"), patch_store
    )
    thresholds = BlankThresholds(white_saturation=args.white, black_level=args.black)
    tissue.store_patch_images(
        patch_store.read(),
        tiles_df,
        args.output,
        thresholds,
        "footprint",
        redo=not args.skip,
    )


@command(
    opt.DATA,
    option("--patches", "store of patch corners, or of patch pictures", required=True),
    opt.SCAN_MANIFEST,
    opt.OUTPUT,
    *opt.ENCODER_OPTIONS,
    opt.SKIP_EXISTING,
)
def features(spark: SparkSession, args: Namespace) -> None:
    """Extract features for stored patches from patch images, scan files or slide tiles."""
    patch_store = SlideStore(spark, args.patches)
    encoder = opt.build_encoder_from_args(spark, args)
    recompute = not args.skip
    if "rgb" in patch_store.read().columns:
        tissue.store_patch_image_features(patch_store, encoder, args.output, recompute)
    elif args.manifest:
        tissue.store_scan_features(
            patch_store,
            read_manifest(spark, args.manifest),
            encoder,
            args.output,
            redo=recompute,
        )
    else:
        tiles_df = tissue.with_patch_footprint(
            read_table(spark, args.data, "slide_tiles"), patch_store
        )
        tissue.store_features(
            patch_store.read(), tiles_df, encoder, args.output, "footprint", recompute
        )


@command(
    opt.DATA,
    opt.OUTPUT,
    *opt.EXTRACTION_OPTIONS,
    option(
        "--recheck",
        "read finished slides too, and redo those whose pixels have changed",
        action="store_true",
    ),
    option(
        "--max-attempts",
        "give up on a failed slide after so many attempts (default: never)",
        type=int,
    ),
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Segment, patch and encode all unfinished slides. Failed slides are quarantined and retried on the next run."""
    extractor = BagExtractor(
        spark, opt.build_extraction_from_args(spark, args), args.output
    )
    status_df = extractor.run(
        read_table(spark, args.data, "slide_tiles"), args.recheck, args.max_attempts
    )
    status_df.groupBy("status", "stage").count().show()


@command(
    option(
        "--store",
        "a stage's folder, such as <output of extract>/features or <data>/ingested",
        required=True,
    ),
    option(
        "--output", "write the list there as CSV instead of showing its first lines"
    ),
)
def faults(spark: SparkSession, args: Namespace) -> None:
    """List the slides that failed in a stage, with the failure reason and attempt count."""
    failed_df = SlideStore(spark, args.store).faults()
    if args.output:
        write_csv(failed_df, args.output)
    else:
        failed_df.show(truncate=False)


@command(
    opt.DATA,
    opt.OUTPUT,
    opt.FEATURES,
    option("--width", "features per patch", type=int, default=FEATURE_DIM),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming features into a feature store partitioned by source."""
    slides_df = read_table(spark, args.data, "slides")
    FeatureStore(spark, args.output).merge(
        opt.load_features_from_args(spark, args), slides_df, args.width
    )


@command(
    option("--store", "output of `publish`", required=True),
    opt.OUTPUT,
    option(
        "--buckets", "number of buckets, a power of two (default: as before)", type=int
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a feature store with one file per source and bucket."""
    FeatureStore(spark, args.store).compact(args.output, args.buckets).files().show(
        truncate=False
    )


@command(
    opt.DATA,
    opt.FEATURES,
    option(
        "--annotations",
        "output of `annotations`, instead of the table `annotation_files`",
    ),
    opt.OUTPUT,
    option(
        "--patch-size",
        "side of a patch in full-resolution pixels",
        type=int,
        default=DEFAULT_GRID.size,
    ),
    option(
        "--least",
        "the marked share from which on a patch is positive",
        type=float,
        default=0.5,
    ),
)
def label_patches(spark: SparkSession, args: Namespace) -> None:
    """Label each patch of the annotated slides by the fraction of its area covered by annotations."""
    if args.annotations:
        annotations_df = spark.read.parquet(f"{args.annotations}/rings.parquet")
    else:
        annotations_df = materialise(
            rank_rings_by_area(
                parse_annotations(read_table(spark, args.data, "annotation_files"))
            )
        )
    labelled_df = store_patch_labels(
        opt.load_features_from_args(spark, args),
        annotations_df,
        args.output,
        args.patch_size,
        args.least,
    )
    labelled_df.groupBy("label").count().show()


COMMANDS = (
    manifest,
    ingest,
    annotations,
    preset,
    start_review,
    segment,
    outlines,
    patch,
    cut,
    pictures,
    features,
    extract,
    faults,
    publish,
    compact,
    label_patches,
)
