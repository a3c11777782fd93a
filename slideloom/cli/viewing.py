"""Subcommands for visualisation, reporting and streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slideloom.cli import options as opt
from slideloom.cli.options import command, option
from slideloom.operators.encoders import build_encoder
from slideloom.operators.heatmaps import HeatmapStyle
from slideloom.operators.ledger import get_rois, get_slide_pyramids
from slideloom.operators.scores import filter_finite_scores
from slideloom.plans.extraction import BagExtractor
from slideloom.plans.heatmaps import (
    HeatmapInputs,
    HeatmapSettings,
    create_heatmaps,
    render_scores,
)
from slideloom.plans.listed_heatmaps import create_work_list_heatmaps
from slideloom.plans.tissue import write_outline_previews
from slideloom.queries import get_query_registry
from slideloom.settings import load_settings
from slideloom.sources.checkpoints import load_network
from slideloom.sources.csv_files import read_manifest
from slideloom.sources.png_files import write_png_files
from slideloom.sources.preset_files import read_preset
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import (
    read_levels,
    read_optional_table,
    read_tables,
    stream_table,
)
from slideloom.streaming.intake import start_intake
from slideloom.streaming.ledger import start_ledger
from slideloom.streaming.monitor import start_monitor
from slideloom.streaming.predictions import start_predictions
from slideloom.streaming.processing import start_processing

_USE_ROI = option(
    "--use-roi", "keep to the work list's regions of interest", action="store_true"
)
_STREAM_OPTIONS = (
    opt.DATA,
    opt.OUTPUT,
    option("--interval", "keep running, say every '1 minute' (default: drain and end)"),
)


def _load_rois(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return get_rois(opt.load_work_list_from_args(spark, args)) if args.use_roi else None


@command(
    opt.DATA,
    opt.OUTPUT,
    opt.CHECKPOINTS,
    opt.SCAN_MANIFEST,
    *opt.SETTINGS_OPTIONS,
    option(
        "--classes",
        "names of the model's classes, if its task is not built in",
        nargs="+",
        default=(),
    ),
    _USE_ROI,
    opt.WORK_LIST,
    opt.PRESET,
    option(
        "--saved-outlines",
        "do every slide from `tissue_contours`, instead of the work list",
        action="store_true",
    ),
)
def heatmaps(spark: SparkSession, args: Namespace) -> None:
    """Segment pending slides, then use a saved model to generate attention heatmaps and extract the top patches."""
    settings = load_settings(HeatmapSettings(), args.settings, args.overrides)
    classes = tuple(args.classes) or settings.classes
    use_roi = args.use_roi or settings.use_roi
    settings = replace(settings, classes=classes, use_roi=use_roi)
    encoder = build_encoder(spark, args.data, settings.encoder)
    network = load_network(
        opt.load_checkpoints_from_args(spark, args), settings.model, settings.fold
    )
    manifest_df = read_manifest(spark, args.manifest) if args.manifest else None
    slides_df = read_optional_table(spark, args.data, "slides")
    if args.saved_outlines:
        tables = read_tables(spark, args.data, "slide_tiles", "tissue_contours")
        rois_df = (
            get_rois(opt.load_work_list_from_args(spark, args)) if use_roi else None
        )
        inputs = HeatmapInputs(
            *tables,
            encoder,
            network,
            rois_df,
            manifest_df,
            pyramids=get_slide_pyramids(slides_df),
        )
        create_heatmaps(inputs, settings, args.output)
    else:
        tables = (
            opt.load_work_list_from_args(spark, args),
            slides_df,
            read_levels(spark, args.data),
        )
        preset = read_preset(spark, args.preset)
        create_work_list_heatmaps(
            *tables, encoder, network, settings, args.output, preset, manifest_df
        ).show()


@command(
    opt.DATA,
    opt.OUTPUT,
    option(
        "--grid",
        "which saved scores to paint",
        choices=("coarse", "dense"),
        default="coarse",
    ),
    option(
        "--white-canvas", "paint on white instead of the slide", action="store_true"
    ),
    *opt.SETTINGS_OPTIONS,
    _USE_ROI,
    opt.WORK_LIST,
)
def render(spark: SparkSession, args: Namespace) -> None:
    """Overlay saved attention scores on the slide images."""
    default_style = HeatmapStyle(
        white_canvas=args.white_canvas, overlap=0.5 if args.grid == "dense" else 0.0
    )
    style = load_settings(default_style, args.settings, args.overrides)
    rois_df = _load_rois(spark, args)
    tiles_df, contours_df, scores_df = read_tables(
        spark, args.data, "slide_tiles", "tissue_contours", "patch_scores"
    )
    render_scores(
        filter_finite_scores(scores_df, args.grid),
        tiles_df,
        contours_df,
        style,
        args.output,
        rois_df,
    )


@command(
    opt.DATA,
    opt.OUTPUT,
    option("--line-thickness", "in full-resolution pixels", type=int, default=50),
    opt.SKIP_EXISTING,
)
def previews(spark: SparkSession, args: Namespace) -> None:
    """Draw tissue contours, holes and annotations on the slide images."""
    tables = read_tables(spark, args.data, "slide_tiles", "tissue_contours")
    annotations_df = read_optional_table(spark, args.data, "annotation_files")
    write_outline_previews(
        *tables, annotations_df, args.output, args.line_thickness, redo=not args.skip
    )


@command(
    option(
        "--images", "a store of images: heat maps, previews or stitches", required=True
    ),
    opt.OUTPUT,
)
def export_png(spark: SparkSession, args: Namespace) -> None:
    """Write stored images as PNG files."""
    write_png_files(SlideStore(spark, args.images).read(), args.output)


@command(
    *_STREAM_OPTIONS,
    option("--root", "the archive's folder", required=True),
    opt.FEATURES,
)
def follow_intake(spark: SparkSession, args: Namespace) -> None:
    """Queue newly listed slides as files arrive in `slide_files`."""
    listings_stream = stream_table(spark, args.data, "slide_files")
    start_intake(
        listings_stream,
        args.root,
        opt.load_features_from_args(spark, args),
        args.output,
        args.interval,
    ).awaitTermination()


@command(
    *_STREAM_OPTIONS,
    option("--root", "the archive's folder", required=True),
    *opt.EXTRACTION_OPTIONS,
)
def follow_slides(spark: SparkSession, args: Namespace) -> None:
    """Segment, patch and encode newly listed slides as files arrive in `slide_files`."""
    extractor = BagExtractor(
        spark, opt.build_extraction_from_args(spark, args), args.output
    )
    read_tiles = partial(read_optional_table, spark, args.data, "slide_tiles")
    listings_stream = stream_table(spark, args.data, "slide_files")
    start_processing(
        listings_stream, args.root, read_tiles, extractor, args.interval
    ).awaitTermination()


@command(*_STREAM_OPTIONS)
def follow_ledger(spark: SparkSession, args: Namespace) -> None:
    """Update each slide's state as files arrive in `process_list`."""
    start_ledger(
        stream_table(spark, args.data, "process_list"), args.output, args.interval
    ).awaitTermination()


@command(*_STREAM_OPTIONS, opt.CHECKPOINTS, opt.MODEL, opt.FOLD)
def follow_predictions(spark: SparkSession, args: Namespace) -> None:
    """Update slide predictions as files arrive in `patch_features`."""
    features_stream = stream_table(spark, args.data, "patch_features")
    network = load_network(
        opt.load_checkpoints_from_args(spark, args), args.model, args.fold
    )
    start_predictions(
        features_stream, network, args.output, args.interval
    ).awaitTermination()


@command(*_STREAM_OPTIONS)
def follow_training(spark: SparkSession, args: Namespace) -> None:
    """Update per-class accuracy as files arrive in `bag_outputs`."""
    start_monitor(
        stream_table(spark, args.data, "bag_outputs"), args.output, args.interval
    ).awaitTermination()


@command(
    option("name", "one of: %(choices)s", choices=get_query_registry(), metavar="name"),
    opt.DATA,
    option(
        "--output",
        "write the result there as Parquet instead of showing its first rows",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result_df = get_query_registry()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


COMMANDS = (
    heatmaps,
    render,
    previews,
    export_png,
    follow_intake,
    follow_slides,
    follow_ledger,
    follow_predictions,
    follow_training,
    query,
)
