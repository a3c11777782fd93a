"""Generate heatmaps from raw pixels for work list slides and report the results with their true labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.pyramid import DISPLAY_DOWNSAMPLE
from slideloom.kernels.network import Network
from slideloom.operators.encoders import Encoder
from slideloom.operators.heatmaps import summarise_rendered_tiles
from slideloom.operators.inference import with_ranked_classes
from slideloom.operators.ledger import decode_labels, get_rois, get_slide_pyramids
from slideloom.operators.levels import get_available_levels, select_tiles_at_level
from slideloom.operators.lookups import join_lookup
from slideloom.plans.heatmaps import HeatmapInputs, HeatmapSettings, create_heatmaps
from slideloom.plans.work_list import WorkListOptions, process_work_list
from slideloom.presets import DEFAULT_PRESET, Preset
from slideloom.runtime import materialise
from slideloom.sources.csv_files import write_csv
from slideloom.sources.scans import ScanOpener, open_scan
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.versions import VersionedFolder


def create_work_list_heatmaps(
    entries: DataFrame,
    slides: DataFrame,
    tiles: DataFrame,
    encoder: Encoder,
    network: Network,
    settings: HeatmapSettings,
    output: str,
    preset: Preset = DEFAULT_PRESET,
    manifest: DataFrame | None = None,
    opener: ScanOpener = open_scan,
) -> DataFrame:
    """Segment each pending slide with its own settings, then run `create_heatmaps` on the resulting contours.

    Returns a report, also written to a new version of `<output>/report`, with one row per pending slide: its `status`,
    true `label` and, if it was processed, its region and patch counts, ranked classes and finest heatmap's extent.
    A slide whose scan in the `manifest` is unreadable is marked "failed". If `tiles` contains several levels, patch
    images come from the coarsest level that is at least as fine as the patch level, falling back to the finest.
    """
    spark = tiles.sparkSession
    if settings.vis_level >= 0:
        preset = replace(preset, vis_level=settings.vis_level)
    options = WorkListOptions(
        preset, patch=False, stitch=False, downsample=DISPLAY_DOWNSAMPLE
    )
    ledger = decode_labels(
        process_work_list(entries, slides, tiles, output, options),
        settings.class_names(),
    )
    ledger = ledger.replace("already_exist", "processed", "status")
    processed = materialise(
        ledger.filter("status = 'processed'").join(
            get_available_levels(tiles), "slide_id"
        )
    )

    patch_level_expr = f"coalesce(array_max(filter(held, level -> level <= {settings.patch_level})), finest)"
    inputs = HeatmapInputs(
        tiles=select_tiles_at_level(tiles, processed, "shown_level"),
        contours=join_lookup(
            SlideStore(spark, f"{output}/outlines").read(), processed, "left_semi"
        ),
        encoder=encoder,
        network=network,
        rois=materialise(get_rois(entries)) if settings.use_roi else None,
        manifest=manifest,
        opener=opener,
        pyramids=get_slide_pyramids(slides),
        patch_tiles=select_tiles_at_level(tiles, processed, patch_level_expr),
        labels=processed.select("slide_id", "label"),
    )
    attention, heatmap_tiles = create_heatmaps(inputs, settings, output)

    dense = attention.coarse.limit(0) if attention.dense is None else attention.dense
    ranked_predictions = with_ranked_classes(
        attention.predictions, settings.class_names()
    )
    report = (
        ledger.join(attention.faults.select("slide_id", "reason"), "slide_id", "left")
        .selectExpr(
            "slide_id",
            "if(reason IS NULL, status, 'failed') AS status",
            "label",
            "n_regions",
        )
        .join(ranked_predictions, "slide_id", "left")
        .join(
            dense.groupBy("slide_id").agg(F.expr("count(*) AS n_dense")),
            "slide_id",
            "left",
        )
        .join(summarise_rendered_tiles(heatmap_tiles), "slide_id", "left")
    )
    count_cols = ("bag_size", "n_dense", "n_painted")
    masked_cols = {
        name: F.when(F.col("status") == "processed", F.col(name))
        for name in report.columns[3:]
    }
    report = materialise(report.fillna(0, count_cols).withColumns(masked_cols))
    with VersionedFolder(spark, f"{output}/report").new_version() as path:
        write_csv(report, path)
    return report
