"""Work list pipeline: segment, preview, patch and stitch each pending slide using its own settings.

Each stage writes to a `SlideStore` under the output directory. Editing an entry reruns the stages that depend on the
changed settings for that slide, along with all downstream stages.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.naming import SLIDE_EXTENSION
from slideloom.functions.pyramid import (
    SEGMENTATION_DOWNSAMPLE,
    best_level,
    is_too_large,
)
from slideloom.operators.blocks import get_image_metadata
from slideloom.operators.ledger import (
    METADATA_COLUMNS,
    STAGE_COLUMNS,
    get_latest_entries,
    resolve_settings,
    get_inactive_entries,
    get_slide_pyramids,
)
from slideloom.operators.levels import get_available_levels, select_tiles_at_level
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import (
    DEFAULT_GRID,
    PatchGrid,
    with_padding_limits,
    patch_regions,
    with_level_scales,
)
from slideloom.operators.segmentation import Segmentation, label_tissue, select_regions
from slideloom.operators.thresholding import find_otsu_thresholds
from slideloom.plans.tissue import (
    get_segmentation_store,
    write_outline_previews,
    store_outlines,
    write_stitched_images,
)
from slideloom.presets import (
    DEFAULT_PRESET,
    SEGMENTATION_SETTINGS,
    UNREADABLE_CELLS_COLUMN,
    Preset,
)
from slideloom.runtime import materialise
from slideloom.sources.csv_files import read_process_list, write_process_list
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.versions import VersionedFolder

_PASSTHROUGH_COLUMNS = (*METADATA_COLUMNS, UNREADABLE_CELLS_COLUMN)


@dataclass(frozen=True)
class WorkListOptions:
    """Options for a work list run.

    Attributes:
        preset: defaults for settings that an entry does not specify.
        segment: segment tissue regions; if False, only slides with stored regions can be patched.
        patch: generate patches for the regions.
        stitch: rebuild a preview of each slide from its patches.
        skip_finished: reuse stored results that have the same settings; if False, reprocess every pending slide.
        grid: patch size and step at `patch_level`. Uses each slide's tissue test unless the grid has a custom one.
        patch_level: target pyramid level for the patches.
        preview: when segmenting, also store the region outlines and a preview with them drawn and numbered.
        downsample: unspecified levels default to the last level whose downsample factor does not exceed this value.
    """

    preset: Preset = DEFAULT_PRESET
    segment: bool = True
    patch: bool = True
    stitch: bool = True
    skip_finished: bool = True
    grid: PatchGrid = DEFAULT_GRID
    patch_level: int = 0
    preview: bool = True
    downsample: float = SEGMENTATION_DOWNSAMPLE

    def __post_init__(self) -> None:
        if not (self.segment or self.patch or self.stitch):
            raise ValueError("at least one of segment, patch and stitch must be on")


def validate_slides(
    entries: DataFrame,
    slides: DataFrame,
    tiles: DataFrame,
    preset: Preset,
    downsample: float = SEGMENTATION_DOWNSAMPLE,
) -> DataFrame:
    """Return each pending slide's settings, metadata, `levels` and `status`.

    `status` is "processed" if the slide can be processed, and the failure reason otherwise. `shown_level` is the
    slide's `vis_level` if tiles exist at that level, and the segmentation level otherwise.
    """
    resolved = (
        resolve_settings(entries, preset, _PASSTHROUGH_COLUMNS)
        .join(get_slide_pyramids(slides), "slide_id", "left")
        .join(get_available_levels(tiles), "slide_id", "left")
        .withColumn("usual_level", best_level("levels", downsample))
    )
    level_columns = {
        "seg_level": F.expr(
            "if(seg_level < 0, coalesce(usual_level, seg_level), seg_level)"
        ),
        "shown_level": F.expr("if(vis_level < 0, usual_level, vis_level)"),
    }
    status_expr = """CASE WHEN NOT valid THEN 'invalid' WHEN too_large IS NULL THEN 'no_image'
                     WHEN too_large THEN 'failed_seg' WHEN array_contains(held, seg_level) THEN 'processed'
                     ELSE 'no_image' END"""
    display_level_expr = "if(array_contains(held, shown_level), shown_level, seg_level)"
    size_checked = resolved.withColumns(level_columns).withColumn(
        "too_large", is_too_large("levels", "seg_level")
    )
    return size_checked.withColumns(
        {"status": F.expr(status_expr), "shown_level": F.expr(display_level_expr)}
    )


def _segment_slides(settings: DataFrame, tiles: DataFrame) -> Segmentation:
    otsu_thresholds = find_otsu_thresholds(
        select_tiles_at_level(
            tiles, settings.filter("use_otsu"), "seg_level", "mthresh"
        )
    )
    resolved_settings = materialise(settings.join(otsu_thresholds, "slide_id", "left"))
    seg_tiles = select_tiles_at_level(
        tiles,
        resolved_settings,
        "seg_level",
        "mthresh",
        "coalesce(threshold, sthresh) AS sthresh",
        "close_size",
    )
    return select_regions(label_tissue(seg_tiles), settings)


def _generate_patches(
    grid: PatchGrid, settings: DataFrame, regions: DataFrame, borders: DataFrame
) -> DataFrame:
    patch_settings = with_padding_limits(settings).select(
        "slide_id", "contour_fn", "limit_w", "limit_h", "scale_x", "scale_y"
    )
    return patch_regions(join_lookup(regions, patch_settings), borders, grid).select(
        "slide_id", "region_no", "x", "y"
    )


class _PipelineRun:
    """A single pipeline run over the `ready` slides. Each stage filters them to those it has output for."""

    def __init__(
        self, ready: DataFrame, tiles: DataFrame, output: str, options: WorkListOptions
    ) -> None:
        spark = tiles.sparkSession
        self.ready = ready
        self.tiles = tiles
        self.output = output
        self.options = options
        self.redo = not options.skip_finished
        self.stores = {
            "segment": get_segmentation_store(spark, f"{output}/regions"),
            "patch": SlideStore(spark, f"{output}/patches"),
            "stitch": SlideStore(spark, f"{output}/stitches"),
        }
        self.seconds: dict[str, float] = {}

    def segmentation(self) -> Segmentation:
        """Segment the ready slides, or read their stored regions if the stage is disabled."""
        if not self.options.segment:
            return Segmentation(*self._stored("segment"))
        slide_settings = self.ready.select("slide_id", *SEGMENTATION_SETTINGS)
        with self._timed("segment") as store:
            segmentation = Segmentation(
                *store.update_tables(
                    slide_settings,
                    _segment_slides,
                    self.ready,
                    self.tiles,
                    redo=self.redo,
                )
            )
        if self.options.preview:
            segmented_slides = self._after("segment").select("slide_id", "made_from")
            outlines = store_outlines(
                segmentation, segmented_slides, f"{self.output}/outlines"
            )
            display_tiles = select_tiles_at_level(
                self.tiles, self.ready, "shown_level", "line_thickness"
            )
            write_outline_previews(
                display_tiles,
                outlines,
                None,
                f"{self.output}/previews",
                "line_thickness",
                self.redo,
            )
        return segmentation

    def patches(self, segmentation: Segmentation) -> DataFrame:
        """Generate patches for the ready slides, or read their stored patches if the stage is disabled."""
        if not self.options.patch:
            return self._stored("patch")[0]
        grid = self.options.grid
        level = self.options.patch_level
        slide_settings = with_level_scales(self._after("segment"), level).selectExpr(
            "slide_id",
            f"{grid.size} AS patch_size",
            f"{level} AS patch_level",
            *(f"get(levels, {level}).{dim} AS level_{dim}" for dim in "wh"),
            f"{grid.size} * scale_x AS footprint",
            "contour_fn",
            "use_padding",
            "made_from",
        )
        inputs = with_level_scales(self.ready, level), *segmentation
        with self._timed("patch") as store:
            return store.update(
                slide_settings,
                partial(_generate_patches, grid),
                *inputs,
                settings=grid,
                redo=self.redo,
            )

    def stitch(self, patches: DataFrame) -> None:
        """Stitch each ready slide's patches into an image and store it."""
        display_tiles = select_tiles_at_level(
            self.tiles,
            self._after("patch", "footprint"),
            "shown_level",
            "footprint",
            "made_from",
        )
        with self._timed("stitch"):
            write_stitched_images(
                patches,
                display_tiles,
                f"{self.output}/stitches",
                "region_no",
                "footprint",
                redo=self.redo,
            )

    def stage_times(self, stage: str) -> DataFrame:
        """Estimate a stage's time per slide processed in this run, prorating the batch duration by pixel count."""
        processed_slides = self.ready.join(self.stores[stage].new_slides(), "slide_id")
        pixel_counts = select_tiles_at_level(
            get_image_metadata(self.tiles), processed_slides, "seg_level"
        ).selectExpr("slide_id", "1D * level_w * level_h n")
        seconds_per_pixel = self.seconds[stage] / (
            pixel_counts.agg(F.sum("n")).first()[0] or 1
        )
        return pixel_counts.select(
            "slide_id", (seconds_per_pixel * F.col("n")).alias(STAGE_COLUMNS[stage])
        )

    def _after(self, stage: str, *attributes: str) -> DataFrame:
        return self.ready.join(self.stores[stage].lineage(*attributes), "slide_id")

    def _stored(self, stage: str) -> list[DataFrame]:
        store = self.stores[stage]
        self.ready = self.ready.join(store.slides(), "slide_id", "left_semi")
        return [
            join_lookup(store.read(table), self.ready, "left_semi")
            for table in store.tables
        ]

    @contextmanager
    def _timed(self, stage: str) -> Iterator[SlideStore]:
        start_time = time.monotonic()
        yield self.stores[stage]
        self.seconds[stage] = time.monotonic() - start_time


def _build_ledger(
    validated: DataFrame, run: _PipelineRun, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each slide's settings, final status, stage timings and row count in each table of `results`."""
    slide_stats = validated
    for name, df in {"is_done": run.ready, **results}.items():
        slide_stats = slide_stats.join(
            df.groupBy("slide_id").agg(F.expr(f"count(*) AS {name}")),
            "slide_id",
            "left",
        )
    for stage in run.seconds:
        slide_stats = slide_stats.join(run.stage_times(stage), "slide_id", "left")
    timing_exprs = {
        column: column if stage in run.seconds else "NULL"
        for stage, column in STAGE_COLUMNS.items()
    }
    status_expr = f"""CASE WHEN status != 'processed' THEN status WHEN is_done IS NULL THEN 'tbp'
                      WHEN coalesce({", ".join(timing_exprs.values())}) IS NULL THEN 'already_exist' ELSE status END"""
    return slide_stats.withColumn("status", F.expr(status_expr)).selectExpr(
        "slide_id",
        "slide_name",
        "int(status = 'tbp') AS process",
        "status",
        *asdict(run.options.preset),
        *(column for column in _PASSTHROUGH_COLUMNS if column in validated.columns),
        "shown_level",
        *(
            f"coalesce({seconds}, -1D) AS {column}"
            for column, seconds in timing_exprs.items()
        ),
        *(
            f"if(is_done IS NULL, NULL, coalesce({name}, 0)) AS {name}"
            for name in results
        ),
    )


def _run_pipeline(
    entries: DataFrame,
    validated: DataFrame,
    tiles: DataFrame,
    output: str,
    options: WorkListOptions,
) -> DataFrame:
    validated = materialise(validated)
    run = _PipelineRun(validated.filter("status = 'processed'"), tiles, output, options)
    segmentation = run.segmentation()
    results = {"n_regions": segmentation.regions}
    if options.patch or options.stitch:
        results["n_patches"] = patches = run.patches(segmentation)
        if options.stitch:
            run.stitch(patches)
    ledger = materialise(_build_ledger(validated, run, results))
    ledger_folder = VersionedFolder(tiles.sparkSession, f"{output}/ledger")
    unchanged_entries = get_inactive_entries(entries)
    if ledger_folder.versions():
        previous_entries = get_latest_entries(
            read_process_list(tiles.sparkSession, ledger_folder.latest())
        )
        unmatched_entries = previous_entries.join(
            get_latest_entries(entries), "slide_id", "left_anti"
        )
        unchanged_entries = unchanged_entries.unionByName(
            unmatched_entries, allowMissingColumns=True
        )
    with ledger_folder.new_version() as path:
        write_process_list(ledger, path, unchanged_entries)
    return ledger


def process_work_list(
    entries: DataFrame,
    slides: DataFrame,
    tiles: DataFrame,
    output: str,
    options: WorkListOptions,
) -> DataFrame:
    """Process all pending slides and return their ledger rows. `tiles` may contain multiple levels per slide.

    The ledger is written to a new version of `<output>/ledger`, along with the inactive entries and the previous
    ledger's rows for all other slides, so it can be edited and reused as the work list. A slide that cannot be
    processed gets a status giving the reason and does not block the others. A slide that an earlier run completed with
    the same settings is marked "already_exist".
    """
    validated = validate_slides(
        entries, slides, tiles, options.preset, options.downsample
    )
    return _run_pipeline(entries, validated, tiles, output, options)


def initialise_work_list(
    tiles: DataFrame, output: str, preset: Preset = DEFAULT_PRESET
) -> DataFrame:
    """Segment and preview every slide in `tiles` using the preset, then save and return an initial, editable work list.

    Falls back to a slide's coarsest available level if it has no tiles at the preset's levels.
    """
    available_levels = materialise(get_available_levels(tiles))
    entries = available_levels.selectExpr(
        f"concat(slide_id, '{SLIDE_EXTENSION}') AS slide_name",
        "0L AS entry_id",
        "1 AS process",
    )
    slide_settings = (
        resolve_settings(entries, preset)
        .join(available_levels, "slide_id")
        .withColumn(
            "seg_level",
            F.expr("if(array_contains(held, seg_level), seg_level, coarsest)"),
        )
        .selectExpr(
            "*",
            "if(array_contains(held, vis_level), vis_level, seg_level) shown_level",
            "'processed' status",
        )
    )
    return _run_pipeline(
        entries,
        slide_settings,
        tiles,
        output,
        WorkListOptions(preset, patch=False, stitch=False),
    )
