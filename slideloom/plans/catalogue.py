"""Jobs that ingest scans and write the manifests, work lists and cohorts used by downstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slideloom.functions.naming import SLIDE_EXTENSION
from slideloom.functions.pyramid import SEGMENTATION_DOWNSAMPLE
from slideloom.operators.dataset import encode_labels, select_cohort
from slideloom.operators.ledger import (
    resolve_settings,
    build_status_entries,
    migrate_area_limits,
    with_slide_id,
)
from slideloom.operators.manifest import (
    attach_case_labels,
    cap_per_case,
    find_slides,
    summarise_manifest,
)
from slideloom.operators.ordering import limit_per_group
from slideloom.presets import DEFAULT_PRESET, UNREADABLE_CELLS_COLUMN, Preset
from slideloom.runtime import materialise, run_concurrently
from slideloom.sources.csv_files import conform_to_schema, write_csv, write_process_list
from slideloom.sources.scans import (
    ScanOpener,
    select_pyramid_levels,
    open_scan,
    read_headers,
    read_tiles,
)
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import SCHEMAS, append_table, read_optional_table
from slideloom.tasks import Task

log = logging.getLogger(__name__)


class ManifestReport(NamedTuple):
    """The written manifest and its slide and case counts."""

    manifest: DataFrame
    slides_found: int
    cases_found: int
    slides_written: int


def write_manifest(
    files: DataFrame,
    root: str,
    output: str,
    labels: DataFrame | None = None,
    cap: int | None = None,
    seed: int = 1,
    extension: str = SLIDE_EXTENSION,
) -> ManifestReport:
    """Write a CSV manifest of slides under `root`, optionally limited to cases in `labels` and `cap` slides per case."""
    all_slides = manifest = find_slides(files, root, extension)
    columns = ["case_id", "slide_id", "full_path"]
    if labels is not None:
        manifest, columns = attach_case_labels(manifest, labels), [*columns, "label"]
    if cap is not None:
        manifest = cap_per_case(manifest, cap, seed)
    manifest = materialise(manifest)
    counts, _ = run_concurrently(
        files.sparkSession,
        summarise_manifest(all_slides, manifest).first,
        lambda: write_csv(manifest.select(*columns), output),
    )
    log.info("found %d slides of %d cases and wrote %d to %s", *counts, output)
    return ManifestReport(manifest, *counts)


def get_ingestion_store(spark: SparkSession, data_dir: str) -> SlideStore:
    """Return the store that tracks scans ingested into `data_dir`. Its `faults` are the scans that failed to decode."""
    return SlideStore(spark, f"{data_dir}/ingested", tables=())


def ingest_scans(
    manifest: DataFrame,
    data_dir: str,
    opener: ScanOpener = open_scan,
    downsamples: Sequence[float] = (SEGMENTATION_DOWNSAMPLE,),
) -> DataFrame:
    """Append a manifest's new slides to `slides`, the tile tables and `process_list` (as pending) in `data_dir`.

    The level for the first downsample goes to `slide_tiles` and the others to `slide_levels`. If a slide has several
    paths, the first is read. Unreadable, corrupt or oversized slides produce no tiles; these failures are returned
    and retried on every later run. Slides are processed in chunks, so an interrupted run resumes with the unfinished
    ones. This may duplicate tiles that were already written, which is harmless.
    """
    spark = manifest.sparkSession
    store = get_ingestion_store(spark, data_dir)
    process_list = with_slide_id(read_optional_table(spark, data_dir, "process_list"))

    def ingest_chunk(scans: DataFrame) -> list[DataFrame]:
        headers = store.without_faults(read_headers(scans, opener), "header")
        images = store.without_faults(
            select_pyramid_levels(headers, downsamples), "levels"
        )
        tiles = store.without_faults(
            read_tiles(images, opener), "tiles"
        ).sortWithinPartitions("level_no", "slide_id")
        append_table(tiles.filter("is_main"), data_dir, "slide_tiles")
        append_table(tiles.filter("NOT is_main"), data_dir, "slide_levels")
        new_slides = headers.join(
            read_optional_table(spark, data_dir, "slides"), "slide_id", "left_anti"
        )
        append_table(
            conform_to_schema(new_slides, SCHEMAS["slides"]), data_dir, "slides"
        )
        new_entries = scans.join(process_list, "slide_id", "left_anti").selectExpr(
            "slide_id", "'tbp' AS status"
        )
        append_table(
            conform_to_schema(
                build_status_entries(new_entries, turn=1), SCHEMAS["process_list"]
            ),
            data_dir,
            "process_list",
        )
        return []

    # Also skip slides that were loaded into the data directory outside this job.
    existing = process_list.join(
        read_optional_table(spark, data_dir, "slide_tiles")
        .select("slide_id")
        .distinct(),
        "slide_id",
    )
    existing = existing.join(store.faults(), "slide_id", "left_anti")
    first_paths = limit_per_group(manifest, ["slide_id"], "full_path", 1).drop(
        "pick_no"
    )
    scans = materialise(first_paths.join(existing, "slide_id", "left_anti"))
    store.update_tables(scans.select("slide_id"), ingest_chunk, scans)
    return store.faults()


def write_resolved_work_list(
    entries: DataFrame, output: str, preset: Preset = DEFAULT_PRESET
) -> DataFrame:
    """Write and return the pending slides with all settings resolved and validated."""
    settings = resolve_settings(entries, preset, [UNREADABLE_CELLS_COLUMN])
    write_process_list(settings, output)
    return settings


def migrate_work_list(
    entries: DataFrame, slides: DataFrame, output: str, preset: Preset = DEFAULT_PRESET
) -> DataFrame:
    """Migrate entries with a legacy area limit to the current format, then write and return them."""
    migrated = materialise(migrate_area_limits(entries, slides, preset))
    write_process_list(migrated, output)
    return migrated


def label_cohort(
    slides: DataFrame,
    tasks: Sequence[Task],
    allowed_values: Mapping[str, Sequence[str]],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Write and return the (task, slide_id, case_id, y) rows for a cohort.

    Labels that a task neither maps nor ignores are written to `<output>/unmapped`, and raise `ValueError` if `strict`.
    """
    encoded = materialise(encode_labels(select_cohort(slides, allowed_values), tasks))
    unmapped = encoded.filter("unmapped").select("task", "slide_id", "case_id", "value")
    write_csv(unmapped, f"{output}/unmapped")
    if strict and (example := unmapped.first()):
        raise ValueError(
            f"task {example.task} has no class for {example.value!r}; see {output}/unmapped"
        )
    slide_classes = encoded.filter("y IS NOT NULL").select(
        "task", "slide_id", "case_id", "y"
    )
    write_csv(slide_classes, f"{output}/dataset")
    return slide_classes
