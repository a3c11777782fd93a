"""Slide catalogue queries: manifests, file locations and pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slideloom.operators import ledger, manifest
from slideloom.plans.catalogue import (
    write_resolved_work_list,
    migrate_work_list,
    write_manifest,
)
from slideloom.presets import DEFAULT_PRESET, DISPLAY_SETTINGS
from slideloom.runtime import new_scratch_path
from slideloom.sources.preset_files import read_preset, write_preset
from slideloom.sources.tables import FEATURE_DIM, read_table, read_tables

ARCHIVE_ROOT = "/archive/scans"
FLAT_FOLDERS = tuple(f"{ARCHIVE_ROOT}/{name}" for name in ("inbox", "rescans", "ridge"))


def build_slide_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of archived slide files with case and label, excluding cases missing from the label file."""
    files, labels = read_tables(spark, data_dir, "slide_files", "case_labels")
    report = write_manifest(
        files, ARCHIVE_ROOT, new_scratch_path(spark, "manifest"), labels
    )
    return report.manifest.select("full_path", "case_id", "slide_id", "label")


def build_capped_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unlabelled manifest with at most two randomly sampled slide files per case."""
    files = read_table(spark, data_dir, "slide_files")
    report = write_manifest(
        files, ARCHIVE_ROOT, new_scratch_path(spark, "manifest"), cap=2
    )
    return report.manifest.select(
        "case_id", "pick_no", "slide_id", "full_path", "n_found"
    )


def manifest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slide files and cases in the archive, and the files retained in a labelled manifest."""
    files, labels = read_tables(spark, data_dir, "slide_files", "case_labels")
    slide_files = manifest.find_slides(files, ARCHIVE_ROOT)
    return manifest.summarise_manifest(
        slide_files, manifest.attach_case_labels(slide_files, labels)
    )


def list_source_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slide files in the archive's flat directories and flag whether all tools derive the same slide ID."""
    return manifest.compare_slide_ids(
        read_table(spark, data_dir, "slide_files"), FLAT_FOLDERS
    )


def resolve_slide_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve file paths for pending slides and flag whether each slide is in its own lab's directory."""
    entries, files, slides = read_tables(
        spark, data_dir, "process_list", "slide_files", "slides"
    )
    return manifest.locate_slides(
        ledger.get_pending_entries(entries), files, slides, ARCHIVE_ROOT
    )


def resolve_process_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate each pending slide's settings, filling missing values from the saved preset."""
    output = new_scratch_path(spark, "work-list")
    write_preset(spark, DEFAULT_PRESET, f"{output}/preset")
    preset = read_preset(spark, f"{output}/preset")
    entries = read_table(spark, data_dir, "process_list")
    return write_resolved_work_list(entries, f"{output}/completed", preset).drop(
        "slide_name", *DISPLAY_SETTINGS
    )


def choose_pyramid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each slide's segmentation and display levels, and flag slides that are too large to segment."""
    return ledger.choose_levels(read_table(spark, data_dir, "slides"))


def upgrade_legacy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the area thresholds of legacy work list entries from level-specific pixels to level-independent units."""
    entries, slides = read_tables(spark, data_dir, "process_list", "slides")
    migrated = migrate_work_list(entries, slides, new_scratch_path(spark, "upgraded"))
    return migrated.select("entry_id", "slide_id", "old_level", "a_t")


def pending_feature_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bag sizes and which slides in the dataset still need segmentation or feature extraction."""
    tables = read_tables(spark, data_dir, "slides", "tissue_contours", "patch_features")
    return ledger.summarise_extraction_progress(*tables, FEATURE_DIM)


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total and per-slide mean duration of segmentation, patching and stitching, in seconds."""
    return ledger.summarise_stage_timings(read_table(spark, data_dir, "process_list"))
