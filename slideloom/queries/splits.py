"""Queries for slide and case labels and train/validation/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slideloom.operators.dataset import get_slide_classes, aggregate_case_votes
from slideloom.operators.lookups import join_lookup
from slideloom.operators.manifest import attach_case_labels, find_slides
from slideloom.operators.ordering import limit_per_group
from slideloom.operators.sampling import resample_by_class, shuffle_slides
from slideloom.operators.splits import (
    SplitConfig,
    describe_splits,
    find_leaks,
    unpivot_splits,
    summarise_classes,
)
from slideloom.plans.catalogue import label_cohort
from slideloom.plans.splitting import create_splits, import_splits
from slideloom.queries.catalogue import ARCHIVE_ROOT
from slideloom.runtime import materialise, new_scratch_path
from slideloom.sources.tables import read_table, read_tables
from slideloom.tasks import RECURRENCE, SUBTYPE, TUMOR

TUMOR_AND_SUBTYPE_TASKS = (TUMOR, SUBTYPE)
DEVELOPMENT_LABS = {"source": ("north", "harbor", "ridge")}
HELD_OUT_LAB = {"source": ("valley",)}
LABEL_PERCENTS = (10, 25, 50, 75, 100)


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each development lab slide a class per task, rejecting labels that cannot be mapped."""
    slides = read_table(spark, data_dir, "slides")
    return label_cohort(
        slides,
        TUMOR_AND_SUBTYPE_TASKS,
        DEVELOPMENT_LABS,
        new_scratch_path(spark, "dataset"),
    )


def vote_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slide classes per case and task, by maximum and by majority vote."""
    return aggregate_case_votes(
        get_slide_classes(
            read_table(spark, data_dir, "slides"), TUMOR_AND_SUBTYPE_TASKS
        )
    )


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slides and cases per class, along with the number of cases each split would receive."""
    return summarise_classes(
        read_table(spark, data_dir, "slides"), TUMOR_AND_SUBTYPE_TASKS, SplitConfig()
    )


def create_case_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ten class-stratified tumor folds, keeping all slides of a case in the same split."""
    return create_splits(
        read_table(spark, data_dir, "slides"),
        TUMOR,
        SplitConfig(),
        new_scratch_path(spark, "splits"),
    )


def create_label_fraction_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create subtype splits with 10% to 100% of the training cases, to measure label efficiency."""
    slides = read_table(spark, data_dir, "slides")
    return create_splits(
        slides,
        SUBTYPE,
        SplitConfig(),
        new_scratch_path(spark, "splits"),
        percents=LABEL_PERCENTS,
    )


def create_held_out_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ten tumor folds that hold out one lab's cases as the test set, to measure cross-lab generalisation."""
    slides = read_table(spark, data_dir, "slides")
    splits = create_splits(
        slides,
        TUMOR,
        SplitConfig(),
        new_scratch_path(spark, "splits"),
        held_out=HELD_OUT_LAB,
    )
    return splits.selectExpr(
        "fold", "slide_id", "case_id", "case_y", "split = 'test' AS held_out", "split"
    )


def create_recurrence_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ten recurrence folds directly from the archive listing and the case label file.

    A slide found under several labelled case directories is deduplicated by keeping its first path in sort order.
    """
    files, labels = read_tables(spark, data_dir, "slide_files", "case_labels")
    slides = limit_per_group(
        attach_case_labels(find_slides(files, ARCHIVE_ROOT), labels),
        ["slide_id"],
        "full_path",
        1,
    )
    return create_splits(
        slides, RECURRENCE, SplitConfig(), new_scratch_path(spark, "splits")
    )


def load_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy ragged split lists to one row of split flags per task, fold and slide in the dataset."""
    split_files, slides = read_tables(spark, data_dir, "split_files", "slides")
    return import_splits(
        split_files, slides, TUMOR_AND_SUBTYPE_TASKS, new_scratch_path(spark, "splits")
    )


def split_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slides per class in each fold's train, validation and test splits."""
    return describe_splits(
        *read_tables(spark, data_dir, "split_files", "slides"), TUMOR_AND_SUBTYPE_TASKS
    )


def audit_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slides and cases that appear in multiple splits of a fold. An empty result means no leakage."""
    split_files, slides = read_tables(spark, data_dir, "split_files", "slides")
    cases = slides.select("slide_id", "case_id").distinct()
    return find_leaks(
        join_lookup(unpivot_splits(split_files), cases, "left"), ["task", "fold"]
    )


def _load_training_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    split_files, slides = read_tables(spark, data_dir, "split_files", "slides")
    train_slides = split_files.selectExpr(
        "task", "fold", "train AS slide_id"
    ).distinct()
    return materialise(
        train_slides.join(
            get_slide_classes(slides, TUMOR_AND_SUBTYPE_TASKS, keep=()),
            ["task", "slide_id"],
        )
    )


def balanced_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each training slide is sampled in one class-balanced epoch of its fold."""
    return resample_by_class(_load_training_slides(spark, data_dir), ["task", "fold"])


def shuffle_training_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle each fold's training slides deterministically and flag the first 10% for trial runs."""
    return shuffle_slides(_load_training_slides(spark, data_dir), ["task", "fold"])
