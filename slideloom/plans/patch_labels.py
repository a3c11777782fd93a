"""Incrementally update patch labels as annotators revise their annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slideloom.operators.patch_labels import (
    label_by_coverage,
    compute_annotation_coverage,
)
from slideloom.operators.patching import PATCH_SIZE
from slideloom.sources.slide_store import SlideStore, with_digest


def store_patch_labels(
    patches: DataFrame,
    annotation_rings: DataFrame,
    output: str,
    size: int = PATCH_SIZE,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Store and return the `marked_share` and `label` of each distinct patch of every annotated slide.

    A rerun relabels only slides whose annotations or patches have changed, or all slides if the settings have changed.
    """
    coords = patches.select("slide_id", "patch_id", "x", "y").distinct()
    rings = annotation_rings.select("slide_id", "file_path", "ring_no", "ring")
    slides = with_digest(
        with_digest(rings.select("slide_id").distinct(), rings, "marks"),
        coords,
        "patches",
    )

    def label_patches(pending_coords: DataFrame, pending_rings: DataFrame) -> DataFrame:
        return label_by_coverage(
            compute_annotation_coverage(pending_coords, pending_rings, size),
            min_coverage,
        )

    return SlideStore(patches.sparkSession, output).update(
        slides, label_patches, coords, rings, settings=[size, min_coverage]
    )
