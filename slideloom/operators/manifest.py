"""Build manifests of slides, cases and paths from file listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.naming import (
    SLIDE_EXTENSION,
    ensure_trailing_slash,
    file_name,
    file_stem,
    parent_folder_name,
    parent_path,
    has_extension,
)
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import sample_rows


def identify_slides(
    files: DataFrame, root: str, extension: str = SLIDE_EXTENSION
) -> DataFrame:
    """Return (full_path, case_id, slide_id) for each listed slide file under `root`. Supports streaming DataFrames.

    `case_id` is the parent folder name, or the `slide_id` for a slide directly in `root`.
    """
    slide_id = file_stem("full_path", extension)
    case_id = F.when(
        parent_path("full_path") == ensure_trailing_slash(root), slide_id
    ).otherwise(parent_folder_name("full_path"))
    slide_files = files.filter(
        F.col("full_path").startswith(ensure_trailing_slash(root))
        & has_extension("full_path", extension)
    )
    return slide_files.select("full_path").withColumns(
        {"case_id": case_id, "slide_id": slide_id}
    )


def find_slides(
    files: DataFrame, root: str, extension: str = SLIDE_EXTENSION
) -> DataFrame:
    """Deduplicate the file listing by path and run `identify_slides`."""
    return identify_slides(files.select("full_path").distinct(), root, extension)


def attach_case_labels(manifest: DataFrame, case_labels: DataFrame) -> DataFrame:
    """Add each case's label from its last line in the label file, dropping cases that are not in the file."""
    latest_labels = case_labels.groupBy("case_id").agg(
        F.expr("max_by(label, line_no) AS label")
    )
    return join_lookup(manifest, latest_labels, keys=["case_id"])


def cap_per_case(manifest: DataFrame, max_files: int, seed: int = 1) -> DataFrame:
    """Sample at most `max_files` files per case, so that no patient dominates. Adds `pick_no` and `n_found`."""
    return sample_rows(
        manifest, ["case_id"], "full_path", max_files, seed
    ).withColumnRenamed("group_size", "n_found")


def summarise_manifest(found: DataFrame, written: DataFrame) -> DataFrame:
    """Return a single row with the `slides_found`, `cases_found` and `slides_written` counts."""
    combined = found.selectExpr("case_id", "true AS found").union(
        written.selectExpr("case_id", "false")
    )
    return combined.agg(
        *exprs(
            "count_if(found) AS slides_found",
            "count(DISTINCT case_id) AS cases_found",
            "count_if(NOT found) AS slides_written",
        )
    )


def compare_slide_ids(
    files: DataFrame, folders: Sequence[str], extension: str = SLIDE_EXTENSION
) -> DataFrame:
    """Compare the slide ids that each tool derives for files directly in `folders` whose name contains the extension.

    Patching tools truncate at the last dot, feature tools at the first extension, and heat map tools remove every
    occurrence of the extension. Where `ids_agree` is false, one stage will not find the output of another.
    """
    folder_files = files.filter(
        parent_path("full_path").isin(
            [ensure_trailing_slash(folder) for folder in folders]
        )
    ).select("full_path")
    folder_files = folder_files.distinct().withColumn(
        "file_name", file_name("full_path")
    )
    id_columns = {
        "patching_id": F.regexp_replace("file_name", r"\.[^.]*\z", ""),
        "feature_id": F.substring_index("file_name", extension, 1),
        "heatmap_id": F.replace("file_name", F.lit(extension), F.lit("")),
    }
    files_with_ids = folder_files.filter(
        F.contains("file_name", F.lit(extension))
    ).withColumns(id_columns)
    return files_with_ids.selectExpr(
        "*", "patching_id = feature_id AND feature_id = heatmap_id AS ids_agree"
    )


def locate_slides(
    requested_slides: DataFrame,
    files: DataFrame,
    slides: DataFrame,
    root: str,
    source_roots: Mapping[str, str] | None = None,
    extension: str = SLIDE_EXTENSION,
) -> DataFrame:
    """Return the actual and expected paths of `requested_slides`.

    Each slide has one row per file found under `root`, or a row with a null `full_path` if none is found.
    `source_path` is the expected path in the slide's source folder: from `source_roots`, or else `<root>/<source>`.
    """
    source_folder = F.concat(F.lit(ensure_trailing_slash(root)), "source", F.lit("/"))
    for source, source_root in (source_roots or {}).items():
        source_folder = F.when(
            F.col("source") == source, ensure_trailing_slash(source_root)
        ).otherwise(source_folder)
    expected_paths = slides.select(
        "slide_id",
        F.concat(source_folder, "slide_id", F.lit(extension)).alias("source_path"),
    ).distinct()
    listed_paths = files.selectExpr(
        "full_path AS source_path", "true AS listed"
    ).distinct()
    checked_paths = expected_paths.filter("source_path IS NOT NULL").join(
        listed_paths, "source_path", "left"
    )
    return (
        requested_slides.select("slide_id")
        .join(checked_paths, "slide_id", "left")
        .join(find_slides(files, root, extension), "slide_id", "left")
        .selectExpr(
            "slide_id",
            "full_path",
            "source_path",
            "listed IS NOT NULL AS source_path_exists",
        )
    )
