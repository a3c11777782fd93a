"""Work list operations: pending slides, their settings and their processing status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.functions import pyramid
from slideloom.functions.basics import exprs
from slideloom.functions.naming import SLIDE_EXTENSION, parse_id_list, strip_suffix
from slideloom.functions.vectors import is_feature_vector
from slideloom.operators.ordering import limit_per_group
from slideloom.operators.patching import TISSUE_TESTS
from slideloom.presets import DEFAULT_PRESET, UNREADABLE_CELLS_COLUMN, Preset

STAGE_COLUMNS = {"segment": "seg_secs", "patch": "patch_secs", "stitch": "stitch_secs"}
# Slide metadata stored in an entry alongside the settings: the label and the region of interest.
METADATA_COLUMNS = ("label", "x1", "y1", "x2", "y2")


def with_slide_id(entries: DataFrame, extension: str = SLIDE_EXTENSION) -> DataFrame:
    """Add `slide_id`, derived by stripping one trailing extension from `slide_name`."""
    return entries.withColumn("slide_id", strip_suffix("slide_name", extension))


def build_status_entries(slides: DataFrame, turn: int) -> DataFrame:
    """Build a work list entry for each (slide_id, status) row. `turn` is a 1-based sequence number; higher is newer.

    Generated ids are negative. Non-negative ids are reserved for manual edits, which therefore always take precedence.
    """
    return slides.selectExpr(
        "slide_id",
        f"~shiftrightunsigned(xxhash64(slide_id), {turn}) AS entry_id",
        f"concat(slide_id, '{SLIDE_EXTENSION}') AS slide_name",
        "current_timestamp() AS saved_at",
        "int(status = 'tbp') AS process",
        "status",
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each slide."""
    keyed_entries = with_slide_id(entries.filter("slide_name IS NOT NULL"))
    return limit_per_group(keyed_entries, ["slide_id"], "entry_id DESC", 1).drop(
        "pick_no"
    )


def get_pending_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each slide that is pending processing."""
    return get_latest_entries(entries).filter("coalesce(process, 1) = 1")


def get_inactive_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each slide that is excluded from processing."""
    return get_latest_entries(entries).filter("process != 1")


def decode_labels(entries: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace class indices in `label` with class names, and fill null labels with "Unspecified"."""
    class_names = {str(y): name for y, name in enumerate(classes)}
    return entries.replace(class_names, subset="label").fillna("Unspecified", "label")


def get_rois(entries: DataFrame) -> DataFrame:
    """Return (slide_id, roi) for slides whose latest entry has a complete bounding box; `roi` is (x1, y1, x2, y2)."""
    entries_with_roi = get_latest_entries(entries).filter(
        "x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL"
    )
    return entries_with_roi.selectExpr("slide_id", "struct(x1, y1, x2, y2) AS roi")


def fill_default_settings(df: DataFrame, preset: Preset = DEFAULT_PRESET) -> DataFrame:
    """Fill each setting from the preset where its column is missing, null or an empty string."""
    dtypes = dict(df.dtypes)

    def column_or_default(name: str, default: object) -> Column:
        if name not in dtypes:
            return F.lit(default)
        return F.coalesce(
            F.expr(f"nullif({name}, '')" if dtypes[name] == "string" else name),
            F.lit(default),
        )

    return df.withColumns(
        {
            name: column_or_default(name, default)
            for name, default in asdict(preset).items()
        }
    )


def resolve_settings(
    entries: DataFrame,
    preset: Preset = DEFAULT_PRESET,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each pending slide's name, resolved settings, `valid` flag and any `extra_columns`.

    Invalid values are preserved so that work list editors can see them. An entry with an unparseable cell is invalid.
    """
    columns = (
        "slide_id",
        "slide_name",
        *asdict(preset),
        *(name for name in extra_columns if name in entries.columns),
    )
    is_readable = (
        f"{UNREADABLE_CELLS_COLUMN} IS NULL"
        if UNREADABLE_CELLS_COLUMN in entries.columns
        else "true"
    )
    filled = fill_default_settings(get_pending_entries(entries), preset).selectExpr(
        *columns, f"{is_readable} AS valid"
    )
    parsed = filled.withColumns(
        {name: parse_id_list(name) for name in ("keep_ids", "exclude_ids")}
    )
    in_range = F.expr(
        """valid AND keep_ids IS NOT NULL AND exclude_ids IS NOT NULL AND sthresh BETWEEN 0 AND 255
           AND mthresh BETWEEN 1 AND 255 AND mthresh % 2 = 1 AND a_t >= 0 AND a_h >= 0 AND max_n_holes >= 0"""
    )
    return parsed.withColumn(
        "valid", in_range & F.col("contour_fn").isin(list(TISSUE_TESTS))
    )


def get_slide_pyramids(slides: DataFrame) -> DataFrame:
    """Return distinct (slide_id, levels) rows for slides with a readable header."""
    return slides.filter("levels IS NOT NULL").select("slide_id", "levels").distinct()


def choose_levels(slides: DataFrame, canvas_limit: int = 1024) -> DataFrame:
    """Select each slide's pyramid levels for segmentation and display, and add the derived scale and size columns."""
    level_columns = {
        "seg_level": pyramid.best_level("levels", pyramid.SEGMENTATION_DOWNSAMPLE),
        "vis_level": pyramid.best_level("levels", pyramid.DISPLAY_DOWNSAMPLE),
    }
    derived_columns = {
        "seg_downsample": pyramid.level_downsample("levels", "seg_level"),
        "too_large": pyramid.is_too_large("levels", "seg_level"),
        "unit_area": pyramid.pixels_per_unit("levels", "seg_level"),
        "canvas_w": pyramid.scale_side_to_fit(
            "levels[vis_level].w", "levels[vis_level].h", canvas_limit
        ),
        "canvas_h": pyramid.scale_side_to_fit(
            "levels[vis_level].h", "levels[vis_level].w", canvas_limit
        ),
    }
    return (
        get_slide_pyramids(slides)
        .withColumns(level_columns)
        .withColumns(derived_columns)
        .drop("levels")
    )


def migrate_area_limits(
    entries: DataFrame, slides: DataFrame, preset: Preset = DEFAULT_PRESET
) -> DataFrame:
    """Migrate legacy entries that store their area threshold as `a`, in pixels of a specific level.

    The threshold becomes the level-independent `a_t`, so `seg_level` is reset to automatic selection. Newer settings
    come from the preset. `old_level` is the level that `a` referred to, or null if the slide has no such level.
    """
    legacy_entries = with_slide_id(entries.filter("a IS NOT NULL").distinct()).join(
        get_slide_pyramids(slides), "slide_id", "left"
    )
    legacy_entries = legacy_entries.selectExpr(
        "*",
        """CASE WHEN levels IS NULL THEN NULL
                WHEN coalesce(seg_level, -1) = -1 THEN size(levels) - 1
                WHEN seg_level BETWEEN 0 AND size(levels) - 1 THEN seg_level END AS old_level""",
    )
    defaults = {
        name: F.lit(getattr(preset, name))
        for name in ("a_h", "max_n_holes", "contour_fn")
    }
    area_threshold = pyramid.pixels_to_units("a", "levels", "old_level")
    return legacy_entries.withColumns(
        {"a_t": area_threshold, "seg_level": F.lit(-1), **defaults}
    ).drop("a", "levels")


def summarise_extraction_progress(
    slides: DataFrame, contours: DataFrame, features: DataFrame, feature_dim: int
) -> DataFrame:
    """Return each slide's contour, patch and valid patch counts, and a `status` indicating its next step."""
    contour_counts = contours.groupBy("slide_id").agg(F.expr("count(*) AS n_contours"))
    patches = features.select(
        "slide_id",
        "patch_id",
        is_feature_vector("features", feature_dim).alias("usable"),
    ).distinct()
    patch_counts = patches.groupBy("slide_id").agg(
        *exprs("count(*) AS n_patches", "count_if(usable) AS bag_size")
    )
    slide_counts = (
        slides.select("slide_id")
        .distinct()
        .join(contour_counts, "slide_id", "left")
        .join(patch_counts, "slide_id", "left")
    )
    return slide_counts.fillna(0).selectExpr(
        "*",
        """CASE WHEN bag_size > 0 THEN 'already_exist' WHEN n_patches > 0 THEN 'unusable'
                WHEN n_contours > 0 THEN 'to_extract' ELSE 'to_segment' END AS status""",
    )


def summarise_stage_timings(entries: DataFrame) -> DataFrame:
    """Return the run count and total and mean seconds per stage. A negative duration means the stage did not run."""
    durations = entries.selectExpr(
        "entry_id", *(f"if({c} >= 0, {c}, NULL) AS {c}" for c in STAGE_COLUMNS.values())
    )
    stage_structs = ", ".join(
        f"struct('{stage}' AS stage, count({c}) AS n_runs, sum({c}) AS total_secs, avg({c}) AS mean_secs)"
        for stage, c in STAGE_COLUMNS.items()
    )
    return (
        durations.distinct()
        .selectExpr(f"array({stage_structs}) AS stages")
        .selectExpr("inline(stages)")
    )
