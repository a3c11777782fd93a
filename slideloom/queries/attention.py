"""Model attention queries: percentiles, patch sampling, heat grids and heatmaps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slideloom.operators import heat, scores
from slideloom.operators.annotations import (
    compare_attention_by_annotation,
    parse_annotations,
    rank_rings_by_area,
)
from slideloom.operators.bags import pool_features
from slideloom.operators.encoders import build_encoder
from slideloom.operators.heatmaps import HeatmapStyle, explode_heatmap_pixels
from slideloom.operators.images import explode_tile_pixels
from slideloom.operators.ledger import get_rois, get_slide_pyramids
from slideloom.operators.lookups import join_lookup
from slideloom.operators.metrics import exact_auc
from slideloom.operators.patch_labels import (
    label_by_coverage,
    compute_annotation_coverage,
)
from slideloom.operators.sampling import lay_out_mosaic
from slideloom.plans.heatmaps import (
    HeatmapInputs,
    HeatmapSettings,
    create_heatmaps,
    render_scores,
    store_slide_attention,
)
from slideloom.plans.listed_heatmaps import create_work_list_heatmaps
from slideloom.plans.patch_labels import store_patch_labels
from slideloom.runtime import materialise, new_scratch_path, run_concurrently
from slideloom.sources.checkpoints import load_network
from slideloom.sources.tables import FEATURE_DIM, read_table, read_tables

CUTOFF_PERCENTILES = (1, 5, 25, 48, 50, 52, 75, 95, 99)
SUBTYPE_HEATMAPS = HeatmapSettings()
PIXEL_STYLE = HeatmapStyle(keep_figures=True)
PRESENTATION_STYLE = HeatmapStyle(
    colour_map="coolwarm", alpha=0.5, blur=True, max_size=256
)
# The 128-pixel stride between dense patches, in heat grid cells.
DENSE_STEP_CELLS = 4


def _read_patch_scores(
    spark: SparkSession, data_dir: str, grid: str | None = None
) -> DataFrame:
    return scores.filter_finite_scores(
        read_table(spark, data_dir, "patch_scores"), grid
    )


def _read_rois(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_rois(read_table(spark, data_dir, "process_list"))


def _read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        rank_rings_by_area(
            parse_annotations(read_table(spark, data_dir, "annotation_files"))
        )
    )


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw attention scores to percentiles within each slide and grid."""
    ranked = scores.with_percentiles(
        _read_patch_scores(spark, data_dir), ["slide_id", "grid"]
    )
    return ranked.select("patch_id", "slide_id", "grid", "percentile")


def dense_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each overlapping patch's attention percentile relative to its slide's non-overlapping patches."""
    ranked = scores.with_reference_percentiles(
        _read_patch_scores(spark, data_dir, "dense"),
        _read_patch_scores(spark, data_dir, "coarse"),
    )
    return ranked.select("patch_id", "slide_id", "n_below", "n_equal", "percentile")


def approximate_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attention quantiles per slide and grid to obtain cut-offs without sorting."""
    return scores.approx_quantiles(
        _read_patch_scores(spark, data_dir), ["slide_id", "grid"], CUTOFF_PERCENTILES
    )


def top_attention_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slide's top 15 and bottom 15 patches by attention, within its region of interest (ROI) if any."""
    ranked = scores.with_percentiles(_read_patch_scores(spark, data_dir, "coarse"))
    topk_patches = scores.select_topk_patches(
        scores.clip_to_roi(ranked, _read_rois(spark, data_dir)), 15
    )
    return topk_patches.select(
        "slide_id", "mode", "pick_no", "patch_id", "x", "y", "percentile"
    )


def sample_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five patches per slide with an attention percentile between 45 and 55."""
    sampled = scores.sample_percentile_range(
        scores.with_percentiles(_read_patch_scores(spark, data_dir, "coarse")),
        45,
        55,
        5,
    )
    return sampled.select(
        "slide_id", "pick_no", "n_eligible", "patch_id", "x", "y", "percentile"
    )


def sample_median_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five patches per slide with attention between the slide's 48% and 52% quantiles."""
    sampled = scores.sample_quantile_range(
        scores.with_percentiles(_read_patch_scores(spark, data_dir, "coarse")),
        48,
        52,
        5,
    )
    return sampled.select(
        "slide_id", "pick_no", "n_eligible", "patch_id", "x", "y", "percentile"
    )


def sample_patch_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 patches per slide and assign their positions in a mosaic."""
    patches = read_table(spark, data_dir, "patch_features").select(
        "slide_id", "patch_id", "x", "y"
    )
    return lay_out_mosaic(patches.distinct())


def attention_in_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean attention percentile inside and outside annotated regions."""
    ranked, slide_annotations = run_concurrently(
        spark,
        lambda: materialise(
            scores.with_percentiles(_read_patch_scores(spark, data_dir, "coarse"))
        ),
        lambda: _read_annotations(spark, data_dir),
    )
    return compare_attention_by_annotation(ranked, slide_annotations)


def label_annotated_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annotation coverage and the resulting label for each input patch of an annotated slide."""
    patches = read_table(spark, data_dir, "patch_features")
    return store_patch_labels(
        patches,
        _read_annotations(spark, data_dir),
        new_scratch_path(spark, "patch-labels"),
    )


def attention_localisation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention AUC per annotated slide and grid: patches at least half annotated vs. unannotated ones."""
    labelled = label_by_coverage(
        compute_annotation_coverage(
            _read_patch_scores(spark, data_dir), _read_annotations(spark, data_dir)
        )
    )
    auc_input = labelled.filter("label IS NOT NULL").selectExpr(
        "slide_id", "grid", "score", "label = 1 AS positive"
    )
    return exact_auc(auc_input, ["slide_id", "grid"])


def pool_saved_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each slide's patch features into one vector, weighted by saved attention."""
    features = read_table(spark, data_dir, "patch_features")
    return pool_features(
        features, FEATURE_DIM, _read_patch_scores(spark, data_dir, "coarse")
    )


def heat_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the attention percentiles of overlapping patches into a grid at display resolution."""
    return heat.compute_heat_cells(
        heat.to_percentile_squares(_read_patch_scores(spark, data_dir, "dense"))
    )


def blur_heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each slide's heat grid with a Gaussian blur sized to the patch stride."""
    pyramids = get_slide_pyramids(read_table(spark, data_dir, "slides"))
    squares = heat.to_percentile_squares(
        _read_patch_scores(spark, data_dir, "dense"), pyramids
    )
    return heat.compute_heat_cells(squares, blur_reach=DENSE_STEP_CELLS).drop(
        "n_patches"
    )


def binarise_roi_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ROI's cells, flagged as hot where most patches rank in the ROI's top half by attention."""
    return heat.threshold_roi_cells(
        _read_patch_scores(spark, data_dir, "dense"), _read_rois(spark, data_dir)
    )


def render_saved_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay saved coarse attention on the tissue, store the full images and return the covered pixels."""
    tiles, contours = read_tables(spark, data_dir, "slide_tiles", "tissue_contours")
    coarse_scores = _read_patch_scores(spark, data_dir, "coarse")
    output = new_scratch_path(spark, "heatmaps")
    return explode_heatmap_pixels(
        render_scores(coarse_scores, tiles, contours, PIXEL_STYLE, output)
    ).drop("n_patches")


def _render_dense_heatmaps(
    spark: SparkSession,
    data_dir: str,
    style: HeatmapStyle,
    rois: DataFrame | None = None,
) -> DataFrame:
    """Store heatmaps for slides with dense scores (and an ROI, if `rois` is given) and return their pixels."""
    tiles, contours = read_tables(spark, data_dir, "slide_tiles", "tissue_contours")
    dense_scores = _read_patch_scores(spark, data_dir, "dense")
    if rois is not None:
        dense_scores = join_lookup(dense_scores, rois, "left_semi")
    tiles = join_lookup(
        tiles, materialise(dense_scores.select("slide_id").distinct()), "left_semi"
    )
    return explode_tile_pixels(
        render_scores(
            dense_scores,
            tiles,
            contours,
            style,
            new_scratch_path(spark, "heatmaps"),
            rois,
        )
    )


def render_smoothed_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presentation heatmap pixels: dense attention smoothed, coloured blue to red, blended and downsampled."""
    return _render_dense_heatmaps(spark, data_dir, PRESENTATION_STYLE)


def render_roi_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ROI's pixels with a binary overlay of the top half of its dense attention."""
    return _render_dense_heatmaps(
        spark,
        data_dir,
        HeatmapStyle(threshold=0.5),
        materialise(_read_rois(spark, data_dir)),
    )


def _load_heatmap_inputs(spark: SparkSession, data_dir: str) -> HeatmapInputs:
    tiles, contours, checkpoints = read_tables(
        spark, data_dir, "slide_tiles", "tissue_contours", "checkpoints"
    )
    encoder, network = run_concurrently(
        spark,
        lambda: build_encoder(spark, data_dir, SUBTYPE_HEATMAPS.encoder),
        lambda: load_network(
            checkpoints, SUBTYPE_HEATMAPS.model, SUBTYPE_HEATMAPS.fold
        ),
    )
    return HeatmapInputs(tiles, contours, encoder, network)


def score_dense_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention and percentiles from pixels on a 50%-overlap grid for each slide's predicted subtype."""
    output = new_scratch_path(spark, "attention")
    attention = store_slide_attention(
        _load_heatmap_inputs(spark, data_dir), SUBTYPE_HEATMAPS, output
    )
    return attention.dense.select(
        "slide_id", "contour_no", "x", "y", "y_hat", "score", "percentile"
    )


def create_attention_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate heatmaps and top patches from raw pixels, and return the covered pixels of the dense heatmaps."""
    settings = replace(SUBTYPE_HEATMAPS, style=PIXEL_STYLE)
    output = new_scratch_path(spark, "heatmaps")
    _, dense_heatmaps = create_heatmaps(
        _load_heatmap_inputs(spark, data_dir), settings, output
    )
    return explode_heatmap_pixels(dense_heatmaps)


def create_listed_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate heatmaps from raw pixels and report each pending slide's status, true label, prediction and heat."""
    entries, slides = read_tables(spark, data_dir, "process_list", "slides")
    tiles, _, encoder, network, *_ = _load_heatmap_inputs(spark, data_dir)
    output = new_scratch_path(spark, "heatmaps")
    report = create_work_list_heatmaps(
        entries, slides, tiles, encoder, network, SUBTYPE_HEATMAPS, output
    )
    return report.drop("pred_1", "p_1", "pred_2", "p_2")
