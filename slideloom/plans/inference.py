"""Jobs that classify new slides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.kernels.network import Network
from slideloom.operators.blocks import get_image_metadata
from slideloom.operators.encoders import Encoder
from slideloom.operators.inference import (
    select_predicted_attention,
    predict_bags,
    predict_from_scores,
    score_raw_features,
    with_ranked_classes,
)
from slideloom.operators.ledger import decode_labels, get_pending_entries
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import PatchGrid
from slideloom.plans.tissue import (
    store_features,
    store_region_patches,
    store_segmentation,
)
from slideloom.presets import DEFAULT_PRESET, Preset
from slideloom.runtime import materialise, run_concurrently
from slideloom.settings import digest
from slideloom.sources.checkpoints import load_network
from slideloom.sources.csv_files import write_csv, write_run_settings
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.versions import VersionedFolder
from slideloom.tasks import Task


def store_attention(
    features: DataFrame, network: Network, output: str, branch: int = 0
) -> DataFrame:
    """Store each valid patch's coordinates and its raw attention for one branch as `score`.

    A slide is rescored when the network or the slide's set of input patches changes.
    """

    def score(pending_features: DataFrame) -> DataFrame:
        return (
            score_raw_features(pending_features, network)
            .selectExpr("*", f"attention[{branch}] AS score")
            .drop("attention")
        )

    store = SlideStore(features.sparkSession, output)
    return store.update(
        _compute_slide_digests(features), score, features, settings=(network, branch)
    )


def _compute_slide_digests(patches: DataFrame) -> DataFrame:
    patch_keys = patches.select("slide_id", "patch_id").distinct()
    return patch_keys.groupBy("slide_id").agg(
        F.expr("bit_xor(xxhash64(patch_id)) AS patches")
    )


def infer_work_list(
    entries: DataFrame,
    features: DataFrame,
    checkpoints: DataFrame,
    task: Task,
    model: str,
    fold: int,
    output: str,
) -> DataFrame:
    """Return the ranked classes and work list label for every pending slide that has a feature bag.

    Predictions and settings are written to a new version of `<output>/results`. Attention for the predicted class's
    branch is stored in `<output>/attention`. Existing maps are kept unless their slide's patches have changed, and
    each map records its model and fold.
    """
    spark = features.sparkSession
    decoded_labels = decode_labels(
        get_pending_entries(entries).select("slide_id", "label"), task.classes
    )
    network, labels = run_concurrently(
        spark,
        lambda: load_network(checkpoints, model, fold, task),
        lambda: materialise(decoded_labels),
    )
    scored = materialise(
        score_raw_features(
            join_lookup(features, labels, "left_semi"), network, ("attention", "logits")
        )
    )
    predictions = materialise(
        labels.join(predict_from_scores(scored, network), "slide_id")
    )
    ranked_predictions = with_ranked_classes(predictions, task.classes)

    def select_attention(pending_scores: DataFrame) -> DataFrame:
        attention = select_predicted_attention(
            pending_scores.drop("logits"), predictions
        )
        return attention.withColumns({"model": F.lit(model), "fold": F.lit(fold)})

    def write_results() -> None:
        with VersionedFolder(spark, f"{output}/results").new_version() as folder:
            write_csv(ranked_predictions, f"{folder}/predictions")
            write_run_settings(
                spark,
                {"task": task.name, "model": model, "fold": fold},
                f"{folder}/settings",
            )

    store = SlideStore(spark, f"{output}/attention")
    run_concurrently(
        spark,
        write_results,
        lambda: store.update(_compute_slide_digests(scored), select_attention, scored),
    )
    return ranked_predictions


def classify_from_pixels(
    tiles: DataFrame,
    encoder: Encoder,
    network: Network,
    output: str,
    preset: Preset = DEFAULT_PRESET,
) -> DataFrame:
    """Segment, patch, encode and classify every slide, storing each stage under `output` for reuse on reruns.

    Returns each slide's `n_regions`, `n_patches` and prediction, which is null for a slide without patches.
    """
    spark = tiles.sparkSession
    images = get_image_metadata(tiles)
    regions, _ = segmentation = store_segmentation(tiles, f"{output}/regions", preset)
    # Each stage includes the upstream settings in its own, so upstream changes invalidate it too.
    images_with_lineage = images.withColumn(
        "made_from", F.lit(digest(preset.for_segmenting()))
    )
    grid = PatchGrid(test=preset.contour_fn)
    patches = store_region_patches(
        segmentation, images_with_lineage, f"{output}/patches", grid, preset.use_padding
    )
    tiles_with_lineage = tiles.withColumn(
        "made_from", F.lit(digest([preset.for_segmenting(), grid, preset.use_padding]))
    )
    features = store_features(
        patches, tiles_with_lineage, encoder, f"{output}/features"
    )

    def predict(pending_features: DataFrame) -> DataFrame:
        return predict_bags(pending_features, {0: network}).select(
            "slide_id", "logits", "probs", "y_hat"
        )

    store = SlideStore(spark, f"{output}/predictions")
    predictions = store.update(
        get_image_metadata(tiles_with_lineage),
        predict,
        features,
        settings=(encoder, network),
    )
    indicators = images.selectExpr("slide_id", "0 AS region", "0 AS patch")
    indicators = indicators.union(regions.selectExpr("slide_id", "1", "0")).union(
        patches.selectExpr("slide_id", "0", "1")
    )
    counts = indicators.groupBy("slide_id").agg(
        *exprs("sum(region) AS n_regions", "sum(patch) AS n_patches")
    )
    return counts.join(predictions, "slide_id", "left")
