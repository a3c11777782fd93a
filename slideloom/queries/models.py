"""Inference, evaluation and training queries for multiple-instance learning models."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.kernels.gradients import Objective
from slideloom.operators.bags import deduplicate_patches, with_softmax_weights
from slideloom.operators.dataset import get_slide_classes
from slideloom.operators.drift import compute_feature_drift
from slideloom.operators.encoders import build_encoder
from slideloom.operators.inference import (
    embed_bags,
    predict_raw_features,
    with_class_probabilities,
)
from slideloom.operators.instances import (
    compute_instance_accuracy,
    compute_instance_metrics,
    pseudo_label_instances,
)
from slideloom.operators.local_steps import LocalSteps
from slideloom.operators.splits import SplitConfig, get_task_splits
from slideloom.operators.training import TrainingSettings
from slideloom.plans.evaluation import Evaluation, evaluate
from slideloom.plans.extraction import Extraction
from slideloom.plans.inference import (
    classify_from_pixels,
    infer_work_list,
    store_attention,
)
from slideloom.plans.pixel_study import study_from_pixels
from slideloom.plans.training import (
    RECIPES,
    Study,
    continue_training,
    parameter_grid,
    run_study,
)
from slideloom.runtime import create_local_df, new_scratch_path, run_concurrently
from slideloom.sources.checkpoints import load_network, iter_network_batches
from slideloom.sources.feature_store import FeatureStore
from slideloom.sources.tables import FEATURE_DIM, read_table, read_tables
from slideloom.tasks import SUBTYPE, TUMOR, Task

SWEEP_BASE_SETTINGS = TrainingSettings(
    objective=Objective(instance_loss=None, dropout=0.5),
    weight_decay=1e-4,
    max_epochs=100,
)
SWEEP_PARAM_GRID = {
    "encoding_dim": (16, 32),
    "attn_dim": (8, 16),
    "learning_rate": (0.0002, 0.01),
}
SWEEP_FOLDS = (3, 4)
# Deterministic fine-tuning: 20 full-batch Adam steps with patch pseudo-labels.
FINE_TUNING_SETTINGS = TrainingSettings(
    start_from="subtype_multi",
    objective=Objective(instance_loss="svm", subtyping=True, dropout=0.0),
    learning_rate=0.0002,
    balance_classes=False,
    max_epochs=20,
    stopping=None,
)
# Each epoch makes many weight updates, so a few epochs are enough.
SHORT_TRAINING_SETTINGS = replace(
    RECIPES["multi_branch"], balance_classes=False, max_epochs=20, stopping=None
)


def _build_feature_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.merge(*read_tables(spark, data_dir, "patch_features", "slides"), FEATURE_DIM)
    return store


def publish_feature_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge patch features into a store partitioned by source, and count stored and rejected patches per slide."""
    store = _build_feature_store(spark, data_dir)
    slides = read_table(spark, data_dir, "slides")
    stored = store.bags().selectExpr("slide_id", "true AS stored")
    patch_statuses = stored.union(store.rejected().selectExpr("slide_id", "false"))
    counts = patch_statuses.groupBy("slide_id").agg(
        *exprs("count_if(stored) AS n_stored", "count_if(NOT stored) AS n_rejected")
    )
    sources = slides.select("slide_id", "source").distinct()
    return counts.join(sources, "slide_id", "left").select(
        "slide_id", "source", "n_stored", "n_rejected"
    )


def compare_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between each lab's published slides and the whole cohort."""
    return compute_feature_drift(_build_feature_store(spark, data_dir).bags())


def score_patch_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gated tumor model's raw patch attention scores and return them with per-bag softmax weights."""
    features, checkpoints = read_tables(
        spark, data_dir, "patch_features", "checkpoints"
    )
    network = load_network(checkpoints, "tumor_gated")
    return with_softmax_weights(
        store_attention(features, network, new_scratch_path(spark, "attention"))
    )


def embed_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention-pooled embeddings with the ungated tumor model, one row per slide and dimension."""
    features, checkpoints = read_tables(
        spark, data_dir, "patch_features", "checkpoints"
    )
    network = load_network(checkpoints, "tumor_plain")
    return embed_bags(
        deduplicate_patches(features.drop("x", "y"), network.feature_dim), network
    )


def _predict_with_models(
    spark: SparkSession, data_dir: str, models: tuple[str, ...], folds: list[int] | None
) -> DataFrame:
    features, checkpoints = read_tables(
        spark, data_dir, "patch_features", "checkpoints"
    )
    batch_iters = [iter_network_batches(checkpoints, model, folds) for model in models]
    predictions = []
    while any(
        batches := run_concurrently(
            spark, *(partial(next, batch_iter, {}) for batch_iter in batch_iters)
        )
    ):
        entries = [
            (model, *item)
            for model, batch in zip(models, batches, strict=True)
            for item in batch.items()
        ]
        model_names, fold_ids, networks = zip(*entries, strict=True)
        id_columns = {
            "model": F.get(F.lit(list(model_names)), "model_no"),
            "fold": F.get(F.lit(list(fold_ids)), "model_no"),
        }
        predictions.append(
            predict_raw_features(features, dict(enumerate(networks))).withColumns(
                id_columns
            )
        )
    return reduce(DataFrame.unionByName, predictions)


def predict_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-class logits and probabilities for each slide, using all folds of both attention models."""
    predictions = _predict_with_models(
        spark, data_dir, ("tumor_gated", "subtype_multi"), folds=None
    )
    return predictions.selectExpr(
        "*", "posexplode(logits) AS (class_no, logit)"
    ).selectExpr(
        "model",
        "fold",
        "slide_id",
        "class_no",
        "logit",
        "probs[class_no] AS prob",
        "class_no = y_hat AS is_predicted",
    )


def predict_published_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range of each published slide's tumor probability across all folds."""
    bags = _build_feature_store(spark, data_dir).bags()
    checkpoints = read_table(spark, data_dir, "checkpoints")
    predictions = (
        predict_raw_features(bags, networks)
        for networks in iter_network_batches(checkpoints, "tumor_gated")
    )
    agg_exprs = exprs(
        "max(bag_size) AS bag_size",
        "avg(probs[1]) AS p_1",
        "max(probs[1]) - min(probs[1]) AS p_1_range",
    )
    return (
        reduce(DataFrame.unionByName, predictions).groupBy("slide_id").agg(*agg_exprs)
    )


def predict_max_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slide's top-scoring patch and its prediction from the binary and three-class max-pooling models."""
    predictions = with_class_probabilities(
        _predict_with_models(spark, data_dir, ("tumor_max", "subtype_max"), [0]), 3
    )
    return predictions.select(
        "model", "slide_id", "patch_id", "y_hat", "p_0", "p_1", "p_2"
    )


def _select_subtype_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    features, slides, checkpoints = read_tables(
        spark, data_dir, "patch_features", "slides", "checkpoints"
    )
    slide_classes = get_slide_classes(slides, [SUBTYPE], keep=())
    return pseudo_label_instances(
        features, slide_classes, load_network(checkpoints, "subtype_multi")
    )


def select_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each slide's highest- and lowest-attention patches, with their pseudo-labels for patch-level training."""
    return _select_subtype_instances(spark, data_dir).select(
        "slide_id", "branch", "target", "pick_no", "patch_id", "score"
    )


def instance_clustering_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patch classifiers' clustering metrics on each slide's pseudo-labelled patches."""
    return compute_instance_metrics(_select_subtype_instances(spark, data_dir))


def instance_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patch classifier's accuracy on positive and negative pseudo-labels across the cohort."""
    return compute_instance_accuracy(_select_subtype_instances(spark, data_dir))


def infer_listed_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subtypes by descending probability for each pending slide and write its attention map."""
    tables = read_tables(
        spark, data_dir, "process_list", "patch_features", "checkpoints"
    )
    return infer_work_list(
        *tables, SUBTYPE, "subtype_multi", 0, new_scratch_path(spark, "inference")
    )


def classify_slides_from_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment, patch and encode each slide's raw pixels, then predict its tumor probability."""
    tiles, checkpoints = read_tables(spark, data_dir, "slide_tiles", "checkpoints")
    encoder = build_encoder(spark, data_dir)
    network = load_network(checkpoints, "tumor_gated")
    predictions = classify_from_pixels(
        tiles, encoder, network, new_scratch_path(spark, "classification")
    )
    return predictions.selectExpr(
        "slide_id", "n_regions", "n_patches", "probs[1] AS p_1", "y_hat"
    )


def _load_training_inputs(
    spark: SparkSession, data_dir: str, task: Task
) -> tuple[DataFrame, DataFrame, DataFrame]:
    features, slides, split_files = read_tables(
        spark, data_dir, "patch_features", "slides", "split_files"
    )
    return features, slides, get_task_splits(split_files, task)


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and accuracy for each fold's tumor checkpoint on that fold's test split."""
    checkpoints = read_table(spark, data_dir, "checkpoints")
    output_dir = new_scratch_path(spark, "evaluation")
    summary = evaluate(
        *_load_training_inputs(spark, data_dir, TUMOR),
        checkpoints,
        Evaluation(TUMOR, "tumor_gated"),
        output_dir,
    )
    return summary.selectExpr(
        "fold", "n_slides", "auc AS test_auc", "accuracy AS test_acc"
    )


def evaluate_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro AUC and micro AUC for each fold's subtype checkpoint on each lab's full cohort."""
    features, slides, checkpoints = read_tables(
        spark, data_dir, "patch_features", "slides", "checkpoints"
    )
    evaluation = Evaluation(
        SUBTYPE, "subtype_multi", split="all", by=("source",), micro=True
    )
    summary = evaluate(
        features,
        slides,
        None,
        checkpoints,
        evaluation,
        new_scratch_path(spark, "evaluation"),
    )
    return summary.select(
        "fold", "source", "n_slides", "accuracy", "macro_auc", "micro_auc"
    )


def _cross_validate(
    spark: SparkSession, data_dir: str, task: Task, recipe: str, *columns: str
) -> DataFrame:
    experiments = {f"{task.name}_{recipe}": RECIPES[recipe]}
    study = Study(task, log_training_slides=False)
    output_dir = new_scratch_path(spark, "study")
    results = run_study(
        *_load_training_inputs(spark, data_dir, task), study, experiments, output_dir
    )
    predictions = with_class_probabilities(results.predictions(), len(task.classes))
    return predictions.select("fold", "slide_id", "split", "y", *columns, "y_hat")


def cross_validate_single_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gated attention model from scratch on each tumor fold and return validation and test predictions."""
    return _cross_validate(spark, data_dir, TUMOR, "single_branch", "p_1")


def cross_validate_multi_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a branch-per-class model from scratch on each subtype fold and return validation and test predictions."""
    return _cross_validate(
        spark, data_dir, SUBTYPE, "multi_branch", "p_0", "p_1", "p_2"
    )


def cross_validate_max_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the max-pooling baseline from scratch on each tumor fold and return validation and test predictions."""
    return _cross_validate(spark, data_dir, TUMOR, "max_instance", "patch_id", "p_1")


def sweep_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over the tumor model's layer widths and learning rate on two folds, and return the metrics."""
    experiments = parameter_grid(SWEEP_BASE_SETTINGS, SWEEP_PARAM_GRID)
    study = Study(TUMOR, folds=SWEEP_FOLDS, log_training_slides=False)
    output_dir = new_scratch_path(spark, "sweep")
    summary = run_study(
        *_load_training_inputs(spark, data_dir, TUMOR), study, experiments, output_dir
    ).summary()
    rows = [
        (name, settings.encoding_dim, settings.attn_dim, str(settings.learning_rate))
        for name, settings in experiments.items()
    ]
    hyperparams = create_local_df(
        spark, rows, "experiment string, encoding_dim int, attn_dim int, lr string"
    )
    summary_columns = [
        "fold",
        "n_train",
        "n_val",
        "n_test",
        "epochs",
        "val_auc",
        "test_auc",
        "val_acc",
        "test_acc",
    ]
    return summary.join(hyperparams, "experiment").select(
        "encoding_dim", "attn_dim", "lr", *summary_columns
    )


def continue_training_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten full-batch momentum SGD steps from each fold's tumor checkpoint and return losses and gradient norms."""
    checkpoints = read_table(spark, data_dir, "checkpoints")
    output_dir = new_scratch_path(spark, "continued")
    return continue_training(
        *_load_training_inputs(spark, data_dir, TUMOR),
        checkpoints,
        TUMOR,
        "tumor_gated",
        10,
        output_dir,
    )


def train_with_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune subtype checkpoints and return per-epoch losses, AUC and correct counts by class and pseudo-label."""
    inputs = _load_training_inputs(spark, data_dir, SUBTYPE)
    checkpoints = read_table(spark, data_dir, "checkpoints")
    experiments = {"subtype_fine_tuned": FINE_TUNING_SETTINGS}
    output_dir = new_scratch_path(spark, "study")
    epochs = run_study(
        *inputs, Study(SUBTYPE), experiments, output_dir, checkpoints
    ).epochs()
    count_columns = [
        "class_slides",
        "class_correct",
        "n_positive",
        "correct_positive",
        "n_negative",
        "correct_negative",
    ]
    return epochs.select(
        "fold", "epoch", "split", "loss", "inst_loss", "macro_auc", *count_columns
    )


def train_on_balanced_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 20 epochs of local steps on class-balanced samples of the published bags.

    Return each slide's sample count and subtype probabilities.
    """
    _, slides, splits = _load_training_inputs(spark, data_dir, SUBTYPE)
    store = _build_feature_store(spark, data_dir)
    output_dir = new_scratch_path(spark, "study")
    study = Study(
        SUBTYPE,
        log_training_slides=False,
        local_steps=LocalSteps(),
        assess_training_slides=True,
    )
    results = run_study(
        store.bags(),
        slides,
        splits,
        study,
        {"subtype_balanced": SHORT_TRAINING_SETTINGS},
        output_dir,
    )
    predictions = results.predictions_with(results.draws(), "left")
    columns = (
        "fold",
        "slide_id",
        "split",
        "y",
        "coalesce(n_draws, 0) AS n_draws",
        "p_0",
        "p_1",
        "p_2",
        "y_hat",
    )
    return with_class_probabilities(predictions, len(SUBTYPE.classes)).selectExpr(
        *columns
    )


def run_study_from_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-fold study end to end from raw pixels and return each slide's split and tumor probability per fold."""
    tables = read_tables(spark, data_dir, "slide_tiles", "slides")
    extraction = Extraction(build_encoder(spark, data_dir))
    study = Study(TUMOR, log_training_slides=False, assess_training_slides=True)
    output_dir = new_scratch_path(spark, "study")
    experiments = {"tumor_from_pixels": RECIPES["single_branch"]}
    splits, results = study_from_pixels(
        *tables, extraction, SplitConfig(), study, experiments, output_dir
    )
    predictions = results.predictions_with(splits.select("fold", "slide_id", "case_id"))
    return predictions.selectExpr(
        "fold",
        "slide_id",
        "case_id",
        "y",
        "bag_size",
        "split",
        "probs[1] AS p_1",
        "y_hat",
    )
