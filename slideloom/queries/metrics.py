"""Metric queries over the logged outputs of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slideloom.operators import metrics, training_logs
from slideloom.plans.evaluation import report_folds
from slideloom.runtime import new_scratch_path
from slideloom.sources.tables import read_table

_EVALUATION_KEYS = ["run", "fold", "split"]


def _read_final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_logs.get_final_predictions(
        read_table(spark, data_dir, "bag_outputs")
    )


def bag_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy, smooth SVM and total loss for each logged slide output."""
    return training_logs.compute_output_losses(
        read_table(spark, data_dir, "bag_outputs")
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's learning curves: loss, error and patch-level loss per epoch."""
    return training_logs.compute_learning_curves(
        read_table(spark, data_dir, "bag_outputs")
    )


def early_stopping_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early stopping epoch for each run and fold, and the epoch whose weights would be kept."""
    return training_logs.find_early_stopping_epochs(
        epoch_metrics(spark, data_dir), training_logs.EarlyStoppingRule()
    )


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per true class for each final evaluation."""
    return metrics.class_accuracy(
        _read_final_predictions(spark, data_dir), _EVALUATION_KEYS
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve per class for each final evaluation."""
    class_scores = metrics.explode_one_vs_rest(
        _read_final_predictions(spark, data_dir), _EVALUATION_KEYS
    )
    return metrics.roc_points(class_scores, [*_EVALUATION_KEYS, "class_no"])


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation and test AUC and accuracy per run and fold, and write each run's summary as CSV."""
    return report_folds(
        _read_final_predictions(spark, data_dir), new_scratch_path(spark, "summaries")
    )


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class, macro and micro AUC for each final evaluation of a three-class run."""
    summary = metrics.summarise_predictions(
        _read_final_predictions(spark, data_dir).filter("size(probs) = 3"),
        _EVALUATION_KEYS,
        micro=True,
    )
    class_auc_exprs = (
        f"class_auc[{class_no}] AS auc_{class_no}" for class_no in range(3)
    )
    return summary.selectExpr(
        *_EVALUATION_KEYS, "n_slides", *class_auc_exprs, "macro_auc", "micro_auc"
    )


def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per run, split and class to within 0.005, pooled across folds."""
    class_scores = metrics.explode_one_vs_rest(
        _read_final_predictions(spark, data_dir), ["run", "split"]
    )
    return metrics.approx_auc(
        class_scores, ["run", "split", "class_no"], max_error=0.005
    )


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class AUC with its standard error and 95% confidence interval for each final evaluation."""
    class_scores = metrics.explode_one_vs_rest(
        _read_final_predictions(spark, data_dir), _EVALUATION_KEYS
    )
    return metrics.auc_intervals(class_scores, [*_EVALUATION_KEYS, "class_no"])


def choose_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best threshold per fold and class on the validation split, and evaluate it on the test split."""
    class_scores = metrics.explode_one_vs_rest(
        _read_final_predictions(spark, data_dir), _EVALUATION_KEYS
    )
    group_keys = ["run", "fold", "class_no"]
    thresholds = metrics.find_best_thresholds(
        class_scores.filter("split = 'val'"), group_keys
    )
    return metrics.rates_at_thresholds(
        class_scores.filter("split = 'test'"), thresholds, group_keys
    )
