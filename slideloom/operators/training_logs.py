"""Losses, learning curves and early stopping, computed from the logged outputs of training runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.vectors import (
    BAG_LOSS_WEIGHT,
    LOSS_MARGINS,
    all_finite,
    argmax,
    class_loss,
)
from slideloom.operators.ordering import over, cumulative_window_sql

# Losses are compared and reported to this many decimals; smaller differences are floating-point summation noise.
LOSS_DECIMALS = 6
EPOCH_KEYS = ("run", "fold", "epoch", "split")


@dataclass(frozen=True)
class EarlyStoppingRule:
    """Stop at the first epoch after `min_epoch` that ends a streak of at least `patience` epochs without improvement.

    An epoch improves if it has a validation loss and no earlier epoch has a lower one.
    """

    patience: int = 20
    min_epoch: int = 50


def is_valid_output() -> Column:
    """Check that a logged output has a ground-truth class and finite logits and probabilities."""
    return F.expr("y IS NOT NULL") & all_finite("logits") & all_finite("probs")


def get_final_predictions(outputs: DataFrame) -> DataFrame:
    """Return the valid, deduplicated outputs of final evaluations."""
    final_outputs = outputs.filter("epoch IS NULL").filter(is_valid_output())
    return final_outputs.select(
        "output_id", "run", "fold", "split", "y", "probs"
    ).distinct()


def compute_output_losses(
    outputs: DataFrame, bag_weight: float = BAG_LOSS_WEIGHT
) -> DataFrame:
    """Compute `ce_loss`, `svm_loss` and `total_loss` (weighted cross-entropy and patch-level loss) per valid output."""
    losses = {f"{loss}_loss": class_loss("logits", "y", loss) for loss in LOSS_MARGINS}
    output_losses = (
        outputs.filter(is_valid_output())
        .withColumns(losses)
        .select("output_id", "inst_loss", *losses)
    )
    cleaned = output_losses.dropDuplicates(["output_id"]).withColumns(
        {
            name: F.expr(f"if({name} < 1e-{LOSS_DECIMALS}, 0D, {name})")
            for name in losses
        }
    )
    total_loss_sql = f"coalesce({bag_weight} * ce_loss + (1 - {bag_weight}) * inst_loss, ce_loss) AS total_loss"
    return cleaned.selectExpr("output_id", *losses, total_loss_sql)


def compute_learning_curves(outputs: DataFrame) -> DataFrame:
    """Count valid and invalid outputs and average loss, error and patch-level loss per run, fold, epoch and split."""
    flagged = outputs.filter("epoch IS NOT NULL").withColumn(
        "usable", is_valid_output()
    )
    metrics = {
        "loss": class_loss("logits", "y"),
        "error": (argmax("probs") != F.col("y")).cast("int"),
        "inst_loss": F.col("inst_loss"),
    }
    output_metrics = flagged.withColumns(
        {name: F.when(F.col("usable"), value) for name, value in metrics.items()}
    )
    means = (f"avg({name}) AS {name}" for name in metrics)
    return (
        output_metrics.select("output_id", *EPOCH_KEYS, "usable", *metrics)
        .distinct()
        .groupBy(*EPOCH_KEYS)
        .agg(
            *exprs(
                "count_if(usable) AS n_bags",
                "count_if(NOT usable) AS n_unusable",
                *means,
            )
        )
    )


def find_early_stopping_epochs(curves: DataFrame, rule: EarlyStoppingRule) -> DataFrame:
    """Find `stop_epoch` per run and fold, along with the last improving epoch up to that point and its loss.

    `curves` comes from `compute_learning_curves`, so the windows hold one row per epoch regardless of slide count.
    """
    keys = ["run", "fold"]
    cumulative_window = cumulative_window_sql(keys, "epoch")
    should_stop = f"epoch > {rule.min_epoch} AND waited >= {rule.patience}"
    improved_filter = "FILTER (WHERE improves AND epoch <= coalesce(stop_epoch, epoch))"
    return (
        curves.filter("split = 'val'")
        .selectExpr(*keys, "epoch", f"round(loss, {LOSS_DECIMALS}) AS loss")
        .selectExpr(
            "*",
            f"(loss = min(loss) {cumulative_window}) IS TRUE AS improves",
            f"count(*) {cumulative_window} AS turn",
        )
        .selectExpr(
            "*", f"turn - max(if(improves, turn, 0)) {cumulative_window} AS waited"
        )
        .selectExpr(
            "*", f"min(if({should_stop}, epoch, NULL)) {over(keys)} AS stop_epoch"
        )
        .groupBy(*keys, "stop_epoch")
        .agg(
            *exprs(
                f"max(epoch) {improved_filter} AS best_epoch",
                f"min(loss) {improved_filter} AS best_loss",
            )
        )
    )
