"""Patch-level supervision: attention-based pseudo-labels and patch classifier metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slideloom.functions.basics import exprs
from slideloom.functions.vectors import LOSS_MARGINS, class_loss
from slideloom.kernels.network import Network
from slideloom.operators.bags import select_feature_columns
from slideloom.operators.inference import score_raw_features
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import limit_per_group


def pseudo_label_instances(
    features: DataFrame,
    slide_labels: DataFrame,
    network: Network,
    k: int = 8,
    subtyping: bool = True,
) -> DataFrame:
    """Pseudo-label the highest- and lowest-attention patches of each slide that has a class label `y`.

    For the true class, the top `k` patches by attention get `target` 1 and the bottom `k` get 0. With `subtyping`,
    the top `k` for every other class also get 0. `branch` is the class, `score` is the raw attention and
    `margin` is the positive-label margin of that class's patch classifier.
    """
    scored = score_raw_features(
        select_feature_columns(features), network, ("attention", "margins")
    )
    n_classes = network.form.n_classes
    branch_sign_pairs = [
        "y, 1",
        *(f"{branch}, -1" for branch in (range(n_classes) if subtyping else ["y"])),
    ]
    candidates = (
        join_lookup(scored, slide_labels.select("slide_id", "y"))
        .selectExpr(
            "*",
            f"stack({len(branch_sign_pairs)}, {', '.join(branch_sign_pairs)}) AS (branch, sign)",
        )
        .selectExpr(
            "slide_id",
            "branch",
            "sign",
            "int(branch = y AND sign < 0) AS target",
            "patch_id",
            "attention[least(branch, size(attention) - 1)] AS score",
            "margins[branch] AS margin",
        )
    )
    return limit_per_group(
        candidates, ["slide_id", "branch", "target"], "sign * score, patch_id", k
    ).drop("sign")


def compute_instance_metrics(pseudo_labels: DataFrame) -> DataFrame:
    """Return each slide's losses, averaged within and then across branches, and total and correct counts per target."""
    losses = {
        f"{loss}_loss": class_loss("array(0D, margin)", "target", loss)
        for loss in LOSS_MARGINS
    }
    count_conditions = {
        "n_positive": "target = 1",
        "correct_positive": "target = 1 AND margin > 0",
        "n_negative": "target = 0",
        "correct_negative": "target = 0 AND margin <= 0",
    }
    mean_exprs = [f"avg({name}) AS {name}" for name in losses]
    by_branch = pseudo_labels.withColumns(losses).groupBy("slide_id", "branch")
    by_branch = by_branch.agg(
        *exprs(
            *mean_exprs,
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in count_conditions.items()
            ),
        )
    )
    return by_branch.groupBy("slide_id").agg(
        *exprs(*mean_exprs, *(f"sum({name}) AS {name}" for name in count_conditions))
    )


def compute_instance_accuracy(pseudo_labels: DataFrame) -> DataFrame:
    """Return `n_picks`, `n_correct` and `accuracy` per patch classifier (`branch`) and `target`, across all slides."""
    counts = exprs(
        "count(*) AS n_picks", "count_if(int(margin > 0) = target) AS n_correct"
    )
    return (
        pseudo_labels.groupBy("branch", "target")
        .agg(*counts)
        .selectExpr("*", "n_correct / n_picks AS accuracy")
    )
