"""Accuracy, ROC curves and AUC for predictions with a true class `y` and a probability array `probs`."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.vectors import argmax
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import (
    magnitude_bucket,
    cumulative_window_sql,
    with_running_totals,
)

# Reported instead of an AUC when a group has only one true class.
NO_AUC = -1.0
# The class number under which all (slide, class) pairs are pooled for the micro average.
_MICRO_AVG_CLASS = -1


def _probability_bucket(score_col: str) -> Column:
    """Bucket scores with finer resolution near 0 and 1, where a confident model's probabilities concentrate."""
    return magnitude_bucket(score_col) + magnitude_bucket(f"(double({score_col}) - 1)")


def explode_one_vs_rest(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each prediction into one row per `class_no`, with its probability as `score` and a `positive` flag."""
    class_scores = predictions.selectExpr(
        *keys, "y", "posexplode(probs) AS (class_no, score)"
    )
    return class_scores.selectExpr(
        *keys, "class_no", "score", "y = class_no AS positive"
    )


def _count_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = exprs(
        "count_if(positive) AS n_positive", "count_if(NOT positive) AS n_negative"
    )
    return scores.groupBy(*keys, "score").agg(*counts)


def _sum_concordant_pairs(
    score_ranges: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ordered score ranges, adding the concordant pairs of each range's positives with lower ranges' negatives."""
    negatives_below = (
        f"sum(n_negative) {cumulative_window_sql(keys, order_by)} - n_negative"
    )
    pair_counts = score_ranges.withColumn(
        "wins", F.expr(f"wins + double(n_positive) * ({negatives_below})")
    )
    return pair_counts.groupBy(*keys).agg(
        *exprs(*(f"sum({c}) AS {c}" for c in ("n_positive", "n_negative", "wins")))
    )


def exact_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC as the fraction of (positive, negative) pairs that `score` ranks correctly, with ties counting half.

    Concordant pairs are counted per distinct score, then per bucket, then per group, which avoids materialising pairs
    or sorting a whole group in one task. `auc` is null for a group that lacks positives or negatives.
    """
    score_counts = _count_by_score(scores, keys).withColumns(
        {
            "wins": F.expr("n_positive / 2 * n_negative"),
            "slice_no": _probability_bucket("score"),
        }
    )
    totals = _sum_concordant_pairs(
        _sum_concordant_pairs(score_counts, [*keys, "slice_no"], "score"),
        keys,
        "slice_no",
    )
    return totals.selectExpr(
        *keys,
        "n_positive",
        "n_negative",
        "try_divide(wins, double(n_positive) * n_negative) AS auc",
    )


def approx_auc(
    scores: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate `exact_auc` within `max_error` in one pass, shuffling only a quantile sketch per task and group.

    Positives and negatives are each approximated by m evenly spaced quantiles. This shifts each distribution by at
    most 1/(2m) plus the sketch's own error, and the AUC error is bounded by the sum of both shifts.
    """
    m = round(2 / max_error)
    fractions = ", ".join(f"{(i + 0.5) / m}D" for i in range(m))
    sketches = scores.groupBy(*keys, "positive").agg(
        *exprs(
            "count(*) AS n",
            f"percentile_approx(score, array({fractions}), {10 * m}) AS quantiles",
        )
    )
    weighted_quantiles = sketches.repartition(*keys).selectExpr(
        *keys,
        "positive",
        "if(positive, n, 0) / size(quantiles) AS n_positive",
        "if(positive, 0, n) / size(quantiles) AS n_negative",
        "explode(quantiles) AS score",
    )
    score_counts = weighted_quantiles.groupBy(*keys, "score").agg(
        *exprs(
            "sum(n_positive) AS n_positive",
            "sum(n_negative) AS n_negative",
            "sum(n_positive) * sum(n_negative) / 2 AS wins",
        )
    )
    return _sum_concordant_pairs(score_counts, keys, "score").selectExpr(
        *keys,
        "bigint(rint(n_positive)) AS n_positive",
        "bigint(rint(n_negative)) AS n_negative",
        "try_divide(least(wins, n_positive * n_negative), n_positive * n_negative) AS auc",
    )


def roc_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, numbered from 1 by descending `threshold`."""
    measures = {"point_no": "1", "tp": "n_positive", "fp": "n_negative"}
    totals = with_running_totals(
        _count_by_score(scores, keys),
        keys,
        -_probability_bucket("score"),
        "score DESC",
        measures,
    )
    rates = ["try_divide(tp, tp_total) AS tpr", "try_divide(fp, fp_total) AS fpr"]
    return totals.selectExpr(
        *keys, "point_no", "score AS threshold", "tp", "fp", *rates
    )


def _cumulative_tp_fp(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the positives (`tp`) and negatives (`fp`) at or above each distinct score, and add their group totals."""
    measures = {"tp": "n_positive", "fp": "n_negative"}
    return with_running_totals(
        _count_by_score(scores, keys),
        keys,
        -_probability_bucket("score"),
        "score DESC",
        measures,
    )


def auc_intervals(
    scores: DataFrame, keys: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute the exact AUC, its `std_error` (DeLong et al., 1988) and a normal confidence interval (`low`, `high`).

    A row's *placement value* is the fraction of the opposite class it is correctly ranked against. The AUC variance
    is the sum of the variances of the mean positive and mean negative placements. Tied scores have equal placements,
    so cumulative counts over distinct scores suffice and no pairs are materialised. Rows are assumed independent.
    The interval is clipped to [0, 1]. It and the error are null for groups with under two positives or two negatives.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    placements = _cumulative_tp_fp(scores, keys).selectExpr(
        "*",
        "try_divide(fp_total - fp + n_negative / 2, fp_total) AS of_positive",
        "try_divide(tp - n_positive / 2, tp_total) AS of_negative",
    )
    labels = ("positive", "negative")
    agg_exprs = exprs(
        *(f"sum(n_{label}) AS n_{label}" for label in labels),
        "try_divide(sum(n_positive * of_positive), sum(n_positive)) AS auc",
        *(
            f"try_divide(sum(n_{label} * of_{label} * of_{label}), sum(n_{label})) AS square_{label}"
            for label in labels
        ),
    )
    variance = " + ".join(
        f"greatest(square_{label} - auc * auc, 0) / nullif(n_{label} - 1, 0)"
        for label in labels
    )
    std_error = f"if(auc IS NULL, NULL, sqrt({variance})) AS std_error"
    auc_stats = (
        placements.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, "n_positive", "n_negative", "auc", std_error)
    )
    margin = f"{NormalDist().inv_cdf((1 + confidence) / 2)}D * std_error"
    bounds = {
        "low": f"greatest(auc - {margin}, 0)",
        "high": f"least(auc + {margin}, 1)",
    }
    return auc_stats.selectExpr(
        "*",
        *(
            f"if(std_error IS NULL, NULL, {bound}) AS {name}"
            for name, bound in bounds.items()
        ),
    )


def find_best_thresholds(
    scores: DataFrame, keys: Sequence[str], least_sensitivity: float | None = None
) -> DataFrame:
    """Select an inclusive decision `threshold` for each group that has both positives and negatives.

    By default, pick the score that maximises sensitivity plus specificity (Youden's index), taking the highest on a
    tie. If `least_sensitivity` is set, e.g. for screening, pick the highest score that reaches that sensitivity.
    """
    points = _cumulative_tp_fp(scores, keys).filter("tp_total > 0 AND fp_total > 0")
    if least_sensitivity is None:
        # Scaling Youden's index by both totals gives an integer, so ties compare exactly.
        scaled_youden = (
            "cast(tp AS decimal(16)) * fp_total - cast(fp AS decimal(16)) * tp_total"
        )
        return points.groupBy(*keys).agg(
            F.expr(f"max(struct({scaled_youden} AS merit, score)).score AS threshold")
        )
    if not 0 < least_sensitivity <= 1:
        raise ValueError("the least sensitivity must be above 0 and at most 1")
    candidates = points.filter(F.expr("try_divide(tp, tp_total)") >= least_sensitivity)
    return candidates.groupBy(*keys).agg(F.max("score").alias("threshold"))


def rates_at_thresholds(
    scores: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `tp`, `fp`, `fn`, `tn` and, where defined, `sensitivity` and `specificity` per group with a `threshold`."""
    classified = join_lookup(scores, thresholds, keys=keys).selectExpr(
        "*", "score >= threshold AS called"
    )
    outcomes = {
        "tp": (True, True),
        "fp": (False, True),
        "fn": (True, False),
        "tn": (False, False),
    }
    counts = (
        f"count_if(positive = {actual} AND called = {predicted}) AS {name}"
        for name, (actual, predicted) in outcomes.items()
    )
    rates = (
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
    )
    return (
        classified.groupBy(*keys, "threshold")
        .agg(*exprs(*counts))
        .selectExpr("*", *rates)
    )


def class_accuracy(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_slides`, `n_correct` and `accuracy` per group and class `y`, including classes with no slides."""
    classified = predictions.withColumn("y_hat", argmax("probs")).selectExpr(
        *keys, "y AS truth", "y_hat", "explode(sequence(0, size(probs) - 1)) AS y"
    )
    counts = exprs(
        "count_if(truth = y) AS n_slides",
        "count_if(truth = y AND y_hat = y) AS n_correct",
    )
    return (
        classified.groupBy(*keys, "y")
        .agg(*counts)
        .selectExpr("*", "try_divide(n_correct, n_slides) AS accuracy")
    )


def summarise_predictions(
    predictions: DataFrame, keys: Sequence[str], micro: bool = False
) -> DataFrame:
    """Compute `n_slides`, `accuracy` and the `summarise_auc` metrics for each group."""
    classified = predictions.withColumn("y_hat", argmax("probs"))
    accuracy = classified.groupBy(*keys).agg(
        *exprs("count(*) AS n_slides", "avg(int(y_hat = y)) AS accuracy")
    )
    return accuracy.join(summarise_auc(predictions, keys, micro), list(keys))


def summarise_auc(
    predictions: DataFrame, keys: Sequence[str], micro: bool = False
) -> DataFrame:
    """Compute the `class_auc` map, `macro_auc`, `auc` and optionally `micro_auc` for each group.

    `auc` is the primary metric: class 1's AUC for binary tasks, otherwise the macro average over the classes present.
    """
    scores = explode_one_vs_rest(predictions, keys)
    macro = f"avg(auc) FILTER (WHERE class_no != {_MICRO_AVG_CLASS})"
    metrics = {
        "macro_auc": macro,
        "auc": f"if(max(class_no) = 1, max(auc) FILTER (WHERE class_no = 1), {macro})",
    }
    if micro:
        scores = scores.withColumn(
            "class_no", F.expr(f"explode(array(class_no, {_MICRO_AVG_CLASS}))")
        )
        metrics["micro_auc"] = f"max(auc) FILTER (WHERE class_no = {_MICRO_AVG_CLASS})"
    agg_exprs = exprs(
        "map_from_entries(collect_list(struct(class_no, auc))) AS class_auc",
        *(
            f"if({macro} IS NULL, {NO_AUC}D, {metric}) AS {name}"
            for name, metric in metrics.items()
        ),
    )
    return exact_auc(scores, [*keys, "class_no"]).groupBy(*keys).agg(*agg_exprs)


def summarise_folds(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `val_auc`, `test_auc`, `val_acc` and `test_acc` for each group, with nulls for an empty split."""
    by_split = summarise_predictions(
        predictions.filter("split IN ('val', 'test')"), [*keys, "split"]
    )
    metrics = [
        f"max({metric}) FILTER (WHERE split = '{split}') AS {split}_{name}"
        for name, metric in (("auc", "auc"), ("acc", "accuracy"))
        for split in ("val", "test")
    ]
    return by_split.groupBy(*keys).agg(*exprs(*metrics))
