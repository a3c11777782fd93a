"""Column expressions for numeric arrays: features, logits and class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both losses are logsumexp(logits) - true logit, after adding this margin to the logit of every incorrect class:
# 0 for cross-entropy and 1 for the smooth top-1 SVM loss.
LOSS_MARGINS = {"ce": 0.0, "svm": 1.0}
# Weight of the slide-level loss in the training loss; the patch-level loss is weighted by 1 minus this value.
BAG_LOSS_WEIGHT = 0.7


def all_finite(vector: str) -> Column:
    """Check that the array is non-null, non-empty and contains no NaN or infinite values."""
    return F.expr(
        f"(array_max({vector}) < double('inf') AND array_min({vector}) > double('-inf')) IS TRUE"
    )


def is_feature_vector(vector: str, feature_dim: int) -> Column:
    """Check that the array contains exactly `feature_dim` finite values."""
    return all_finite(vector) & F.expr(f"size({vector}) = {feature_dim}")


def argmax(vector: str) -> Column:
    """Return the zero-based index of the maximum value, taking the first on ties."""
    return F.expr(f"int(array_position({vector}, array_max({vector}))) - 1")


def softmax(logits: str) -> Column:
    """Convert logits to probabilities with a numerically stable softmax."""
    sum_exp = f"aggregate({logits}, 0D, (total, other) -> total + exp(double(other) - array_max({logits})))"
    return F.expr(
        f"transform({logits}, logit -> exp(double(logit) - array_max({logits})) / {sum_exp})"
    )


def class_loss(logits: str, y: str, loss: str = "ce") -> Column:
    """Compute the named loss for true class `y`. The result stays finite for logits of any magnitude."""
    logit_diff = (
        f"double(logit) - {logits}[{y}] + if(class_no = {y}, 0, {LOSS_MARGINS[loss]}D)"
    )
    diffs = f"sort_array(transform({logits}, (logit, class_no) -> {logit_diff}))"
    return F.expr(
        f"aggregate({diffs}, double('-inf'), (total, lead) -> greatest(total, lead) + log1p(exp(-abs(total - lead))))"
    )


def class_name(class_no: str, classes: Sequence[str]) -> Column:
    """Look up the name for a class index, returning null if it is out of range."""
    return F.get(F.lit(list(classes)), F.expr(class_no))


def ranked_classes(probs: str) -> Column:
    """Return class indices sorted by descending probability, breaking ties by ascending index."""
    return F.expr(
        f"sort_array(transform({probs}, (p, class_no) -> struct(-p AS rank, class_no))).class_no"
    )
