"""Measure feature drift between a group of slides, such as one lab's, and the whole cohort.

Labs stain and scan differently, so a model can learn to predict the lab instead of the disease. Slides are weighted
equally regardless of patch count, so one very large bag cannot dominate its lab's statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators.ordering import over

# A cohort standard deviation below this fraction of the mean is rounding error, so the feature is treated as constant.
_MIN_STD_DEV = 1e-12


def compute_feature_drift(
    patches: DataFrame, group_column: str = "source"
) -> DataFrame:
    """Compare per-slide mean vectors across the values of `group_column`. `patches` must be valid and deduplicated.

    Returns, per group and `dim`: `n_slides`, the `mean` and standard `deviation` of the slide means, and the `shift`
    from the cohort mean in cohort standard deviations (null for a constant feature). Patches are aggregated map-side,
    so only sums are shuffled, and cohort statistics are pooled from the group statistics without a second pass.
    """
    values = patches.selectExpr(
        group_column, "slide_id", "posexplode(features) AS (dim, value)"
    )
    slide_means = values.groupBy(group_column, "slide_id", "dim").agg(
        F.avg("value").alias("value")
    )
    moments = exprs(
        "count(*) AS n_slides", "avg(value) AS mean", "stddev_pop(value) AS deviation"
    )

    def cohort_mean_sql(expression: str) -> str:
        return f"sum(n_slides * ({expression})) {over(['dim'])} / sum(n_slides) {over(['dim'])}"

    group_stats = (
        slide_means.groupBy(group_column, "dim")
        .agg(*moments)
        .selectExpr("*", f"{cohort_mean_sql('mean')} AS centre")
    )
    pooled_stats = group_stats.selectExpr(
        "*",
        f"sqrt({cohort_mean_sql('pow(deviation, 2) + pow(mean - centre, 2)')}) AS spread",
    )
    shift_sql = f"if(spread > {_MIN_STD_DEV} * abs(centre), (mean - centre) / spread, NULL) AS shift"
    return pooled_stats.selectExpr(
        group_column, "dim", "n_slides", "mean", "deviation", shift_sql
    )
