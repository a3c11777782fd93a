"""Per-slide attention score percentiles and quantiles, and score-based patch selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs, is_finite
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import limit_per_group, rank_values, sample_rows

# Maps each top-k mode to the sign that sorts its target scores first.
TOPK_SORT_SIGNS = {"topk": -1, "reverse_topk": 1}
# SQL for a score's 1-based average rank. A score that matches no ranked score gets the count of scores below it.
AVERAGE_RANK = "(n_below + if(n_equal = 0, 0, (n_equal + 1) / 2))"
_PERCENTILE = f"100 * {AVERAGE_RANK} / n_ranked AS percentile"


def filter_finite_scores(scores: DataFrame, grid: str | None = None) -> DataFrame:
    """Return rows with a finite score, optionally restricted to one `grid`."""
    finite = scores.filter(is_finite("score"))
    return finite.filter(F.col("grid") == grid) if grid else finite


def with_percentiles(
    scores: DataFrame, keys: Sequence[str] = ("slide_id",)
) -> DataFrame:
    """Add each score's `percentile` within its group, along with the underlying counts from `rank_values`."""
    return rank_values(scores, keys, "score").selectExpr("*", _PERCENTILE)


def with_reference_percentiles(
    scores: DataFrame, reference: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Add each score's `percentile` among its slide's `reference` scores, dropping slides that have none.

    Both sets are unioned and sorted once to avoid a pairwise comparison.
    """
    combined = scores.selectExpr("*", "false AS is_yardstick").unionByName(
        reference.selectExpr("slide_id", "score", "true AS is_yardstick"),
        allowMissingColumns=True,
    )
    ranked = rank_values(
        combined, ["slide_id"], "score", among="is_yardstick", tolerance=tolerance
    )
    return (
        ranked.filter("NOT is_yardstick AND n_ranked > 0")
        .drop("is_yardstick")
        .selectExpr("*", _PERCENTILE)
    )


def clip_to_roi(patches: DataFrame, rois: DataFrame) -> DataFrame:
    """Keep patches whose corner lies within their slide's `roi`, inclusive. Slides without an ROI keep all patches."""
    in_roi = (
        "roi IS NULL OR (x BETWEEN roi.x1 AND roi.x2 AND y BETWEEN roi.y1 AND roi.y2)"
    )
    return join_lookup(patches, rois, "left").filter(in_roi)


def select_topk_patches(
    scores: DataFrame,
    k: int,
    modes: Sequence[str] = tuple(TOPK_SORT_SIGNS),
    tie_break: str = "patch_id",
) -> DataFrame:
    """Select each slide's `k` highest ("topk") and lowest ("reverse_topk") patches, ranked per `mode` in `pick_no`."""
    signs = ", ".join(f"'{mode}', {TOPK_SORT_SIGNS[mode]}" for mode in modes)
    signed = scores.selectExpr("*", f"stack({len(modes)}, {signs}) AS (mode, sign)")
    return limit_per_group(
        signed, ["slide_id", "mode"], f"sign * score, {tie_break}", k
    ).drop("sign")


def sample_percentile_range(
    ranked: DataFrame,
    low: float,
    high: float,
    k: int,
    seed: int = 1,
    row_key: str = "patch_id",
) -> DataFrame:
    """Sample up to `k` patches per slide from the `n_eligible` patches with a percentile between `low` and `high`."""
    eligible = ranked.filter(
        f"100 * {AVERAGE_RANK} BETWEEN {low}D * n_ranked AND {high}D * n_ranked"
    )
    return sample_rows(eligible, ["slide_id"], row_key, k, seed).withColumnRenamed(
        "group_size", "n_eligible"
    )


def sample_quantile_range(
    ranked: DataFrame, low: float, high: float, k: int, seed: int = 1
) -> DataFrame:
    """Sample like `sample_percentile_range`, but between each slide's `low` and `high` quantiles, given in percent.

    When many scores tie, their shared percentile can fall outside a narrow range; quantile bounds still include them.
    """
    meets_lower_bound = f"100 * (n_below + n_equal - 1) >= {low}D * (n_ranked - 1)"
    eligible = ranked.filter(
        f"{meets_lower_bound} AND 100 * n_below <= {high}D * (n_ranked - 1)"
    )
    return sample_rows(eligible, ["slide_id"], "patch_id", k, seed).withColumnRenamed(
        "group_size", "n_eligible"
    )


def approx_quantiles(
    scores: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return an approximate quantile per group and `percent`, with a rank error of at most about `n_scores` / 10,000.

    Each quantile is an observed score. Only bounded-size sketches are shuffled, never the raw scores.
    """
    percents = sorted(percents)
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles = scores.groupBy(*keys).agg(
        *exprs(
            "count(*) AS n_scores",
            f"percentile_approx(score, array({fractions}), 10000) AS quantiles",
        )
    )
    pairs_sql = f"inline(arrays_zip(array({', '.join(map(str, percents))}), sort_array(quantiles))) AS (percent, score)"
    return quantiles.selectExpr(*keys, "n_scores", pairs_sql).select(
        *keys, "percent", "n_scores", "score"
    )
