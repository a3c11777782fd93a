"""Bags of patch features, and softmax-weighted means over bags of any size.

Bags are never collected. Each task aggregates its own patches into *partial pools*: rows of
(dim, n_patches, peak, mass, value), where `value` is the mean weighted by exp(score - peak) and `mass` is the sum of
those weights. Partial pools can be merged exactly with a standard aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.vectors import is_feature_vector
from slideloom.kernels.network import Bags, softmax_pool
from slideloom.operators.lookups import (
    fits_broadcast,
    join_lookup,
    materialize_unless_small,
)
from slideloom.operators.ordering import over
from slideloom.runtime import create_local_df

POOL_SCHEMA = "dim int, n_patches bigint, peak double, mass double, value double"
PART_KEY = ["slide_id", "part"]
# Approximate maximum number of patches per part when publishing or training on bags.
PATCHES_PER_PART = 16_384

# Approximate number of feature values per part, unless the caller sets the part size.
_MAX_VALUES_PER_PART = 1 << 18
# Maximum number of slides with an individual part count, which bounds the broadcast size.
_LISTED_SLIDES = 1 << 16
# Scores are offset by the nearest multiple of this value to prevent overflow in exp().
_SCORE_BUCKET_WIDTH = 256


class SortedBatch(NamedTuple):
    """Indices that group an Arrow batch of patches by slide. `heads` holds the first row index of each bag."""

    order: np.ndarray
    bags: Bags
    heads: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SortedBatch:
        """Build the indices for a batch whose rows may be in any order."""
        slide_indices = batch["slide_id"].dictionary_encode().indices.to_numpy()
        order = np.argsort(slide_indices, kind="stable")
        bags = Bags.of_sizes(np.bincount(slide_indices))
        return cls(order, bags, order[bags.starts])


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix without copying."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def to_patch_features(encoded: DataFrame) -> DataFrame:
    """Convert features extracted by this library to the `patch_features` schema, hashing locations into patch ids."""
    location_columns = ", ".join(
        column for column in encoded.columns if column != "features"
    )
    return encoded.selectExpr(
        f"xxhash64({location_columns}) AS patch_id",
        "slide_id",
        "x",
        "y",
        "cast(features AS array<float>)",
    )


def mark_published(features: DataFrame) -> DataFrame:
    """Record in column metadata that patches are unique and `part` splits every bag into parts of bounded size."""
    return features.withMetadata("part", {"published": True})


def is_published(features: DataFrame) -> bool:
    """Return whether the features were tagged by `mark_published`, so operators can skip regrouping them."""
    return (
        "part" in features.columns and "published" in features.schema["part"].metadata
    )


def select_feature_columns(features: DataFrame) -> DataFrame:
    """Select the network's input columns, plus `part` for published features."""
    return features.select(
        "slide_id",
        "patch_id",
        "features",
        *(["part"] if is_published(features) else []),
    )


def filter_valid_patches(features: DataFrame, n_features: int) -> DataFrame:
    """Keep rows with exactly `n_features` finite features. Duplicates are not removed."""
    return features.filter(is_feature_vector("features", n_features))


def compute_bag_sizes(features: DataFrame, n_features: int) -> DataFrame:
    """Return (slide_id, bag_size, bag_digest) for each slide with a bag. The digest changes whenever the bag does."""
    patches = filter_valid_patches(features, n_features).selectExpr(
        "slide_id", "patch_id", "xxhash64(patch_id, features) AS own"
    )
    by_slide = (patches if is_published(features) else patches.distinct()).groupBy(
        "slide_id"
    )
    return by_slide.agg(*exprs("count(*) AS bag_size", "bit_xor(own) AS bag_digest"))


class BagPartitioner:
    """Hash-partitions each bag by patch id into parts of bounded size, regardless of how the ids are distributed.

    Shuffling by patch id would scatter every bag and defeat partial pooling, while shuffling by slide would send a
    very large slide to a single task. Instead, rows are first counted per slide, without reading any vectors. The part
    counts of the largest slides are broadcast, and the remaining slides use a default that is sufficient for all of
    them, so parts can be assigned map-side. Published patches keep their existing parts and are not shuffled.
    """

    def __init__(self, patches: DataFrame, patches_per_part: int) -> None:
        n_parts_sql = (
            "max(part) + 1"
            if is_published(patches)
            else f"int(ceil(count(*) / {patches_per_part}))"
        )
        part_counts = patches.groupBy("slide_id").agg(
            F.expr(f"{n_parts_sql} AS n_parts")
        )
        largest = (
            part_counts.filter("n_parts > 1")
            .orderBy(F.desc("n_parts"), "slide_id")
            .take(_LISTED_SLIDES)
        )
        self.most_parts = largest[0].n_parts if largest else 1
        self._usual_parts = largest[-1].n_parts if len(largest) == _LISTED_SLIDES else 1
        self._largest = (
            F.broadcast(
                create_local_df(patches.sparkSession, largest, part_counts.schema)
            )
            if largest
            else None
        )

    @classmethod
    def for_vectors(cls, features: DataFrame, n_features: int) -> BagPartitioner:
        """Create a partitioner that targets about 1 MB of vectors per part."""
        return cls(features, max(_MAX_VALUES_PER_PART // n_features, 1))

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add the `n_parts` of each row's slide."""
        if self._largest is None:
            return df.withColumn("n_parts", F.lit(1))
        return df.join(self._largest, "slide_id", "left").fillna(
            self._usual_parts, ["n_parts"]
        )

    def deal(self, patches: DataFrame) -> DataFrame:
        """Assign each patch to a `part`."""
        if is_published(patches):
            return patches
        with_parts = self.with_counts(patches).withColumn(
            "part", F.expr("int(pmod(xxhash64(patch_id), n_parts))")
        )
        return with_parts.drop("n_parts")

    def gather(self, patches: DataFrame, slides: DataFrame | None = None) -> DataFrame:
        """Collect the distinct `patches` of each part into one row, inner-joined with `slides` if given.

        Patches are shuffled only once either way: if `slides` is too large to broadcast, it is replicated per part so
        that the join key matches the grouping key.
        """
        fields = ", ".join(
            column for column in patches.columns if column not in PART_KEY
        )
        patches_agg = F.expr(f"collect_set(struct({fields})) AS patches")
        if slides is None:
            return self.deal(patches).groupBy(*PART_KEY).agg(patches_agg)
        if fits_broadcast(slides := materialize_unless_small(slides)):
            matched_patches = patches.join(F.broadcast(slides), "slide_id", "left_semi")
            return self.gather(matched_patches).join(F.broadcast(slides), "slide_id")
        return self.join_by_part(self.gather(patches), slides)

    def by_part(self, slides: DataFrame) -> DataFrame:
        """Explode each slide to one row per possible `part`, and add its `n_parts`."""
        return self.with_counts(slides).selectExpr(
            "*", "explode(sequence(0, n_parts - 1)) AS part"
        )

    def join_by_part(self, df: DataFrame, slides: DataFrame) -> DataFrame:
        """Join `slides` to a DataFrame already partitioned by `PART_KEY`, without reshuffling that DataFrame."""
        return df.join(
            self.by_part(slides).drop("n_parts").hint("shuffle_hash"), PART_KEY
        )


def deduplicate_patches(
    features: DataFrame, n_features: int, slides: DataFrame | None = None
) -> DataFrame:
    """Return the distinct valid patches, co-located by part. See `BagPartitioner.gather` for `slides`."""
    patches = filter_valid_patches(features, n_features)
    if not is_published(features):
        parts = BagPartitioner.for_vectors(features, n_features).gather(patches, slides)
        return parts.selectExpr("*", "inline(patches)").drop("part", "patches")
    if slides is None:
        return patches.drop("part")
    if fits_broadcast(slides := materialize_unless_small(slides)):
        return patches.join(F.broadcast(slides), "slide_id").drop("part")
    return (
        BagPartitioner.for_vectors(features, n_features)
        .join_by_part(patches, slides)
        .drop("part")
    )


def compute_partial_pools(
    scores: np.ndarray, values: np.ndarray, bags: Bags
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pool a batch of bags, returning each output row's bag index and the `POOL_SCHEMA` columns."""
    max_scores, weight_sums, means = softmax_pool(scores, values, bags)
    bag_indices, dim_indices = np.indices(means.shape, np.int32).reshape(2, -1)
    pools = {"peak": max_scores, "mass": weight_sums, "value": means}
    columns = {
        name: np.broadcast_to(pool, means.shape).ravel() for name, pool in pools.items()
    }
    return (
        bag_indices,
        {"dim": dim_indices, "n_patches": bags.sizes[bag_indices]} | columns,
    )


def _rescale_pools(pools: DataFrame, keys: Sequence[str], offset_sql: str) -> DataFrame:
    rescaled = pools.selectExpr("*", f"{offset_sql} AS new_peak").selectExpr(
        *keys,
        "n_patches",
        "value",
        "mass * exp(peak - new_peak) AS mass",
        "new_peak AS peak",
    )
    agg_exprs = exprs(
        "sum(n_patches) AS n_patches",
        "sum(mass) AS mass",
        "sum(mass * value) / sum(mass) AS value",
    )
    return rescaled.groupBy(*keys, "peak").agg(*agg_exprs)


def pool_scalar_values(patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate scalar `score` and `value` rows in SQL into one partial pool per group and score bucket."""
    singleton_pools = patches.selectExpr(
        *keys, "value", "1L AS n_patches", "double(score) AS peak", "1D AS mass"
    )
    return _rescale_pools(
        singleton_pools,
        keys,
        f"rint(peak / {_SCORE_BUCKET_WIDTH}) * {_SCORE_BUCKET_WIDTH}",
    )


def merge_pools(
    pools: DataFrame, bag_keys: Sequence[str], dim_keys: Sequence[str] = ("dim",)
) -> DataFrame:
    """Merge partial pools into one per bag and dimension. The result is itself a partial pool.

    Larger bags fill more of each batch, so a very large bag shuffles only one row per several thousand patches.
    """
    keys = [*bag_keys, *dim_keys]
    return _rescale_pools(pools.repartition(*bag_keys), keys, f"max(peak) {over(keys)}")


def with_softmax_weights(scores: DataFrame) -> DataFrame:
    """Add `weight`, the softmax of `score` within each slide."""
    pools = pool_scalar_values(
        scores.selectExpr("slide_id", "score", "0D AS value"), ["slide_id"]
    )
    totals = merge_pools(pools, ["slide_id"], dim_keys=()).select(
        "slide_id", "peak", "mass"
    )
    return join_lookup(scores, totals).selectExpr(
        *scores.columns, "exp(score - peak) / mass AS weight"
    )


def _pool_by_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, bags, first_rows = SortedBatch.of(batch)
        scores = batch["score"].to_numpy()[order, None].astype(np.float64)
        bag_indices, columns = compute_partial_pools(
            scores, to_matrix(batch["features"])[order], bags
        )
        yield pa.record_batch(
            {"slide_id": batch["slide_id"].take(first_rows[bag_indices])} | columns
        )


def pool_features(features: DataFrame, n_features: int, scores: DataFrame) -> DataFrame:
    """Compute the mean feature `value` per slide and `dim`, weighted by the softmax of the saved patch scores.

    Scores are unioned with the features as rows with a null vector, so the features are shuffled only once.
    """
    vectors = filter_valid_patches(features, n_features).select(
        "slide_id", "patch_id", "features"
    )
    vectors_and_scores = vectors.unionByName(
        scores.select("slide_id", "patch_id", "score"), allowMissingColumns=True
    )
    scored_vectors = (
        BagPartitioner.for_vectors(
            features.select("slide_id").union(scores.select("slide_id")), n_features
        )
        .gather(vectors_and_scores)
        .selectExpr(*PART_KEY, "inline(patches)")
        .selectExpr(
            "slide_id",
            "features",
            f"max(score) {over([*PART_KEY, 'patch_id'])} AS score",
        )
        .filter("features IS NOT NULL AND score IS NOT NULL")
    )
    pools = scored_vectors.mapInArrow(_pool_by_score, f"slide_id string, {POOL_SCHEMA}")
    return merge_pools(pools, ["slide_id"]).select(
        "slide_id", "dim", "n_patches", "value"
    )
