"""Model inference on patches, which are rows with a `slide_id` and valid `features`.

Several networks, keyed by `model_no`, can share one pass over the features. If the patches have a `model_nos`
column, which must be constant within a slide, only the networks it lists are applied to that slide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slideloom.functions import vectors
from slideloom.functions.basics import exprs
from slideloom.kernels.network import Activations, Bags, Network
from slideloom.operators.bags import (
    POOL_SCHEMA,
    SortedBatch,
    deduplicate_patches,
    from_matrix,
    is_published,
    merge_pools,
    compute_partial_pools,
    pool_scalar_values,
    to_matrix,
    filter_valid_patches,
    select_feature_columns,
)
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import limit_per_group

# Reduces a network's activations and the patch ids for a batch of bags to output rows: (bag indices, columns).
_Reducer = Callable[
    [Network, Activations, Bags, np.ndarray], tuple[np.ndarray, dict[str, Any]]
]

# Available per-patch outputs: raw attention per branch, logits per class, and the positive-label margin of each
# class's patch classifier.
PATCH_OUTPUTS: dict[str, Callable[[Network, Activations], np.ndarray]] = {
    "attention": lambda network, seen: seen.attention,
    "logits": lambda network, seen: seen.evidence + network.tensors["cls.bias"],
    "margins": lambda network, seen: network.instance_margins(seen.hidden),
}


def score_patches(
    patches: DataFrame, network: Network, outputs: Sequence[str] = ("attention",)
) -> DataFrame:
    """Replace `features` with the requested `PATCH_OUTPUTS`, without a shuffle. Supports streaming DataFrames."""
    passthrough_schema = patches.drop("features").schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            activations = network.forward(to_matrix(batch["features"]))
            score_columns = {
                name: from_matrix(
                    PATCH_OUTPUTS[name](network, activations).astype(np.float64)
                )
                for name in outputs
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names} | score_columns
            )

    score_schema = StructType.fromDDL(
        ", ".join(f"{name} array<double>" for name in outputs)
    )
    return patches.mapInArrow(
        score_batches, StructType(passthrough_schema.fields + score_schema.fields)
    )


def score_raw_features(
    features: DataFrame, network: Network, outputs: Sequence[str] = ("attention",)
) -> DataFrame:
    """Run `score_patches` on raw `patch_features`, deduplicating afterwards to avoid shuffling feature vectors."""
    scored = score_patches(
        filter_valid_patches(features, network.feature_dim), network, outputs
    )
    return (
        scored.drop("part")
        if is_published(features)
        else scored.dropDuplicates(["patch_id", "slide_id"])
    )


def _reduce_bags(
    patches: DataFrame, networks: Mapping[int, Network], reducer: _Reducer, schema: str
) -> DataFrame:
    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_order, bags, first_rows = SortedBatch.of(batch)
            features = to_matrix(batch["features"]).astype(np.float64)
            ids = (
                batch["patch_id"].to_numpy()
                if "patch_id" in batch.schema.names
                else np.zeros(len(batch), np.int64)
            )
            models_per_bag = (
                batch["model_nos"].take(first_rows).to_pylist()
                if "model_nos" in batch.schema.names
                else None
            )
            for model_no, network in networks.items():
                bag_mask = (
                    np.array([model_no in model_nos for model_nos in models_per_bag])
                    if models_per_bag
                    else np.ones(len(first_rows), bool)
                )
                if not bag_mask.any():
                    continue
                row_indices = sort_order[bag_mask[bags.of_patch]]
                selected_bags = Bags.of_sizes(bags.sizes[bag_mask])
                bag_indices, columns = reducer(
                    network,
                    network.forward(features.take(row_indices, axis=0)),
                    selected_bags,
                    ids[row_indices],
                )
                slide_ids = batch["slide_id"].take(first_rows[bag_mask][bag_indices])
                yield pa.record_batch(
                    {
                        "slide_id": slide_ids,
                        "model_no": np.full(len(bag_indices), model_no, "i4"),
                    }
                    | columns
                )

    input_columns = [
        column
        for column in ("slide_id", "patch_id", "features", "model_nos")
        if column in patches.columns
    ]
    return patches.select(*input_columns).mapInArrow(
        reduce_batches, f"slide_id string, model_no int, {schema}"
    )


def _pool_bag_logits(
    network: Network, seen: Activations, bags: Bags, _: np.ndarray
) -> tuple[np.ndarray, dict]:
    bag_indices, columns = compute_partial_pools(seen.attention, seen.evidence, bags)
    return bag_indices, columns | {"bias": network.tensors["cls.bias"][columns["dim"]]}


def _select_max_instance(
    network: Network, seen: Activations, bags: Bags, ids: np.ndarray
) -> tuple[np.ndarray, dict]:
    top_rows = np.lexsort((ids, -seen.attention[:, 0], bags.of_patch))[bags.starts]
    logits = from_matrix(seen.evidence[top_rows] + network.tensors["cls.bias"])
    return np.arange(len(top_rows)), {
        "patch_id": ids[top_rows],
        "strength": seen.attention[top_rows, 0],
        "logits": logits,
    }


def _uses_max_pooling(networks: Mapping[int, Network]) -> bool:
    max_pooling_flags = {network.form.pooling == "max" for network in networks.values()}
    if len(max_pooling_flags) != 1:
        raise ValueError(
            "networks that share a pass must all use attention, or all use max pooling"
        )
    return max_pooling_flags.pop()


def predict_bags(patches: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    """Return `logits`, `probs` and the predicted class `y_hat` per slide and `model_no`. Rows are not deduplicated.

    Attention networks also return `bag_size`. Max-pooling networks return the top-scoring `patch_id`, breaking ties
    by the smallest id.
    """
    keys = ["slide_id", "model_no"]
    if _uses_max_pooling(networks):
        schema = "patch_id bigint, strength double, logits array<double>"
        candidates = _reduce_bags(patches, networks, _select_max_instance, schema)
        bag_logits = limit_per_group(
            candidates, keys, "strength DESC, patch_id", 1
        ).drop("strength", "pick_no")
    else:
        partial_pools = _reduce_bags(
            patches.drop("patch_id"),
            networks,
            _pool_bag_logits,
            f"{POOL_SCHEMA}, bias double",
        )
        logits_expr = "sort_array(collect_list(struct(dim, value + bias AS logit))).logit AS logits"
        merged = merge_pools(partial_pools, keys, ["dim", "bias"])
        bag_logits = merged.groupBy(*keys).agg(
            *exprs("max(n_patches) AS bag_size", logits_expr)
        )
    return _with_predictions(bag_logits)


def _with_predictions(bag_logits: DataFrame) -> DataFrame:
    return bag_logits.withColumns(
        {"probs": vectors.softmax("logits"), "y_hat": vectors.argmax("logits")}
    )


def pool_logits(scored: DataFrame) -> DataFrame:
    """Compute partial pooling aggregates per slide and class from patch-level `attention` and `logits`."""
    by_class = scored.selectExpr(
        "slide_id", "attention", "posexplode(logits) AS (dim, value)"
    )
    with_branch_score = by_class.selectExpr(
        "*", "attention[least(dim, size(attention) - 1)] AS score"
    )
    return pool_scalar_values(with_branch_score, ["slide_id", "dim"])


def predict_from_scores(
    scored: DataFrame, network: Network, tie_break: str = "patch_id"
) -> DataFrame:
    """Return `bag_size`, `logits`, `probs` and `y_hat` per slide from deduplicated patch `attention` and `logits`.

    This avoids a second forward pass in jobs that already keep the patch scores.
    """
    if network.form.pooling == "max":
        top_logits_expr = (
            f"min_by(logits, struct(-attention[0], {tie_break})) AS logits"
        )
        return _with_predictions(
            scored.groupBy("slide_id").agg(
                *exprs("count(*) AS bag_size", top_logits_expr)
            )
        )
    logits_expr = "sort_array(collect_list(struct(dim, value))).value AS logits"
    merged = merge_pools(pool_logits(scored), ["slide_id"]).groupBy("slide_id")
    return _with_predictions(
        merged.agg(*exprs("max(n_patches) AS bag_size", logits_expr))
    )


def predict_raw_features(
    features: DataFrame,
    networks: Mapping[int, Network],
    slide_models: DataFrame | None = None,
) -> DataFrame:
    """Run `predict_bags` on raw `patch_features`, optionally only for the slides and `model_nos` in `slide_models`."""
    features = select_feature_columns(features)
    feature_dim = next(iter(networks.values())).feature_dim
    if is_published(features) or not _uses_max_pooling(networks):
        return predict_bags(
            deduplicate_patches(features, feature_dim, slide_models), networks
        )
    # Duplicates cannot change a maximum, so max pooling can skip the deduplication shuffle.
    patches = filter_valid_patches(features, feature_dim)
    return predict_bags(
        patches if slide_models is None else join_lookup(patches, slide_models),
        networks,
    )


def predict_members(
    features: DataFrame, members: DataFrame, networks: Mapping[int, Network]
) -> DataFrame:
    """Add predictions to distinct (slide_id, model_no) members, dropping those without a bag."""
    slide_models = members.groupBy("slide_id").agg(
        F.expr("sort_array(collect_set(model_no)) AS model_nos")
    )
    return members.join(
        predict_raw_features(features, networks, slide_models), ["slide_id", "model_no"]
    )


def embed_bags(patches: DataFrame, network: Network, branch: int = 0) -> DataFrame:
    """Pool patch embeddings with one branch's attention, returning `bag_size` and `value` per slide and `dim`."""

    def pool_hidden(
        _: Network, seen: Activations, bags: Bags, __: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        return compute_partial_pools(seen.attention[:, [branch]], seen.hidden, bags)

    partial_pools = _reduce_bags(
        patches.drop("patch_id"), {0: network}, pool_hidden, POOL_SCHEMA
    )
    return merge_pools(partial_pools, ["slide_id"]).selectExpr(
        "slide_id", "dim", "n_patches AS bag_size", "value"
    )


def select_predicted_attention(scored: DataFrame, predictions: DataFrame) -> DataFrame:
    """Replace `attention` with the `score` from the branch of the slide's predicted class `y_hat`."""
    score_expr = "attention[least(y_hat, size(attention) - 1)] AS score"
    return (
        join_lookup(scored, predictions.select("slide_id", "y_hat"))
        .selectExpr("*", score_expr)
        .drop("attention")
    )


def with_class_probabilities(predictions: DataFrame, n_classes: int) -> DataFrame:
    """Add a probability column per class (`p_0`, `p_1`, ...), null where the network has no such class."""
    return predictions.selectExpr(
        "*", *(f"get(probs, {c}) AS p_{c}" for c in range(n_classes))
    )


def with_ranked_classes(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace the prediction with class names and probabilities (`pred_0`, `p_0`, ...), by descending probability."""
    columns = {}
    for rank in range(len(classes)):
        columns[f"pred_{rank}"] = vectors.class_name(f"ranking[{rank}]", classes)
        columns[f"p_{rank}"] = F.expr(f"probs[ranking[{rank}]]")
    ranked = predictions.withColumn(
        "ranking", vectors.ranked_classes("probs")
    ).withColumns(columns)
    return ranked.drop("ranking", "model_no", "logits", "probs", "y_hat")
