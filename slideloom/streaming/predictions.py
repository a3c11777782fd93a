"""Streaming job that updates slide predictions incrementally as patch features arrive.

Each patch is scored once, on arrival. The state for a slide holds the running sums for softmax pooling, so bags are
never reread and the result matches a batch run.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slideloom.functions.basics import exprs
from slideloom.functions.vectors import argmax, softmax
from slideloom.kernels.network import Network
from slideloom.operators.bags import filter_valid_patches
from slideloom.operators.inference import score_patches
from slideloom.streaming.sinks import UpsertTable, deduplicate_stream, start

# Score bucket width. Subtracting the nearest multiple from each score prevents overflow and underflow in exp().
_SCORE_BAND = 1024


def _get_predictions_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = "slide_id string, bag_size bigint, probs array<double>, y_hat int"
    return UpsertTable(spark, f"{output}/predictions", ["slide_id"], schema)


def _build_pooled_logit_sql(network: Network, class_no: int) -> str:
    """Build SQL for a class's pooled logit from sums, which Spark can keep as state and pre-aggregate before a shuffle.

    Raw attention is a weighted sum of values in [-1, 1], so the weights bound the score buckets it can fall into.
    Each bucket is summed separately; usually there is only one.
    """
    branch = min(class_no, network.form.n_branches - 1)
    bias = network.tensors["att_c.bias"][branch]
    max_deviation = np.abs(network.tensors["att_c.weight"][branch]).sum() + 1
    min_bucket, max_bucket = (
        math.floor((bias + sign * max_deviation) / _SCORE_BAND + 0.5)
        for sign in (-1, 1)
    )

    def build_bucket_sql(bucket: int) -> str:
        score = f"attention[{branch}]"
        offset = f"({bucket * _SCORE_BAND}D)"
        weight = f"if(floor({score} / {_SCORE_BAND} + 0.5) = {bucket}, exp({score} - {offset}), NULL)"
        return f"struct(ln(sum({weight})) + {offset} AS level, sum({weight} * logits[{class_no}]) / sum({weight}) AS mean)"

    buckets = f"filter(array({', '.join(map(build_bucket_sql, range(min_bucket, max_bucket + 1)))}), band -> band.level IS NOT NULL)"

    def build_weighted_sum_sql(value: str) -> str:
        return f"aggregate({buckets}, 0D, (so_far, band) -> so_far + {value} * exp(band.level - array_max({buckets}.level)))"

    return f"{build_weighted_sum_sql('band.mean')} / {build_weighted_sum_sql('1')}"


def start_predictions(
    features: DataFrame, network: Network, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the attention network's prediction for each slide with new patches after every micro-batch."""
    if network.form.pooling == "max":
        raise ValueError("streamed predictions need an attention network")
    valid_patches = filter_valid_patches(features, network.feature_dim).select(
        "patch_id", "slide_id", "features"
    )
    scored = deduplicate_stream(
        score_patches(valid_patches, network, ("attention", "logits")), "patch_id"
    )
    logits_sql = ", ".join(
        _build_pooled_logit_sql(network, class_no)
        for class_no in range(network.form.n_classes)
    )
    pooled = scored.groupBy("slide_id").agg(
        *exprs("count(*) AS bag_size", f"array({logits_sql}) AS logits")
    )
    predictions = pooled.withColumns(
        {"probs": softmax("logits"), "y_hat": argmax("logits")}
    ).drop("logits")
    writer = predictions.writeStream.outputMode("update").foreachBatch(
        _get_predictions_table(features.sparkSession, output).upsert
    )
    return start(features.sparkSession, writer, output, interval)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Return each slide's `bag_size`, `probs` and `y_hat`, based on the patches processed so far."""
    return _get_predictions_table(spark, output).read()
