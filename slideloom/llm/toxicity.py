"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Most of the work is distributed: hashing the labelled texts, counting features by class, and screening out the millions
that are not associated with either class. This reduces each text to a few hundred values. FTRL, an online learner,
then processes the bounded sample sequentially, so the model does not depend on partitioning. L1 regularisation leaves
few non-zero weights, which are serialized with the scoring job; scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.llm.batches import slice_by_bytes, map_slices, sanitize_text
from slideloom.llm.frames import passthrough_struct
from slideloom.llm.ftrl import FtrlOptimizer, sigmoid
from slideloom.llm.hashed_features import PAIR_BIT, extract_hashed_features
from slideloom.runtime import materialise, spread, get_parallelism

# Features that pass screening are broadcast, at 12 bytes each. Above this limit, training fails rather than drop any.
MAX_CANDIDATES = 1 << 24

_SLICE_BYTES = 1 << 20
_FILTER_BITS = 22
# Downweight word pairs: there are several per word, and most are too rare to be as reliable as single words.
_PAIR_SCALE = 0.25
# Downweight features that indicate clean text, so that padding an insult with ordinary prose does not evade detection.
_CLEAN_SCALE = 0.25
_PRIOR_TEXTS = 10
# Features outnumber words, so shuffle them as packed arrays of delta-encoded sorted hashes instead of one row each.
_COUNTS_SCHEMA = "part long, toxic long, total long, gaps binary, counts binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most `max_examples` labelled rows are sampled, balanced across classes where possible.

    Each task holds features for about `slice_bytes` of text at a time; this setting does not affect the model.
    """

    optimiser: FtrlOptimizer = FtrlOptimizer()
    max_examples: int = 25_000
    slice_bytes: int = _SLICE_BYTES


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted hashed `features`, their `weights`, and the `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _may_have(self) -> np.ndarray:
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.features >> (32 - _FILTER_BITS)] = True
        return prefix_filter

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, feature index and value of each model feature found in `texts`."""
        row_indices, features, values = extract_hashed_features(
            texts, lambda hashes: self._may_have[hashes >> (32 - _FILTER_BITS)]
        )
        feature_indices, is_known = _lookup_features(features, self.features)
        return row_indices[is_known], feature_indices, values[is_known]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text; higher means more likely to be toxic."""
        row_indices, feature_indices, values = self.terms(texts)
        return sigmoid(
            self.bias
            + np.bincount(
                row_indices, self.weights[feature_indices] * values, len(texts)
            )
        )


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other label values, null ids and labels without a matching document are ignored. An id with both labels is treated
    as toxic. Duplicate ids are deduplicated to the text that sorts first, and null text is treated as empty. With no
    training examples, the model classifies every text as clean.
    """
    sampled_labels_df = F.broadcast(
        _sample_balanced_labels(labels_df, settings.max_examples)
    )
    grouped_docs = (
        docs_df.select("doc_id", sanitize_text())
        .join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    examples_df = materialise(
        spread(grouped_docs.agg(F.min("text").alias("text")), "doc_id", "toxic"),
        large_rows=True,
    )
    candidates = _screen_features(examples_df, settings)
    candidates_bc = docs_df.sparkSession.sparkContext.broadcast(
        (candidates.features, candidates.weights)
    )

    def vectorize(batch: pa.RecordBatch) -> dict:
        row_indices, feature_indices, values = ToxicityModel(
            *candidates_bc.value, 0
        ).terms(batch["text"])
        row_slices = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(row_indices, np.arange(len(batch) + 1))
            )
        ]
        packed = {
            "places": [
                _delta_encode(feature_indices[row_slice]) for row_slice in row_slices
            ]
        }
        return packed | {
            "values": [
                _compress_uint32(values[row_slice].view(np.uint32))
                for row_slice in row_slices
            ]
        }

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        labels = table["toxic"].to_numpy()
        packed_vectors = zip(table["places"], table["values"], strict=True)
        vectors = [
            (_delta_decode(indices), _decompress_uint32(values).view("<f4").copy())
            for indices, values in packed_vectors
        ]
        for indices, values in vectors:
            values *= candidates_bc.value[1][indices]
        sample_weights = np.sqrt(
            np.bincount(labels).max() / np.bincount(labels)[labels]
        )
        weights, bias = settings.optimiser.fit(
            vectors, labels, sample_weights, len(candidates_bc.value[0])
        )
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {
                "place": np.append(nonzero_indices, -1),
                "weight": np.append(weights[nonzero_indices], bias),
            }
        )

    schema = "places binary, values binary"
    vectors_df = map_slices(
        examples_df,
        vectorize,
        schema,
        ["doc_id", "toxic"],
        max_bytes=settings.slice_bytes,
    )
    coefficients = (
        vectors_df.groupBy(F.lit(0).alias("sample"))
        .applyInArrow(fit, "place long, weight double")
        .toArrow()
    )
    if not len(coefficients):
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -np.inf)
    (_, *feature_indices), (bias, *weights) = (
        coefficients.sort_by("place").to_pydict().values()
    )
    return ToxicityModel(
        candidates.features[feature_indices],
        candidates.weights[feature_indices] * weights,
        bias,
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `score` for each row's full `text`, and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

    Scores depend only on the text; null and empty texts are scored from the bias alone. Very long texts need about
    40 bytes of memory per input byte. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing `score` and `predicted` columns are replaced, and all other columns pass through.
    """
    scored_df = docs_df.select(
        passthrough_struct(docs_df, ["score", "predicted"]),
        _score_column(model).alias("score"),
    )
    return scored_df.select(
        "row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag, leaving the rest unchanged."""
    return docs_df.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(pa.record_batch({"text": texts}), "text", _SLICE_BYTES)
        return pa.array(
            np.concatenate([model.score(batch_slice["text"]) for batch_slice in slices])
        )

    return score(sanitize_text())


def _sample_balanced_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    valid_df = labels_df.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    deduped_df = materialise(
        valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(deduped_df.groupBy("toxic").count().collect())
    # A hash modulo the class size approximates the row's rank in a random permutation of its class.
    rank = F.pmod(
        F.xxhash64("doc_id", "toxic"),
        F.get(F.lit([class_counts.get(0, 1), class_counts.get(1, 1)]), "toxic"),
    )
    return deduped_df.filter(rank < 2 * limit).orderBy(rank, "doc_id").limit(limit)


def _screen_features(examples_df: DataFrame, settings: TrainingConfig) -> ToxicityModel:
    """Select candidate features for training, returned as a model whose `weights` hold the feature scales."""

    def screen(partition: pa.Table) -> pa.Table:
        return _screen_partition(partition, settings.optimiser.l1)

    count_fn = partial(
        _count_features, get_parallelism(examples_df.sparkSession), settings.slice_bytes
    )
    grouped_counts = spread(
        examples_df.mapInArrow(count_fn, _COUNTS_SCHEMA), "part"
    ).groupBy("part")
    candidates_df = materialise(
        grouped_counts.applyInArrow(screen, "feature long, scale double")
    )
    if (n_candidates := candidates_df.count()) > MAX_CANDIDATES:
        raise ValueError(
            f"{n_candidates} features are too many to send to the tasks; raise the optimiser's l1"
        )
    features, scales = (
        column.to_numpy()
        for column in candidates_df.toArrow().sort_by("feature").columns
    )
    return ToxicityModel(features.astype(np.uint32), scales, 0)


def _count_features(
    n_parts: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies per slice and class, partitioned by feature hash, along with their `total`."""
    for batch_slice in (
        batch_slice
        for batch in batches
        for batch_slice in slice_by_bytes(batch, "text", slice_bytes)
    ):
        row_indices, hashes, _ = extract_hashed_features(batch_slice["text"])
        for label in (0, 1):
            features, counts = np.unique(
                hashes[batch_slice["toxic"].to_numpy()[row_indices] == label],
                return_counts=True,
            )
            partition_ids = (features & ~PAIR_BIT).astype(np.int64) * n_parts >> 31
            order = np.argsort(partition_ids, kind="stable")
            indices_by_partition = np.split(
                order, np.searchsorted(partition_ids[order], np.arange(1, n_parts))
            )
            columns = {
                "part": np.arange(n_parts),
                "toxic": [label] * n_parts,
                "total": [counts.sum()] * n_parts,
            }
            columns["gaps"] = [
                _delta_encode(features[indices]) for indices in indices_by_partition
            ]
            yield pa.record_batch(
                columns
                | {
                    "counts": [
                        _compress_uint32(counts[indices])
                        for indices in indices_by_partition
                    ]
                }
            )


def _screen_partition(partition: pa.Table, l1: float) -> pa.Table:
    """Aggregate one partition's feature counts, scale each feature by its log-count ratio, and select candidates.

    Following the strong rule for the lasso (Tibshirani et al., 2012), a feature is selected if its gradient at zero
    weights is at least half the L1 penalty. Features that occur in only one text are dropped as insufficient evidence.
    """
    feature_arrays = [_delta_decode(deltas) for deltas in partition["gaps"]]
    features, inverse_indices = np.unique(
        np.concatenate(feature_arrays), return_inverse=True
    )
    labels = partition["toxic"].to_numpy()
    bin_indices = 2 * inverse_indices + np.repeat(
        labels, list(map(len, feature_arrays))
    )
    counts = np.bincount(
        bin_indices,
        np.concatenate([_decompress_uint32(packed) for packed in partition["counts"]]),
        2 * len(features),
    ).reshape(-1, 2)
    features = features[counts.sum(axis=1) > 1]
    counts = counts[counts.sum(axis=1) > 1]
    class_totals = np.bincount(labels, partition["total"].to_numpy(), 2)
    class_priors = (class_totals + 1) / (class_totals.sum() + 2)
    scales = _log_count_ratios(counts, class_priors) * np.where(
        features & PAIR_BIT, _PAIR_SCALE, 1
    )
    is_candidate = (
        2 * scales * np.abs(counts[:, 1] - class_priors[1] * counts.sum(axis=1)) >= l1
    )
    return pa.table(
        {
            "feature": features[is_candidate].astype(np.int64),
            "scale": scales[is_candidate],
        }
    )


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, low bytes first. The high bytes are mostly zero and compress well."""
    return pa.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_uint32(compressed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(compressed.as_buffer(), "zstd").read(), np.uint8
    )
    return np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<u4")


def _delta_encode(features: np.ndarray) -> bytes:
    return _compress_uint32(np.diff(features, prepend=0))


def _delta_decode(compressed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_decompress_uint32(compressed), dtype=np.uint32)


def _log_count_ratios(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return each feature's naive Bayes weight magnitude, shrunk towards 0 (Wang & Manning, "Baselines and bigrams")."""
    log_clean, log_toxic = np.log(counts / class_priors + _PRIOR_TEXTS).T
    return np.maximum(log_toxic - log_clean, _CLEAN_SCALE * (log_clean - log_toxic))


def _lookup_features(
    features: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `features` in the sorted `vocabulary`. Return the indices of the matches and a mask of which matched."""
    indices = np.searchsorted(vocabulary, features)
    is_known = indices < len(vocabulary)
    is_known[is_known] = vocabulary[indices[is_known]] == features[is_known]
    return indices[is_known], is_known
