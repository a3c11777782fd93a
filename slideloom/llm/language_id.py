"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and a logistic classifier over hashed byte n-grams predicts each bit. Loss-weighted
decoding assigns a text the language with the nearest codeword, which tolerates a few bit errors. The classifiers are
trained by iterative parameter mixing (McDonald et al., 2010): in every epoch, each shard of the sample trains from the
same initial weights, and Spark averages the results. The weights are broadcast, so prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.llm.batches import slice_by_bytes, get_bytes_and_offsets, sanitize_text
from slideloom.llm.frames import passthrough_struct
from slideloom.llm.ftrl import sigmoid
from slideloom.llm.output_codes import decode, design_codewords
from slideloom.operators.bags import from_matrix
from slideloom.operators.ordering import limit_per_group
from slideloom.runtime import create_local_df, materialise, spread

UNDETERMINED = "und"
# At this limit, codewords have 100 bits, and each bit needs 1 MB of weights.
MAX_LANGUAGES = 1024

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, is_ambiguous boolean"
)
_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_SLICE_BYTES = 1 << 17
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# ASCII digits, punctuation and control characters carry little language signal, so treat them as word separators.
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling and optimiser settings for language identification.

    Up to `examples_per_language` distinct texts per language are sampled using `seed`, split into `n_shards` shards
    and trained on for `epochs` epochs, regardless of corpus size. The AdaGrad learning rate of a weight is
    `rate` / (`damping` + sqrt(n)), where n is the sum of its squared gradients in the current epoch.
    """

    examples_per_language: int = 4000
    n_shards: int = 8
    epochs: int = 3
    rate: float = 0.5
    damping: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.examples_per_language,
                self.n_shards,
                self.epochs,
                self.rate,
                self.damping,
            )
            <= 0
        ):
            raise ValueError("the sizes and rates of the training must be positive")


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages`, their `codewords`, `weights` by bucket and bit, and `accuracy` by language and bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    accuracy: np.ndarray


def train_language_model(
    docs: DataFrame, settings: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier that predicts `lang` from the full `text`. No other columns are read.

    Rows with a null `lang`, a null text or a text without letters are ignored. Rows are deduplicated, but a text
    labelled with two languages counts for both. If no usable rows remain, the model has no languages.
    """
    examples = _sample_per_language(docs, settings)
    lang_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    codewords = design_codewords(len(lang_counts), settings.seed)
    weights = np.zeros((1 << _BUCKET_BITS, codewords.shape[1]), np.float32)
    model = LanguageModel(
        tuple(lang_counts), codewords, weights, np.ones(codewords.shape)
    )
    if len(lang_counts) < 2:
        return model
    for epoch in range(settings.epochs):
        model = replace(
            model, weights=_train_epoch(examples, model, lang_counts, settings, epoch)
        )
    return replace(model, accuracy=_compute_bit_accuracy(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict the language of each row's full `text`, adding `lang_pred`, its `score` (0 to 1) and the `runner_up`.

    `is_ambiguous` is true if the top two scores differ by less than `min_score_gap`. Ties go to the language that
    sorts first. Null texts and texts without letters get "und" with score 0, as do all texts if the model has no
    languages. A very long text needs about 15 bytes of memory per input byte. All rows are kept, and empty input gives
    an empty result. Other columns pass through, except that those with the same name as an output column are replaced.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    codewords = model.codewords
    accuracy = model.accuracy

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        # Pad with two zero-probability dummy classes so that there is always a top class and a runner-up.
        labels = pa.array([*languages, None, None], pa.string())
        probs = np.zeros((len(texts), len(languages) + 2))
        is_valid = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        if is_valid.any():
            probs[is_valid, :-2] = decode(
                compute_bit_margins(texts, weights_bc.value)[is_valid],
                codewords,
                accuracy,
            )
        top_two = np.where(
            is_valid[:, None], np.argsort(-probs, kind="stable")[:, :2], len(languages)
        )
        best_prob, second_prob = np.take_along_axis(probs, top_two, 1).T
        best_lang, second_lang = (labels.take(indices) for indices in top_two.T)
        columns = (
            best_lang.fill_null(UNDETERMINED),
            best_prob,
            second_lang,
            best_prob - second_prob < min_score_gap,
        )
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "runner_up", "is_ambiguous"]
        )

    prediction = predict(sanitize_text()).alias("verdict")
    return docs.select(
        passthrough_struct(docs, predict.returnType.names), prediction
    ).select("row.*", "verdict.*")


def compute_bit_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the log odds that each codeword bit is +1, indexed by text and bit."""
    return np.array(
        [
            values @ weights.take(buckets, axis=0)
            for buckets, values in ngram_vectors(texts)
        ],
        float,
    )


def ngram_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse (buckets, values) vector per text, hashing the 1- to 4-byte n-grams of its lowercased words.

    Counts are log-scaled and L2-normalised, so neither text length nor a repeated line dominates the prediction.
    """
    for batch in slice_by_bytes(pa.record_batch({"text": texts}), "text", _SLICE_BYTES):
        keys, counts = _count_ngrams(batch["text"])
        buckets = (keys & (1 << _BUCKET_BITS) - 1).astype(np.intp)
        values = 1 + np.log(counts, dtype=np.float32)
        offsets = np.searchsorted(
            keys, np.arange(len(batch) + 1, dtype=keys.dtype) << _BUCKET_BITS
        )
        for start, end in pairwise(offsets.tolist()):
            row_values = values[start:end]
            yield buckets[start:end], row_values / np.sqrt(row_values @ row_values)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct bit-packed (row, bucket) keys and their counts. Long texts are counted in windows."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    data = _LETTER_BYTE_TABLE.take(data)
    keep_mask = (data != 0x20) | (np.roll(data, 1) != 0x20)
    keep_mask[offsets[:-1]] = True
    row_keys = (
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts) << _BUCKET_BITS))
        << _BUCKET_BITS
    )
    data, byte_row_keys = (
        data[keep_mask],
        np.repeat(row_keys, np.diff(offsets))[keep_mask],
    )

    def count_window(
        start: int, width: int = 8 * _SLICE_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = np.zeros(min(width, len(data) - start), np.uint32)
        ngram_keys = []
        for pos in range(start, start + _MAX_NGRAM_LENGTH):
            shifted = slice(pos, pos + width)
            ngrams = ngrams[: len(data[shifted])] << 8 | data[shifted]
            rows = byte_row_keys[start : start + len(ngrams)]
            ngram_keys.append(
                (rows | ngrams * _GOLDEN_RATIO >> 32 - _BUCKET_BITS)[
                    rows == byte_row_keys[shifted]
                ]
            )
        return np.unique(np.concatenate(ngram_keys), return_counts=True)

    windows = map(count_window, range(0, len(data), 8 * _SLICE_BYTES))
    keys, counts = next(windows)
    for window_keys, window_counts in windows:
        keys, inverse = np.unique(np.append(keys, window_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, window_counts))
    return keys, counts


def _sample_per_language(
    docs: DataFrame, settings: LanguageTrainingConfig
) -> DataFrame:
    """Return a sample stratified by language, with columns (lang, text, pick_no, shard).

    Each language is downsampled map-side, so at most about twice its sample size is shuffled.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL"
    )
    lang_counts = labelled.groupBy("lang").count()
    if len(count_rows := lang_counts.take(MAX_LANGUAGES + 1)) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    with_counts = labelled.join(
        F.broadcast(create_local_df(docs.sparkSession, count_rows, lang_counts.schema)),
        "lang",
    )
    # A hash modulo the language's row count approximates the row's rank in a random permutation of that language.
    ranked = with_counts.withColumn(
        "lot", F.pmod(F.xxhash64(F.lit(settings.seed), "text"), F.col("count"))
    )
    candidates = ranked.filter(
        (F.col("lot") < 2 * settings.examples_per_language)
        & F.col("text").rlike(r"\p{L}")
    )
    sampled = limit_per_group(
        candidates.drop("count").distinct(),
        ["lang"],
        "lot, text",
        settings.examples_per_language,
    )
    sharded = sampled.selectExpr(
        "lang", "text", "pick_no", f"pick_no % {settings.n_shards} AS shard"
    )
    return materialise(spread(sharded, "lang", "shard"), large_rows=True)


def _train_epoch(
    examples: DataFrame,
    model: LanguageModel,
    lang_counts: dict[str, int],
    settings: LanguageTrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Run one AdaGrad epoch per shard on all bits at once, starting from the model's weights, and average the results."""
    weights_bc = examples.sparkSession.sparkContext.broadcast(model.weights)
    targets = dict(zip(model.languages, model.codewords > 0, strict=True))
    class_weights = {
        lang: (max(lang_counts.values()) / count) ** 0.5
        for lang, count in lang_counts.items()
    }

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = weights_bc.value.copy()
        grad_sq_sums = np.zeros_like(weights_bc.value)
        n_texts = 0
        for batch in batches:
            n_texts += len(batch)
            for lang, (buckets, values) in zip(
                batch["lang"].to_pylist(), ngram_vectors(batch["text"]), strict=True
            ):
                active_weights = weights.take(buckets, axis=0)
                gradient = np.outer(
                    values,
                    class_weights[lang]
                    * (sigmoid(values @ active_weights) - targets[lang]),
                )
                grad_sq_sums[buckets] = active_sums = (
                    grad_sq_sums.take(buckets, axis=0) + gradient**2
                )
                weights[buckets] = active_weights - settings.rate * gradient / (
                    settings.damping + np.sqrt(active_sums)
                )
        for bit, bit_weights in enumerate(weights.T if n_texts else ()):
            yield pa.record_batch(
                {"bit": [bit], "n_texts": [n_texts], "weights": [bit_weights.tobytes()]}
            )

    def average_weights(group: pa.Table) -> pa.Table:
        group = group.sort_by("weights")
        vectors = [
            np.frombuffer(buffer, np.float32) for buffer in group["weights"].to_pylist()
        ]
        mean = np.average(vectors, axis=0, weights=group["n_texts"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"bit": group["bit"][:1], "weights": [mean.tobytes()]})

    sort_key = F.xxhash64(F.lit(settings.seed), F.lit(epoch), "lang", "pick_no")
    shards = (
        examples.repartitionById(settings.n_shards, "shard")
        .sortWithinPartitions(sort_key)
        .select("lang", "text")
    )
    shard_weights = shards.mapInArrow(
        fit_shard, "bit long, n_texts long, weights binary"
    )
    means = sorted(
        shard_weights.groupBy("bit")
        .applyInArrow(average_weights, "bit long, weights binary")
        .collect()
    )
    weights_bc.destroy()
    return np.column_stack([np.frombuffer(weights, np.float32) for _, weights in means])


def _margins_column(weights_bc: Broadcast) -> Column:
    @F.arrow_udf("array<double>")
    def compute_margins(texts: pa.Array) -> pa.Array:
        return from_matrix(compute_bit_margins(texts, weights_bc.value))

    return compute_margins("text")


def _compute_bit_accuracy(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the accuracy of each bit's classifier on each language's examples, with Laplace smoothing."""
    weights_bc = examples.sparkSession.sparkContext.broadcast(model.weights)
    margins = examples.select(
        "lang", F.posexplode_outer(_margins_column(weights_bc)).alias("bit", "margin")
    )
    rates = sorted(
        margins.groupBy("lang", "bit")
        .agg(F.expr("(count_if(margin > 0) + 1) / (count(*) + 2)"))
        .collect()
    )
    weights_bc.destroy()
    positive_rates = np.reshape([rate for _, _, rate in rates], model.codewords.shape)
    return np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
