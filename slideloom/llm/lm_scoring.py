"""Score documents by their marginal likelihood under a unigram subword model.

A document's probability is the sum over all its segmentations into pieces. No piece crosses a word boundary, so the
sum factorises by word, and each distinct word in the corpus only needs to be scored once.
Scores for a bounded number of the most frequent words are broadcast. The remaining words are joined to their
documents, and none of them is frequent enough to skew the join.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.llm.batches import map_slices, split_words, sanitize_text
from slideloom.llm.lattice import Lattice, UnigramModel
from slideloom.runtime import materialise

# After scoring, longer words are keyed by a space plus their SHA-256 digest, so any word is small enough to broadcast.
_MAX_UNHASHED_WORD_BYTES = 48
_LATTICE_BYTES = 1 << 17
_SUM_COLUMNS = ["n_known", "base_score", "score"]


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for adapting a vocabulary and scoring documents with it.

    In each of the `em_steps` expectation-maximisation (EM) steps, the vocabulary's weights act as a prior worth
    `prior_strength` pseudo-counts. With zero steps they are used unchanged. `smoothing` is added to each count in the
    word-level baseline. `common_words` caps the number of broadcast words and does not affect the result.
    """

    em_steps: int = 2
    prior_strength: float = 10_000.0
    smoothing: float = 0.1
    common_words: int = 1 << 18


def score_documents(
    docs: DataFrame,
    vocabulary: UnigramModel,
    held_out: Column,
    settings: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full `text` of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10 probabilities: `score`
    from the subword lattice and `base_score`, a baseline from smoothed whole-token counts.

    A null text is treated as empty and has only the end-of-text token. Very long texts, even without whitespace, are
    scored exactly, using a few times their size in memory. Rows where `held_out` is null are held out. Rows with null
    or duplicate IDs are trained on and scored normally, with one output row each. If there are no training rows, the
    vocabulary's original weights apply. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), sanitize_text()
    )
    word_counts = materialise(_count_words(texts))
    n_train_docs = texts.filter("NOT held_out").count()
    model = _fit_unigram_model(
        vocabulary, word_counts.filter("n_train > 0"), n_train_docs, settings
    )

    n_words, n_distinct = word_counts.agg(
        F.expr("coalesce(sum(n_train), 0)"), F.expr("count_if(n_train > 0)")
    ).first()
    train_tokens = n_words + n_train_docs
    smoothed_total = train_tokens + settings.smoothing * (
        n_distinct + (n_train_docs > 0) + 1
    )
    word_scores = materialise(
        _score_words(word_counts, model, settings.smoothing, smoothed_total)
    )
    doc_scores = _sum_word_scores(
        texts, word_scores, _is_common(word_scores, settings.common_words)
    )
    return doc_scores.select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_train_docs > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("base_score")
            + math.log10((n_train_docs + settings.smoothing) / smoothed_total)
        ).alias("base_score"),
        (F.col("score") + float(model.log_p[0]) / math.log(10)).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct `word` in all texts and in the training texts."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, row_indices = split_words(pc.ascii_lower(batch["text"]))
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[row_indices]
        n_train = np.bincount(word_ids[is_train], minlength=len(encoded.dictionary))
        return {
            "word": encoded.dictionary,
            "n_all": np.bincount(word_ids),
            "n_train": n_train,
        }

    partial_counts = map_slices(
        texts.drop("doc_id"), count_batch, "word string, n_all long, n_train long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _fit_unigram_model(
    vocabulary: UnigramModel, words: DataFrame, n_docs: int, settings: ScoringConfig
) -> UnigramModel:
    model = vocabulary
    for _ in range(settings.em_steps):
        counts = _expected_counts(model, words)
        counts[0] = n_docs
        model = vocabulary.adapted(counts, settings.prior_strength)
    return model


def _expected_counts(model: UnigramModel, words: DataFrame) -> np.ndarray:
    """Return each piece's expected count over the training words. Only one sum per piece is collected to the driver."""

    def run_e_step(batch: pa.RecordBatch) -> dict:
        batch_counts = Lattice(model, batch["word"]).expected_counts(
            batch["n_train"].to_numpy()
        )
        return {
            "node": np.flatnonzero(batch_counts),
            "uses": batch_counts[batch_counts != 0],
        }

    partial_counts = map_slices(
        words,
        run_e_step,
        "node long, uses double",
        sized_by="word",
        max_bytes=_LATTICE_BYTES,
    )
    totals = partial_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(model.log_p))
    counts[totals["node"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _score_words(
    words: DataFrame, model: UnigramModel, smoothing: float, smoothed_total: float
) -> DataFrame:
    """Compute what one occurrence of each word contributes to a document's totals."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"score": Lattice(model, batch["word"]).log_likelihoods() / math.log(10)}

    scored = map_slices(
        words,
        score_batch,
        "score double",
        keep=words.columns,
        sized_by="word",
        max_bytes=_LATTICE_BYTES,
    )
    base_score = F.log10((F.col("n_train") + smoothing) / smoothed_total).alias(
        "base_score"
    )
    word_key = F.expr(
        f"if(octet_length(word) > {_MAX_UNHASHED_WORD_BYTES}, concat(' ', sha2(word, 256)), word) AS word"
    )
    return scored.select(
        word_key,
        "n_all",
        F.expr("tinyint(n_train > 0) AS n_known"),
        base_score,
        "score",
    )


def _is_common(words: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most `limit` of the most frequent words, using a histogram to pick the cutoff."""
    n_words = 0
    bucket_col = F.floor(8 * F.log2("n_all"))
    for bucket, count in sorted(
        words.groupBy(bucket_col).count().collect(), reverse=True
    ):
        n_words += count
        if n_words > limit:
            return bucket_col > bucket
    return F.lit(True)


def _hash_long_words(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.binary_length(words), _MAX_UNHASHED_WORD_BYTES)
    digests = [
        f" {hashlib.sha256(word.as_buffer()).hexdigest()}"
        for word in words.filter(is_long)
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _sum_word_scores(
    texts: DataFrame, words: DataFrame, is_common: Column
) -> DataFrame:
    common_bc = texts.sparkSession.sparkContext.broadcast(
        words.filter(is_common).select("word", *_SUM_COLUMNS).toArrow()
    )

    def sum_common_scores(batch: pa.RecordBatch) -> dict:
        tokens, row_indices = split_words(pc.ascii_lower(batch["text"]))
        tokens = _hash_long_words(tokens)
        word_ids = pc.index_in(tokens, common_bc.value["word"]).fill_null(-1).to_numpy()
        is_rare = word_ids < 0
        word_ids, common_rows = word_ids[~is_rare], row_indices[~is_rare]
        sums = {
            name: np.bincount(
                common_rows, common_bc.value[name].to_numpy()[word_ids], batch.num_rows
            )
            for name in _SUM_COLUMNS
        }
        rare_offsets = np.searchsorted(
            row_indices[is_rare], np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        rare_words = pa.ListArray.from_arrays(rare_offsets, tokens.filter(is_rare))
        return sums | {
            "n_words": np.bincount(row_indices, minlength=batch.num_rows),
            "rare_words": rare_words,
        }

    schema = "n_words long, n_known double, base_score double, score double, rare_words array<string>"
    partial_sums = map_slices(
        texts, sum_common_scores, schema, keep=["doc_id", "held_out"]
    )
    # `doc_id` may not be unique, so join on a surrogate key. Materialise it so that recomputation cannot change it.
    keyed_docs = materialise(
        partial_sums.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_scores = keyed_docs.select(
        "row_no", F.explode("rare_words").alias("word")
    ).join(words.filter(~is_common), "word")
    rare_sums = rare_scores.groupBy("row_no").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return keyed_docs.join(rare_sums, "row_no", "left").withColumns(totals)
