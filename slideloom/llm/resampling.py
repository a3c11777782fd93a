"""Importance resampling of a corpus towards a target (Xie et al., "Data selection for language models", 2023).

Each text is scanned once: separators are collapsed to single spaces, an overlapping regex search extracts every word
n-gram, and each n-gram is hashed to a bucket with CRC32. Only the per-bucket counts of each document are materialised,
so both the corpus distribution and the document weights can be computed without a second scan. No text is shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.llm.batches import (
    slice_by_bytes,
    map_slices,
    get_bytes_and_offsets,
    sanitize_text,
)
from slideloom.llm.frames import passthrough_struct
from slideloom.runtime import create_local_df, materialise, run_concurrently

# Capped because one value per bucket is collected to the driver and shipped to the tasks.
MAX_BUCKETS = 1 << 22

# Keep ASCII alphanumerics (lowercased) and non-ASCII bytes; map every other byte to a space.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SPACES = regex.compile(rb"  +")


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling settings.

    Features are n-grams of 1 to `max_words` words, hashed into `n_buckets` buckets. Of the documents with at least
    `min_words` words, `percent` percent are sampled, deterministically for a given `seed`.
    """

    max_words: int = 2
    n_buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if (
            self.max_words < 1
            or not 0 < self.n_buckets <= MAX_BUCKETS
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"choose at least one word, 1 to {MAX_BUCKETS} buckets, and 0 to 100 percent"
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")


def resample_by_importance(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Sample documents without replacement, favouring those whose full `text` resembles the texts in `target`.

    Returns one row per input row with `doc_id`, `n_words`, `n_features`, `weight` (the floored mean of its features'
    `bucket_log_ratios`), `score` (the weight plus Gumbel noise, both scaled by 1000) and `rank` (1-based, or null if
    not sampled). The noise is derived from a hash of the id, so the sample is reproducible across clusters and retries.

    A null or empty text has no features and weight 0. A very long text needs about ten times its size in memory. Ties
    are broken by ascending id, nulls first; duplicate rows are counted and ranked individually. With an empty target,
    documents with rare features are preferred. Other columns are ignored, and empty input gives an empty result.
    """
    feature_counts = materialise(
        count_features(docs.select("doc_id", "text"), settings)
    )
    target_counts, corpus_counts = run_concurrently(
        docs.sparkSession,
        lambda: sum_bucket_counts(
            count_features(target.select("text"), settings), settings
        ),
        lambda: sum_bucket_counts(feature_counts, settings),
    )
    weighted = _compute_importance_weights(
        feature_counts, bucket_log_ratios(target_counts, corpus_counts), settings
    )
    scored = materialise(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(settings.seed))
    )
    return _rank_top_percent(
        scored, F.col("n_words") >= settings.min_words, settings.percent
    )


def select_sampled_documents(docs: DataFrame, ranked_docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id was sampled by `resample_by_importance`.

    Each row gets the lowest `rank` for its id, replacing any existing `rank` column.
    """
    ranks = (
        ranked_docs.filter("rank IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("rank").alias("rank"))
    )
    return (
        docs.select(passthrough_struct(docs, ["rank"]), "doc_id")
        .join(materialise(ranks), "doc_id")
        .select("row.*", "rank")
    )


def count_features(
    texts: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Replace `text` with `n_words`, `n_features`, and the distinct `buckets` and their `counts` as packed arrays."""
    # The lookarounds restrict matches to whole words; overlapped matching lets an n-gram start inside the previous one.
    ngram_regexes = [
        rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * n_extra + rb"(?![^ ])"
        for n_extra in range(settings.max_words)
    ]

    def extract_features(batch: pa.RecordBatch) -> dict:
        patterns = [regex.compile(ngram_regex) for ngram_regex in ngram_regexes]
        records = []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            words = _SPACES.sub(
                b" ", text.translate(_WORD_BYTE_TABLE), concurrent=False
            ).strip(b" ")
            matches = chain.from_iterable(
                pattern.finditer(words, overlapped=True, concurrent=False)
                for pattern in patterns
            )
            checksums = np.fromiter(
                map(zlib.crc32, map(regex.Match.group, matches)), np.uint32
            )
            buckets, counts = np.unique(
                checksums % settings.n_buckets, return_counts=True
            )
            packed = (
                buckets.astype(settings.bucket_type).tobytes(),
                counts.astype("<u4").tobytes(),
            )
            records.append((words.count(b" ") + bool(words), len(checksums), *packed))
        return dict(
            zip(
                ("n_words", "n_features", "buckets", "counts"),
                zip(*records, strict=True),
                strict=True,
            )
        )

    passthrough_cols = texts.drop("text").columns
    schema = "n_words long, n_features long, buckets binary, counts binary"
    return map_slices(
        texts.select(*passthrough_cols, sanitize_text()),
        extract_features,
        schema,
        passthrough_cols,
    )


def sum_bucket_counts(
    feature_counts: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Sum the output of `count_features` by bucket. Each task pre-aggregates to at most one row per bucket."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(settings.n_buckets, np.int64)
        for batch_slice in chain.from_iterable(
            slice_by_bytes(batch, "counts") for batch in batches
        ):
            buckets, counts, _ = _unpack_features(batch_slice, settings)
            np.add.at(sums, buckets, counts)
        yield pa.record_batch({"bucket": np.flatnonzero(sums), "n": sums[sums > 0]})

    partial_sums = feature_counts.select("buckets", "counts").mapInArrow(
        sum_partition, "bucket long, n long"
    )
    buckets, sums = partial_sums.groupBy("bucket").sum("n").toArrow().columns
    totals = np.zeros(settings.n_buckets, np.int64)
    totals[buckets.to_numpy()] = sums.to_numpy()
    return totals


def bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, add-one smoothed, scaled by 1000 and floored."""
    smoothed_target = target_counts + 1
    smoothed_corpus = corpus_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()])


def _unpack_features(
    batch: pa.RecordBatch, settings: ResamplingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's flattened buckets and counts, and each row's offsets into them."""
    (buckets, _), (counts, offsets) = get_bytes_and_offsets(
        batch["buckets"]
    ), get_bytes_and_offsets(batch["counts"])
    return (
        buckets.view(settings.bucket_type),
        counts.view("<u4").astype(np.int64),
        offsets // 4,
    )


def _compute_importance_weights(
    feature_counts: DataFrame, log_ratios: np.ndarray, settings: ResamplingConfig
) -> DataFrame:
    def compute_weights(batch: pa.RecordBatch) -> dict:
        buckets, counts, offsets = _unpack_features(batch, settings)
        sums = np.diff(np.append(0, np.cumsum(log_ratios[buckets] * counts))[offsets])
        return {"weight": sums // np.maximum(batch["n_features"].to_numpy(), 1)}

    return map_slices(
        feature_counts,
        compute_weights,
        "weight long",
        ["doc_id", "n_words", "n_features"],
        sized_by="counts",
    )


def _rank_top_percent(
    scored: DataFrame, is_eligible: Column, percent: int
) -> DataFrame:
    """Add a `rank` to the top `percent` percent of eligible rows by score; other rows get null.

    Scores are logarithms of 64-bit numbers scaled by 1000, so their histogram has fewer than 120,000 entries. It gives
    the rank offset of each score, so rows only need sorting within a score. The noise spreads even identical texts
    over thousands of scores, which limits window partition skew.
    """
    histogram = sorted(
        scored.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    *n_above, total = accumulate((n for _, n in histogram), initial=0)
    n_sampled = total * percent // 100
    top_scores = [
        (score, offset)
        for (score, _), offset in zip(histogram, n_above, strict=True)
        if offset < n_sampled
    ]
    offsets = F.broadcast(
        create_local_df(scored.sparkSession, top_scores, "own_score long, n_above long")
    )
    with_offsets = scored.join(
        offsets, is_eligible & (F.col("score") == F.col("own_score")), "left"
    )
    rank_expr = "n_above + row_number() OVER (PARTITION BY score ORDER BY doc_id, n_words) AS rank"
    ranked = with_offsets.filter("n_above IS NOT NULL").selectExpr("*", rank_expr)
    all_rows = ranked.unionByName(
        with_offsets.filter("n_above IS NULL"), allowMissingColumns=True
    )
    return all_rows.selectExpr(
        *scored.columns, f"if(rank <= {n_sampled}, rank, NULL) AS rank"
    )


def _gumbel_noise(seed: int) -> Column:
    hash_prefix = F.substring(
        F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256),
        1,
        8,
    )
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))
