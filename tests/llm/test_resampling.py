"""Tests for importance resampling against a direct Python implementation of its definition."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from slideloom.llm.resampling import (
    ResamplingConfig,
    select_sampled_documents,
    resample_by_importance,
)
from slideloom.runtime import create_local_df
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text


def reference_resample(rows, target_texts, settings=ResamplingConfig()):
    """Return [doc_id, n_words, n_features, weight, score, rank] for each row."""

    def split_words(text):
        lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def hash_ngrams(text):
        words = split_words(text)
        sizes = range(1, settings.max_words + 1)
        ngrams = (
            " ".join(words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(ngram.encode()) % settings.n_buckets for ngram in ngrams]

    buckets_by_row = [hash_ngrams(text) for _, text in rows]
    corpus_counts = Counter(b for buckets in buckets_by_row for b in buckets)
    target_counts = Counter(b for text in target_texts for b in hash_ngrams(text))
    n_corpus = corpus_counts.total() + settings.n_buckets
    n_target = target_counts.total() + settings.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_corpus / ((corpus_counts[b] + 1) * n_target)
            )
        )
        for b in corpus_counts
    }
    scored_rows = []
    for (doc_id, text), buckets in zip(rows, buckets_by_row, strict=True):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append(
            [
                doc_id,
                len(split_words(text)),
                len(buckets),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible_rows = [row for row in scored_rows if row[1] >= settings.min_words]
    eligible_rows.sort(key=lambda row: (-row[4], row[0] is not None, row[0], row[1]))
    for rank, row in enumerate(
        eligible_rows[: len(eligible_rows) * settings.percent // 100], start=1
    ):
        row[5] = rank
    return scored_rows


def make_text_df(spark, texts):
    return create_local_df(spark, [(text,) for text in texts], "text string")


@pytest.mark.parametrize(
    "settings",
    [
        ResamplingConfig(),
        ResamplingConfig(3, 70_000, min_words=0, percent=100, seed=1),
        ResamplingConfig(1, 7, min_words=3, percent=50),
    ],
)
def test_matches_reference_on_edge_case_rows(spark, settings):
    rows = make_edge_case_rows(60)
    target_texts = [generate_text(80, 500), None, "", "ka-LO ka_lo Ünï İstanbul"]
    docs_df = documents(spark, rows, clashing=["score", "rank", "buckets", "position"])
    result_df = resample_by_importance(
        docs_df, make_text_df(spark, target_texts), settings
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_resample(rows, target_texts, settings)
    )


def test_scores_multi_megabyte_texts_without_truncation(spark):
    rows = [
        (1, generate_text(300_000, 1)),
        (2, "x" * 3_000_000),
        (3, "-" * 3_000_000 + "ka lo"),
    ]
    result_df = resample_by_importance(
        documents(spark, rows), make_text_df(spark, ["ka lo"])
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_resample(rows, ["ka lo"])
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [(doc_id, "the same text") for doc_id in range(3000)]
    settings = ResamplingConfig(min_words=1)
    actual = resample_by_importance(
        documents(spark, rows), make_text_df(spark, []), settings
    ).collect()
    assert len({row.score for row in actual if row.rank}) < 750
    assert sort_rows(actual) == sort_rows(reference_resample(rows, [], settings))


def test_sample_favours_target_distribution(spark):
    def to_word_lengths(text):
        return " ".join(str(len(word)) for word in text.split())

    rows = [
        (
            n,
            (
                to_word_lengths(generate_text(50, n))
                if n % 4 == 0
                else generate_text(50, n)
            ),
        )
        for n in range(400)
    ]
    docs_df = documents(spark, rows, clashing=["rank", "row"])
    sampled_df = select_sampled_documents(
        docs_df,
        resample_by_importance(
            docs_df, make_text_df(spark, [to_word_lengths(generate_text(200_000, 999))])
        ),
    )
    assert sampled_df.columns == ["doc_id", "text", "row", "rank"]
    sampled_rows = sampled_df.collect()
    assert sorted(row.rank for row in sampled_rows) == list(range(1, 101))
    assert all(row.text == rows[row.doc_id][1] for row in sampled_rows)
    assert sum(row.doc_id % 4 == 0 for row in sampled_rows) > 75


def test_empty_input_returns_no_rows(spark):
    assert (
        resample_by_importance(
            documents(spark, []), make_text_df(spark, ["ka lo"])
        ).collect()
        == []
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="buckets"):
        ResamplingConfig(n_buckets=0)
