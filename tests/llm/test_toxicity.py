"""Tests that the toxicity classifier follows the FTRL update rule and classifies held-out texts correctly."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slideloom.llm.ftrl import FtrlOptimizer
from slideloom.llm.hashed_features import extract_hashed_features
from slideloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from slideloom.runtime import create_local_df
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text

# Insults made up for the test.
INSULTS = ["grumbleface", "Nitwhisker!", "dölpnose", "blatherskull"]


def insert_words(text, words, seed):
    rng, tokens = random.Random(seed), text.split()
    for word in rng.choices(words, k=3 + len(tokens) // 50):
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def test_two_ftrl_steps_match_update_formula():
    example = (np.array([0, 1]), np.array([2.0, 0.1]))
    weights, bias = FtrlOptimizer(alpha=0.5, beta=1, l1=0.2, l2=1, epochs=2).fit(
        [example], np.ones(1), np.ones(1), 2
    )
    # The first step has error -0.5, giving z = -1 and n = 1 for the feature, and z = -0.5 and n = 0.25 for the bias.
    weight = (1 - 0.2) / (2 / 0.5 + 1)
    first_bias = 0.5 / (1.5 / 0.5 + 1)
    gradient = 2 * (1 / (1 + math.exp(-2 * weight - first_bias)) - 1)
    sqrt_n = math.sqrt(1 + gradient**2)
    z = -1 + gradient - (sqrt_n - 1) / 0.5 * weight
    assert weights == pytest.approx([(-z - 0.2) / ((1 + sqrt_n) / 0.5 + 1), 0])
    assert bias > first_bias


def test_features_ignore_case_punctuation_and_adjacent_rows():
    texts = pa.array(["é b c d", "", "É, (b) “c” d!", "abcde abcde"])
    rows, features, values = extract_hashed_features(texts)
    # Rows 0 and 2 have four words and 3 + 2 + 1 pairs; row 3 has one word, two stems and one pair.
    assert np.bincount(rows).tolist() == [10, 0, 10, 4]
    assert features[rows == 0].tolist() == features[rows == 2].tolist()
    assert sorted(values[rows == 3] ** 2 * 102 / 300) == pytest.approx([1, 2, 2, 2])


@pytest.mark.parametrize(
    "settings", [TrainingConfig(), TrainingConfig(max_examples=300, slice_bytes=8000)]
)
def test_held_out_accuracy(spark, settings):
    texts = [generate_text(40 + n % 90, n) for n in range(700)]
    rows = [
        (n, insert_words(text, INSULTS, n) if n % 7 == 0 else text)
        for n, text in enumerate(texts)
    ]
    rows += [
        (700, insert_words(generate_text(20_000, 1), INSULTS, 1)),
        (701, generate_text(20_000, 2)),
    ]
    labels = make_labels_df(
        spark,
        [(n, int(n % 7 == 0)) for n in range(500)]
        + [(0, 0), (None, 1), (600, None), (601, 5)],
    )
    docs = documents(spark, rows, ["toxic", "shard"])
    model = train_toxicity(docs, labels, settings)
    assert 0 < len(model.features) <= 60
    flagged_df = score_toxicity(docs.filter("doc_id >= 500"), model).filter(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(504, 701, 7)
    )


def train_reference_model(texts, labels, ftrl=FtrlOptimizer()):
    """Train an unvectorised FTRL model and return its weights by feature, with the bias under the key None."""
    hashed = (extract_hashed_features(pa.array([text])) for text in texts)
    examples = [
        dict(zip(features.tolist(), values.tolist(), strict=True))
        for _, features, values in hashed
    ]
    counts = [
        Counter(
            f
            for i, example in enumerate(examples)
            if labels[i] == label
            for f in example
        )
        for label in (0, 1)
    ]
    priors = [
        (counter.total() + 1) / (counts[0].total() + counts[1].total() + 2)
        for counter in counts
    ]
    scales = {None: 1}
    for feature, n in (counts[0] + counts[1]).items():
        log_ratio = math.log(counts[1][feature] / priors[1] + 10) - math.log(
            counts[0][feature] / priors[0] + 10
        )
        scale = max(log_ratio, -log_ratio / 4) / (4 if feature >> 31 else 1)
        if n > 1 and scale * abs(counts[1][feature] - priors[1] * n) >= ftrl.l1 / 2:
            scales[feature] = scale

    def get_weight(f):
        return -math.copysign(max(abs(z[f]) - (f is not None) * ftrl.l1, 0), z[f]) / (
            1 + sum_sq[f] ** 0.5 + ftrl.l2
        )

    z = Counter()
    sum_sq = Counter()
    rng = np.random.default_rng(ftrl.seed)
    for i in (i for _ in range(ftrl.epochs) for i in rng.permutation(len(texts))):
        values = {
            f: value * scales[f]
            for f, value in (examples[i] | {None: 1}).items()
            if f in scales
        }
        error = (
            1
            / (1 + math.exp(-sum(get_weight(f) * value for f, value in values.items())))
            - labels[i]
        )
        for f, value in values.items():
            gradient = (
                math.sqrt(max(map(labels.count, (0, 1))) / labels.count(labels[i]))
                * error
                * value
            )
            z[f] += gradient - (
                math.sqrt(sum_sq[f] + gradient**2) - math.sqrt(sum_sq[f])
            ) * get_weight(f)
            sum_sq[f] += gradient**2
    return {f: get_weight(f) * scale for f, scale in scales.items() if get_weight(f)}


@pytest.mark.parametrize("slice_bytes", [1 << 21, 2000])
def test_model_matches_reference_ftrl_regardless_of_slice_size(spark, slice_bytes):
    labels = [int(n % 5 == 0) for n in range(150)]
    texts = [
        (
            insert_words(generate_text(50, n), INSULTS, n)
            if label
            else generate_text(50, n)
        )
        for n, label in enumerate(labels)
    ]
    settings = TrainingConfig(slice_bytes=slice_bytes)
    expected = train_reference_model(texts, labels)
    model = train_toxicity(
        documents(spark, list(enumerate(texts))),
        make_labels_df(spark, enumerate(labels)),
        settings,
    )
    actual = dict(zip(model.features.tolist(), model.weights, strict=True)) | {
        None: model.bias
    }
    assert actual == pytest.approx(expected, abs=1e-5)
    assert (
        model.score(
            pa.array(
                [
                    f"{texts[1] * 9000} {insert_words(generate_text(20_000, 1), INSULTS, 1) * 40}"
                ]
            )
        )
        > 0.5
    )


def test_learns_rare_term_seen_at_most_once_per_slice(spark):
    rare_doc_ids = range(1, 1200, 120)
    # The rare insult is made up for the test.
    insults = {n: INSULTS for n in range(0, 1200, 7)} | dict.fromkeys(
        rare_doc_ids, ["zorkwit"]
    )
    rows = [
        (
            n,
            (
                insert_words(generate_text(60, n), insults[n], n)
                if n in insults
                else generate_text(60, n)
            ),
        )
        for n in range(1200)
    ]
    settings = TrainingConfig(slice_bytes=1)
    labels = make_labels_df(spark, [(n, int(n in insults)) for n, _ in rows])
    model = train_toxicity(documents(spark, rows), labels, settings)
    clean_texts = [generate_text(60, n) for n in range(2000, 2020)]
    assert (
        model.score(
            pa.array([insert_words(text, ["zorkwit"], 0) for text in clean_texts])
        ).min()
        >= 0.5
    )
    assert model.score(pa.array(clean_texts)).max() < 0.5


def test_learns_word_order_from_skip_grams(spark):
    # Both classes have the same words; only "you ... fool" with one word between is toxic.
    phrases = ["fool {} you", "you {} fool"]
    rows = [
        (
            n,
            f"{generate_text(10, n)} {phrases[n % 2].format(f'x{n}')} {generate_text(10, -n)}",
        )
        for n in range(600)
    ]
    docs = documents(spark, rows)
    model = train_toxicity(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(500)])
    )
    non_toxic_df = drop_toxic(docs.filter("doc_id >= 500"), model)
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == list(
        range(500, 600, 2)
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0)], [(n, 0) for n in range(30)], [(n, int(n == 12)) for n in range(30)]],
)
def test_handles_edge_case_rows_and_few_labels(spark, labels):
    docs = documents(spark, make_edge_case_rows(), ["Score", "row"])
    scored_df = score_toxicity(
        docs, train_toxicity(docs, make_labels_df(spark, labels))
    )
    assert scored_df.columns == ["doc_id", "text", "row", "score", "predicted"]
    rows = scored_df.collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert not any(row.predicted for row in rows if not row.text)


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity(docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
