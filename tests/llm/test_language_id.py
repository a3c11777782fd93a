"""Test language identification: error-correcting output codes, features and held-out accuracy on synthetic languages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slideloom.llm import language_id
from slideloom.llm.language_files import load_language_model, save_language_model
from slideloom.llm.language_id import (
    LanguageTrainingConfig,
    identify_languages,
    ngram_vectors,
    train_language_model,
)
from slideloom.llm.output_codes import decode, design_codewords, least_distance
from slideloom.runtime import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)

ALPHABETS = ["abdeiklmnorstu"] * 7 + ["абвеиклмнорст", "あいかきさしたなのは日本語"]


def generate_language_text(language, n_words, seed):
    """Generate text in a synthetic language. Seven languages share an alphabet and differ only in their syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language}/{seed}")
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language], k=language_rng.randint(2, 3)))
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string").repartition(3)


def make_training_rows():
    """Build an imbalanced training set in which the first language is the majority class."""
    return [
        (f"l{n}", generate_language_text(n, 30, seed))
        for n in range(len(ALPHABETS))
        for seed in range(400 if n == 0 else 25)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, make_training_rows()))


@pytest.mark.parametrize("n_classes", [2, 3, 4, 5, 6, 9, 40, 200])
def test_codewords_have_distinct_splits_and_large_hamming_distance(n_classes):
    codewords = design_codewords(n_classes)
    splits = {tuple(bit * bit[0]) for bit in codewords.T}
    assert len(splits) == codewords.shape[1] and all(
        len(set(split)) == 2 for split in splits
    )
    assert least_distance(codewords) == min(
        (a != b).sum() for a, b in combinations(codewords, 2)
    )
    assert least_distance(codewords) >= codewords.shape[1] / 4


def test_decode_corrects_bit_errors():
    codewords = design_codewords(20)
    rng = np.random.default_rng(0)
    margins = 3.0 * codewords
    for row_margins in margins:
        row_margins[
            rng.choice(
                len(row_margins), (least_distance(codewords) - 1) // 2, replace=False
            )
        ] *= -1
    assert decode(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == list(range(20))


def test_decode_weights_losses_by_bit_accuracy():
    codewords = design_codewords(5)
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 2, (200, 15))
    accuracy = rng.uniform(0.05, 1, codewords.shape)

    def weighted_loss(row_margins, n):
        losses = [
            math.log1p(math.exp(-bit * margin))
            for bit, margin in zip(codewords[n], row_margins, strict=True)
        ]
        return np.average(losses, weights=accuracy[n])

    expected = [
        min(range(5), key=lambda n: weighted_loss(row_margins, n))
        for row_margins in margins
    ]
    assert decode(margins, codewords, accuracy).argmax(axis=1).tolist() == expected
    assert (
        decode(margins, codewords, np.ones(codewords.shape)).argmax(axis=1).tolist()
        != expected
    )


def test_vectors_count_all_ngrams_in_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS if "İ" not in (text or "")] + [
        generate_text(250_000, 1) + " Ÿqzx",
        "end",
    ]
    for text, (buckets, values) in zip(
        texts, ngram_vectors(pa.array(texts)), strict=True
    ):
        data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        counts = Counter()
        for ngram, n in Counter(
            data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)
        ).items():
            counts[int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 14] += n
        expected = np.array([1 + math.log(counts[bucket]) for bucket in sorted(counts)])
        assert buckets.tolist() == sorted(counts)
        assert values == pytest.approx(expected / np.linalg.norm(expected), rel=1e-4)


def test_held_out_texts_are_classified_correctly(spark, model):
    rows = [
        (f"l{n}", generate_language_text(n, 12, seed))
        for n in range(len(ALPHABETS))
        for seed in range(1000, 1040)
    ]
    predictions = identify_languages(make_labelled_df(spark, rows), model).collect()
    correct_counts = Counter(
        row.lang for row in predictions if row.lang_pred == row.lang
    )
    assert len(correct_counts) == len(ALPHABETS) and min(correct_counts.values()) >= 39
    assert sum(row.is_ambiguous for row in predictions) < 0.1 * len(rows)
    assert model.accuracy.min() > 0.9


def test_mixed_language_text_is_flagged_as_ambiguous(spark, model):
    mixed_rows = [
        (
            n,
            f"{generate_language_text(2, 4 * n, 2000)} {generate_language_text(5, 400 - 4 * n, 2000)}",
        )
        for n in range(101)
    ]
    predictions = sorted(
        identify_languages(documents(spark, mixed_rows), model).collect()
    )
    assert [
        (row.lang_pred, row.is_ambiguous) for row in (predictions[0], predictions[-1])
    ] == [("l5", False), ("l2", False)]
    ambiguous_rows = [row for row in predictions if row.is_ambiguous]
    assert ambiguous_rows and all(
        {row.lang_pred, row.runner_up} == {"l2", "l5"} for row in ambiguous_rows
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_language_text(1, 30, 3000)} {'0123456789 ' * 300_000} {generate_language_text(7, 3000, 3000)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "l7"
    )


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rows = [*make_edge_case_rows(), (90, "123 ... 😀 ²")]
    predictions = identify_languages(
        documents(spark, rows, clashing=["score", "verdict", "row"]), model
    )
    assert predictions.columns == [
        "doc_id",
        "text",
        "verdict",
        "row",
        "lang_pred",
        "score",
        "runner_up",
        "is_ambiguous",
    ]
    assert len(predictions := predictions.collect()) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert row[-4:] == ("und", 0, None, True)


def test_training_ignores_row_order_partitioning_and_invalid_rows(spark, model):
    invalid_rows = [
        (None, generate_language_text(1, 30, 0)),
        ("silent", None),
        ("silent", "1 2 3"),
    ]
    retrained = train_language_model(
        make_labelled_df(
            spark, [*invalid_rows, *reversed(make_training_rows())]
        ).repartition(5)
    )
    assert retrained.languages == model.languages and np.array_equal(
        retrained.weights, model.weights
    )


def test_sample_is_deduplicated_and_capped_per_language(spark):
    rows = [*make_training_rows(), *[("l1", "the same text")] * 5]
    for limit, expected_l0, expected_l1 in ((20, 20, 20), (100, 100, 26)):
        sample_df = language_id._sample_per_language(
            make_labelled_df(spark, rows),
            LanguageTrainingConfig(examples_per_language=limit),
        )
        counts = dict(sample_df.groupBy("lang").count().collect())
        assert (counts["l0"], counts["l1"]) == (expected_l0, expected_l1)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, None, True)), ([("xx", "a")], ("xx", 1, None, False))],
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(make_labelled_df(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "some words")]), model).first()[2:]
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_latest_saved_model_loads_with_identical_predictions(spark, model, tmp_path):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((n, generate_language_text(n, 12, -1)) for n in range(len(ALPHABETS))),
        ],
    )
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, str(tmp_path))
    for saved in (
        model,
        *(
            train_language_model(make_labelled_df(spark, rows))
            for rows in ([("only", "one")], [])
        ),
    ):
        save_language_model(spark, saved, str(tmp_path))
        loaded = load_language_model(spark, str(tmp_path))
        assert loaded.languages == saved.languages
        before, after = (
            Counter(identify_languages(docs_df, classifier).collect())
            for classifier in (saved, loaded)
        )
        assert before == after
