"""Test lattice sums against brute-force enumeration of segmentations, and document scores against per-word sums."""

from __future__ import annotations

import math
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slideloom.llm.lattice import Lattice, UnigramModel
from slideloom.llm.lm_scoring import ScoringConfig, score_documents
from slideloom.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import assert_rows_equal
from tests.llm.samples import documents, make_edge_case_rows, generate_text

TINY_MODEL = UnigramModel.of(
    {
        b" ": 3,
        b" a": 5,
        b"a": 4,
        b"b": 2,
        b"ab": 6,
        b"aba": 2,
        b" abab": 1,
        "é".encode(): 2,
    }
)


def find_trie_node(model, piece):
    node, arcs = 0, model.arcs.tolist()
    for byte in piece:
        if 256 * node + byte not in arcs:
            return None
        node = arcs.index(256 * node + byte) + 1
    return node


def iter_segmentations(model, word_bytes):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if node := find_trie_node(model, word_bytes[:end]):
            yield from (
                [node, *rest] for rest in iter_segmentations(model, word_bytes[end:])
            )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))


def test_forward_backward_matches_brute_force():
    words = ["ababab", "a", "béa", "xyz", "abaabab"]
    frequencies = np.array([2, 1, 3, 1, 5])
    log_likelihoods = []
    counts = np.zeros(len(TINY_MODEL.log_p))
    for word, frequency in zip(words, frequencies, strict=True):
        paths = list(iter_segmentations(TINY_MODEL, f" {word}".encode()))
        path_probs = np.array([np.exp(TINY_MODEL.log_p[path].sum()) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum(), strict=True):
            np.add.at(counts, path, frequency * posterior)
    lattice = Lattice(TINY_MODEL, pa.array(words))
    assert lattice.log_likelihoods() == pytest.approx(log_likelihoods)
    assert lattice.expected_counts(frequencies) == pytest.approx(counts)


def test_very_long_word_does_not_underflow():
    short, long, longer = Lattice(
        TINY_MODEL, pa.array(["ab" * n for n in (100, 5100, 10100)])
    ).log_likelihoods()
    assert longer < -10_000
    assert longer - long == pytest.approx(long - short)


@pytest.mark.parametrize("window", [7, 40])
def test_window_size_does_not_change_results(vocabulary, monkeypatch, window):
    words = pa.array(
        ["-" * 200, "a", generate_text(40, 1).replace(" ", ""), "international" * 7]
    )
    frequencies = np.arange(1, 5)
    baseline = Lattice(vocabulary, words)
    monkeypatch.setattr("slideloom.llm.lattice._WINDOW_BYTES", window)
    windowed = Lattice(vocabulary, words)
    assert windowed.log_likelihoods() == pytest.approx(
        baseline.log_likelihoods(), rel=1e-12
    )
    assert np.allclose(
        windowed.expected_counts(frequencies), baseline.expected_counts(frequencies)
    )


def test_peak_memory_is_bounded_for_multi_megabyte_word(vocabulary):
    words = pa.array([f"{'-' * 19}é" * n for n in (1, 2, 100_000)])
    tracemalloc.start()
    single_score, double_score, long_score = Lattice(
        vocabulary, words
    ).log_likelihoods()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        long_score
        == pytest.approx(single_score + 99_999 * (double_score - single_score))
        and peak_bytes < 50 << 20
    )


def test_vocabulary_is_a_probability_distribution(vocabulary):
    assert np.exp(vocabulary.log_p).sum() == pytest.approx(1)
    common, rare = Lattice(vocabulary, pa.array(["which", "qzxvj"])).log_likelihoods()
    assert common > rare + 10


def encode_piece_record(piece, score, piece_type=1):
    """Encode one SentencePiece model entry as protobuf. `piece_type` is 1 for NORMAL and 2 for UNKNOWN."""
    fields = b"\x0a%c%b\x15%b\x18%c" % (
        len(piece.encode()),
        piece.encode(),
        struct.pack("<f", score),
        piece_type,
    )
    return b"\x0a%c%b" % (len(fields), fields)


def test_unigram_file_scores_are_loaded_as_log_probabilities(tmp_path):
    # Synthetic vocabulary.
    piece_probs = {"▁ab": 0.1, "▁a": 0.2, "▁": 0.3, "a": 0.15, "b": 0.25, "z": 1e-12}
    records = [
        encode_piece_record("<unk>", 0, 2),
        *(encode_piece_record(piece, math.log(p)) for piece, p in piece_probs.items()),
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(records))
    model = UnigramModel.load(tmp_path / "unigram.model")
    continue_prob = 1 - math.exp(model.log_p[0])
    expected = (
        0.1 * continue_prob
        + 0.2 * 0.25 * continue_prob**2
        + 0.3 * 0.15 * 0.25 * continue_prob**3
    )
    assert np.exp(Lattice(model, pa.array(["ab"])).log_likelihoods()) == pytest.approx(
        [expected]
    )


@pytest.mark.parametrize("common_words", [20, 100_000])
def test_document_scores_match_reference(spark, vocabulary, common_words):
    rows = make_edge_case_rows()
    words = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for _, text in rows
    ]
    held_out = [doc_id is None or doc_id % 4 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for text, is_held_out in zip(words, held_out, strict=True)
        if not is_held_out
        for token in [*text, None]
    )
    train_words = [word for word in counts if word]
    piece_counts = Lattice(vocabulary, pa.array(train_words)).expected_counts(
        np.array([counts[word] for word in train_words])
    )
    piece_counts[0] = counts[None]
    model = vocabulary.adapted(piece_counts, 50)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for (doc_id, _), is_held_out, text in zip(rows, held_out, words, strict=True):
        token_counts = [counts[token] for token in [*text, None]]
        baseline_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = model.log_p[0] + (
            Lattice(model, pa.array(text)).log_likelihoods().sum() if text else 0
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                baseline_score,
                score / math.log(10),
            )
        )

    docs_df = documents(spark, rows, ["score", "word", "held_out", "row_no"])
    config = ScoringConfig(em_steps=1, prior_strength=50, common_words=common_words)
    assert_rows_equal(
        score_documents(docs_df, vocabulary, F.col("doc_id") % 4 == 0, config), expected
    )


def test_em_improves_likelihood_of_held_out_text_but_not_noise(spark, vocabulary):
    docs_df = documents(
        spark,
        [(n, generate_text(200, n)) for n in range(40)] + [(-1, "xq#7 zzw$ @@k9 jjf%")],
    )
    before, after = (
        {
            row.doc_id: row.score
            for row in score_documents(
                docs_df, vocabulary, F.col("doc_id") < 1, config
            ).collect()
        }
        for config in (ScoringConfig(em_steps=0), ScoringConfig())
    )
    assert after[0] > 0.7 * before[0]
    assert after[-1] < 0.9 * before[-1]


def test_empty_training_set(spark):
    assert (
        score_documents(documents(spark, []), TINY_MODEL, F.lit(False)).collect() == []
    )
    assert_rows_equal(
        score_documents(documents(spark, [(1, None)]), TINY_MODEL, F.lit(True)),
        [(1, True, 1, 0, 0, 0.0, -3.0)],
    )
