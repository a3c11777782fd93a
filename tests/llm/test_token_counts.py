"""Tests that token counts match those the tokenizer libraries produce for unchunked text."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from slideloom.llm.token_counts import count_tokens
from slideloom.llm.tokenizer import (
    JsonTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t'.<|>aZ1é \x85 ́\x1c日😀İ",
    "  ",
    "'ll",
    "'s",
    " the",
    " Zebra",
    ",",
    "<|endoftext|>",
]


def load_reference_encoder(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=2,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert tokenizer.encode(pa.array(texts)[1:]).to_pylist() == [
            reference_encode(text) for text in texts[1:]
        ]

    assert_matches_reference()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    # Shifting the edge-case texts puts each character on a chunk boundary; the repeated-letter runs force wider overlaps.
    shifted_rows = [
        (
            100 + n,
            "w" * n
            + " ".join(filter(None, EDGE_CASE_TEXTS[:7])) * 3
            + generate_text(40, n),
        )
        for n in range(96)
    ]
    rows = make_edge_case_rows() + shifted_rows
    reference_encode = load_reference_encoder(name)
    docs_df = documents(spark, rows, ["n_tokens", "digest", "start"])
    counts_df = count_tokens(
        docs_df,
        load_tokenizer(resolve_tokenizer_path(name)),
        chunk_chars=96,
        overlap_chars=64,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_widens_misaligned_chunks(spark):
    # Digits are grouped in threes from the start of a run, so a chunk that starts mid-run groups them incorrectly.
    spec = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    digit_splitter = {
        "type": "Split",
        "pattern": {"Regex": r"\d{1,3}|\D+"},
        "behavior": "Isolated",
        "invert": False,
    }
    spec["pre_tokenizer"] = {
        "type": "Sequence",
        "pretokenizers": [digit_splitter, spec["pre_tokenizer"]],
    }
    text = "pi " + "3141592653" * 40
    expected = len(tokenizers.Tokenizer.from_str(json.dumps(spec)).encode(text).ids)
    counts_df = count_tokens(
        documents(spark, [(1, text)]), JsonTokenizer(json.dumps(spec).encode()), 100, 60
    )
    assert counts_df.first().n_tokens == expected


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []),
            load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json")),
        ).collect()
        == []
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="ends in"):
        load_tokenizer("ranks.txt")
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(documents(spark, []), None, chunk_chars=10, overlap_chars=11)
