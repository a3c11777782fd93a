"""Test token alignment against a reference implementation that encodes whole texts and accumulates token lengths."""

from __future__ import annotations

import pickle
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from slideloom.llm import alignment
from slideloom.llm.alignment import align_tokens, score_links
from slideloom.llm.token_spans import load_span_tokenizer
from slideloom.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import group_by
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters that are split across tokens, trigger byte fallback, or count as whitespace in only one tokenizer.
EDGE_CASE_FRAGMENTS = [
    *"ab Z.,'\n\r\t\x00\x85\xa0é𝔘龘😀́ ",
    "  ",
    "'s",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "---",
    "12",
]


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(TOKENIZER_FILES[1]))
    )


def reference_groups(text):
    """Return (A token IDs, B token IDs, byte length) for each group. Byte-level tokens have one character per byte."""
    if not text or "▁" in text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_sizes = (
        (
            1
            if tokenizer_b.is_byte(b)
            else len(tokenizer_b.id_to_piece(b).replace("▁", " ").encode())
        )
        for b in b_ids
    )
    a_ends = {
        end: n for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
    }
    b_ends = {end: n for n, end in enumerate(accumulate(b_sizes, initial=0))}
    a_ids = encoded.ids
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (
            a_ids[a_ends[start] : a_ends[stop]],
            b_ids[b_ends[start] : b_ends[stop]],
            stop - start,
        )
        for start, stop in spans
    ]


def reference_alignment(text):
    """Return the expected (n_a, n_b, n_groups, groups, links, widths) for a text."""
    groups = reference_groups(text)
    serialized = ";".join(
        f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b, _ in groups
    )
    links = sorted(
        (*pair, n)
        for pair, n in Counter(
            pair for a, b, _ in groups for pair in product(a, b)
        ).items()
    )
    token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
    return (
        *token_counts,
        len(groups),
        serialized,
        links,
        [width for _, _, width in groups],
    )


def reference_link_stats(links_by_row):
    """Return (n_links, n_best, count_sum) per row and (a, b, n_docs, is_best) per token pair across all rows."""
    counts = Counter((a, b) for links in links_by_row for a, b, _ in links)
    max_counts = {
        a: max(counts[pair] for pair in pairs)
        for a, pairs in group_by(counts, lambda pair: pair[0]).items()
    }
    weight_fns = (
        (lambda a, b: 1),
        (lambda a, b: counts[a, b] == max_counts[a]),
        (lambda a, b: counts[a, b]),
    )
    row_stats = [
        [sum(n * weight_fn(a, b) for a, b, n in links) for weight_fn in weight_fns]
        for links in links_by_row
    ]
    return row_stats, [(a, b, n, n == max_counts[a]) for (a, b), n in counts.items()]


def load_tokenizer_pair():
    return [
        load_span_tokenizer(resolve_tokenizer_path(name)) for name in TOKENIZER_FILES
    ]


def make_edge_case_texts(n):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(n)
    ]


def collect_alignment_rows(df):
    return sort_rows(
        (*row[:5], list(map(tuple, row.links)), row.widths) for row in df.collect()
    )


@pytest.mark.parametrize("word_by_word", [True, False])
def test_alignment_matches_reference_on_edge_cases(spark, word_by_word):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*make_edge_case_texts(1500), "a word▁mark", "▁", " ", "=" * 999 + " x"],
            start=100,
        ),
    ]
    tokenizer_a, tokenizer_b = load_tokenizer_pair()
    tokenizer_a.keeps_words_apart = word_by_word
    aligned_df = align_tokens(
        documents(spark, rows, clashing=["groups", "links"]), tokenizer_a, tokenizer_b
    )
    assert collect_alignment_rows(aligned_df) == sort_rows(
        (doc_id, *reference_alignment(text)) for doc_id, text in rows
    )


def test_byte_spans_can_end_inside_multibyte_character():
    for tokenizer in load_tokenizer_pair():
        assert pickle.loads(pickle.dumps(tokenizer)).keeps_words_apart
        ends = tokenizer.byte_spans(pa.array([" a𝔘b"]), are_words=False).ends.tolist()
        assert ends[0] == 2 and ends[-2:] == [6, 7] and set(ends) & {3, 4, 5}


def test_normalizing_tokenizer_produces_empty_alignments(spark):
    lowercasing_tokenizer = load_span_tokenizer(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    aligned_df = align_tokens(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))),
        lowercasing_tokenizer,
        load_tokenizer_pair()[1],
    )
    assert collect_alignment_rows(aligned_df) == sort_rows(
        (n, 0, 0, 0, "", [], []) for n in range(len(EDGE_CASE_TEXTS))
    )


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    batches = [
        pa.array([generate_text(200, seed), generate_text(50, 0)]) for seed in range(3)
    ]
    caching_aligner = alignment._Aligner(*load_tokenizer_pair())
    evicting_aligner = alignment._Aligner(*load_tokenizer_pair())
    expected = [
        caching_aligner.align(batch, False)["groups"].to_pylist()
        for batch in [*batches, batches[0]]
    ]
    assert expected[-1] == [
        reference_alignment(text)[3] for text in batches[0].to_pylist()
    ]
    monkeypatch.setattr(alignment, "_REMEMBERED_BYTES", 0)
    assert [
        evicting_aligner.align(batch, False)["groups"].to_pylist()
        for batch in [*batches, batches[0]]
    ] == expected


def test_text_without_spaces_is_split_at_safe_token_boundaries(monkeypatch):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                [*"日本語の文章は、。，abXYй0189+/=_'\n", "don't", "://"], k=3000
            )
        )
        for _ in range(4)
    ]
    monkeypatch.setattr(alignment, "_ENCODED_BYTES", 8)
    aligner = alignment._Aligner(*load_tokenizer_pair())
    assert max(map(len, aligner._cut(pa.array(texts))[0].to_pylist())) < 50
    assert aligner.align(pa.array(texts), False)["groups"].to_pylist() == [
        reference_alignment(text)[3] for text in texts
    ]


def test_large_texts_are_aligned_without_truncation(spark):
    rows = [(1, generate_text(400_000, 1)), (2, "-" * 200_001)]
    aligned_df = align_tokens(documents(spark, rows), *load_tokenizer_pair())
    assert collect_alignment_rows(aligned_df) == sort_rows(
        (doc_id, *reference_alignment(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("max_broadcast", [1 << 20, 100, 1])
def test_links_are_scored_by_document_frequency(spark, max_broadcast):
    rows = [*make_edge_case_rows(), *enumerate(make_edge_case_texts(100), start=100)]
    aligned_df = align_tokens(
        documents(spark, rows), *load_tokenizer_pair()
    ).selectExpr("doc_id", "links", "1 AS row_no", "2 AS n_best")
    scored = score_links(aligned_df, max_broadcast)
    row_stats, pairs = reference_link_stats(
        [reference_alignment(text)[4] for _, text in rows]
    )
    assert sort_rows(scored.pairs.collect()) == sort_rows(pairs)
    expected = (
        (doc_id, 1, *stats) for (doc_id, _), stats in zip(rows, row_stats, strict=True)
    )
    assert sort_rows(scored.documents.collect()) == sort_rows(expected)


def test_empty_input_returns_empty_result(spark):
    scored = score_links(align_tokens(documents(spark, []), *load_tokenizer_pair()))
    assert scored.documents.collect() == scored.pairs.collect() == []
