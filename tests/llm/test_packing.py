"""Tests that bin completion minimises the bin count and that documents can be recovered from packed sequences."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slideloom.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from slideloom.llm.packing import (
    PackingConfig,
    tokenize_into_pieces,
    assemble_sequences,
    order_sequences,
    pack_pieces,
)
from slideloom.llm.tokenizer import load_tokenizer, resolve_tokenizer_path
from slideloom.runtime import create_local_df, materialise
from tests.helpers import group_by
from tests.llm.samples import documents, sort_rows, make_edge_case_rows


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(items):
        """Return the minimum (bin count, load of the last bin) over all orderings of the items."""
        candidates = []
        for i, length in enumerate(items):
            n_bins, load = solve(items[:i] + items[i + 1 :])
            candidates.append(
                (n_bins, load + length)
                if load + length <= capacity
                else (n_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def assert_optimal(lengths, capacity):
    bins = list(pack_lengths(lengths, capacity, 10**9).elements())
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert (
        lower_bound(lengths, capacity)
        <= len(bins)
        == optimal_bin_count(lengths, capacity)
    )
    return len(bins)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_bin_completion_is_optimal(lengths):
    assert_optimal(lengths, 30)


def test_bin_completion_beats_best_fit_on_hard_instances():
    rng = random.Random(0)
    instances = [[rng.randint(18, 52) for _ in range(11)] for _ in range(150)]
    assert (
        sum(
            assert_optimal(lengths, 100) < best_fit_decreasing(lengths, 100).total()
            for lengths in instances
        )
        > 10
    )


def test_zero_step_budget_returns_initial_solution():
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10, 0).total() == 3
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10, 100) == {(4, 4, 2): 1, (5, 3, 2): 1}


def test_bin_completion_is_optimal_with_many_duplicate_lengths():
    rng = random.Random(1)
    for _ in range(100):
        assert_optimal(rng.choices(rng.sample(range(15, 60), 4), k=16), 100)


def test_packs_billions_of_items_from_histogram():
    count = 10**10
    assert (
        pack_lengths({5: count, 4: 2 * count, 3: count, 2: 2 * count}, 10, 100).total()
        == 2 * count
    )


def reference_best_fit(lengths, capacity):
    """Run best-fit decreasing one item at a time and return the sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_histogram_best_fit_matches_per_item_reference(lengths):
    assert sorted(
        map(sum, best_fit_decreasing(lengths, 20).elements())
    ) == reference_best_fit(lengths, 20)


def test_sliced_packing_adds_no_sequences_and_follows_mix_order(spark):
    rng = random.Random(2)
    rows = [(n, 0, min(int(rng.expovariate(0.01)) + 1, 256)) for n in range(3000)]
    packed_df = pack_pieces(
        create_local_df(spark, rows, "doc_id long, piece int, length int"),
        PackingConfig(256, slice_pieces=10),
    )
    slots_df = spark.range(3000).selectExpr("id AS doc_id", "5000 - id AS slot")
    ordered_df = order_sequences(materialise(packed_df), slots_df, slice_slots=99)
    sequences = group_by(ordered_df.collect(), lambda row: row.sequence_id)
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= len(
        reference_best_fit([length for *_, length in rows], 256)
    )
    assert sorted(row[:3] for pieces in sequences.values() for row in pieces) == rows
    for pieces in sequences.values():
        *offsets, total_length = accumulate((row.length for row in pieces), initial=0)
        assert offsets == [row.offset for row in pieces] and total_length <= 256
    first_doc_ids = [pieces[0].doc_id for pieces in sequences.values()]
    assert first_doc_ids == sorted(first_doc_ids, reverse=True)


def test_document_tokens_round_trip_through_packing(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [*make_edge_case_rows(), (500, "a " * 63), (501, "a " * 64)]
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        expected += [
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]

    pieces_df = tokenize_into_pieces(
        documents(spark, rows, ["ids", "length"]), load_tokenizer(path), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "7 AS lot", "'old' AS offset"),
        PackingConfig(capacity=64, slice_pieces=400),
    )
    assignments = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in assignments
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {row.lot for row in assignments} == {7}
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(row.length for row in assignments) / 64 + 2


def test_packs_duplicate_rows_tightly_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = create_local_df(
        spark, [(1, 3)] * 300 + [(2, None), (3, 0), (4, 10)], "doc_id long, length int"
    )
    assignments = pack_pieces(
        pieces_df, PackingConfig(capacity=9, slice_pieces=30)
    ).collect()
    sequences = group_by(assignments, lambda row: row.sequence_id)
    assert sort_rows(sequences.pop(None)) == [
        (2, None, None, None),
        (3, 0, None, None),
        (4, 10, None, None),
    ]
    assert sum(map(len, sequences.values())) == 300
    assert all(
        sorted(row.offset for row in pieces) == [0, 3, 6][: len(pieces)]
        for pieces in sequences.values()
    )
    assert sorted(sequences) == list(range(100))


def test_splits_multi_megabyte_text_without_truncation(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, [(1, "the " * 10**6)]),
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json")),
    )
    assert sorted(pieces_df.select("start", "length").collect())[-2:] == [
        (487 * 2048, 2048),
        (488 * 2048, 577),
    ]


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []),
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json")),
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
