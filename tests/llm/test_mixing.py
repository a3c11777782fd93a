"""Tests that source mixing follows earliest-deadline-first order and stays within one block of each target."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from slideloom.llm.mixing import (
    MixtureConfig,
    mix_sources,
    select_mixed_documents,
    tempered_mixture,
)
from slideloom.runtime import create_local_df
from tests.helpers import group_by, count_shuffles
from tests.llm.samples import sort_rows


def make_corpus_df(spark, source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return create_local_df(
        spark, enumerate(sources), "doc_id long, source string"
    ).repartition(3)


def earliest_deadline_first(weights, n_slots):
    proportions = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in sorted(weights.items())
    }
    scheduled = Counter()
    for slot in range(n_slots):
        released = [
            source
            for source, proportion in proportions.items()
            if math.floor(scheduled[source] / proportion) <= slot
        ]
        next_source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / proportions[source]),
        )
        scheduled[next_source] += 1
        yield next_source


def assert_proportional_mix(assignments, target_counts):
    mixed_rows = sorted(
        (row for row in assignments if row.in_mix), key=lambda row: row.slot
    )
    n_slots = sum(target_counts.values())
    assert Counter(row.source for row in mixed_rows) == target_counts
    assert [row.slot for row in mixed_rows] == list(range(n_slots))
    scheduled = Counter()
    for row in mixed_rows:
        weight = Fraction(target_counts[row.source], n_slots)
        block = scheduled[row.source]
        assert (row.weight, row.block) == (float(weight), block)
        assert (
            math.floor(block / weight)
            == row.release
            <= row.slot
            < row.deadline
            == math.ceil((block + 1) / weight)
        )
        scheduled[row.source] += 1


def test_high_weight_source_is_not_scheduled_early(spark):
    # Sorting by deadline alone would give the highest-weight source the first several slots.
    weights = {"heavy": 11, "odd": 3} | {f"light{n}": 1 for n in range(9)}
    docs_df = make_corpus_df(
        spark, {source: 4 * weight + 2 for source, weight in weights.items()}
    )
    assignments = sorted(
        mix_sources(docs_df, MixtureConfig(weights)).collect(), key=lambda row: row.slot
    )
    mixed_rows = [row for row in assignments if row.in_mix]
    *expected, exhausted_source = earliest_deadline_first(weights, len(mixed_rows) + 1)
    assert len(assignments) == docs_df.count()
    assert [(row.slot, row.source) for row in mixed_rows] == list(enumerate(expected))
    assert all(row.in_mix for row in assignments if row.source == exhausted_source)
    assert all(row.release <= row.slot < row.deadline for row in assignments)
    for end in range(len(mixed_rows) + 1):
        scheduled = Counter(row.source for row in mixed_rows[:end])
        assert all(
            abs(scheduled[source] - end * weight / 23) < 1
            for source, weight in weights.items()
        )
    assert [
        row.doc_id
        for row in select_mixed_documents(
            docs_df.coalesce(1), MixtureConfig(weights)
        ).collect()
    ] == [r[0] for r in mixed_rows]


def test_size_based_blocks_handle_edge_case_rows(spark):
    rows = [(n, "ab"[n % 2], 10 + n % 7) for n in range(200)]
    rows += [
        rows[0],
        (None, "a", 500),
        (300, None, 5),
        (301, "unnamed", None),
        (302, "unwanted", -4),
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id long, source string, amount int"
    ).selectExpr("*", "0 AS slot", "1 AS draw")
    config = MixtureConfig(
        {"a": 0.6, "b": 0.3, "unwanted": 0},
        rest=0.1,
        n_slots=20,
        size_column="amount",
        block_size=50,
    )
    assignments = mix_sources(docs_df, config).collect()
    assert sort_rows(row[:4] for row in assignments) == sort_rows(
        (*row, 1) for row in rows
    )
    rows_by_weight = group_by(assignments, lambda row: row.weight)
    sources_by_weight = {
        weight: {row.source for row in group}
        for weight, group in rows_by_weight.items()
    }
    assert sources_by_weight == {
        0.6: {"a"},
        0.3: {"b"},
        0.1: {None, "unnamed"},
        None: {"unwanted"},
    }
    assert [(row.slot, row.in_mix) for row in rows_by_weight.pop(None)] == [
        (None, False)
    ]
    for group in rows_by_weight.values():
        cumulative_size = 0
        for row in sorted(
            group, key=lambda row: (row.slot, row.block_offset, row.amount or 0)
        ):
            assert (row.block, row.block_offset, row.in_mix) == (
                *divmod(cumulative_size, 50),
                row.slot < 20,
            )
            cumulative_size += row.amount or 0


def test_tempered_mixture_downsamples_large_source(spark):
    # Square roots 30, 10 and 1 give the large source 30 / 41 of 1,001 documents.
    docs_df = make_corpus_df(spark, {"large": 900, "small": 100, None: 1})
    mixed_df = select_mixed_documents(docs_df, tempered_mixture(docs_df))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "large": 733,
        "small": 100,
        None: 1,
    }


def test_large_mix_matches_target_counts_exactly(spark):
    counts = {"large": 20_011, "medium": 3001, "small": 1003, "tiny": 7, None: 1}
    target_count = math.ceil(
        sum(counts.values())
        * math.sqrt(counts["large"])
        / sum(map(math.sqrt, counts.values()))
    )
    docs_df = make_corpus_df(spark, counts)
    assert_proportional_mix(
        mix_sources(docs_df, tempered_mixture(docs_df)).collect(),
        counts | {"large": target_count},
    )


def test_long_period_matches_sequential_schedule(spark):
    weights = {
        f"site{n}": weight
        for n, weight in enumerate([9001, 4099, 1500, 1500, 311, 37, 5, 3, 2] + [1] * 9)
    }
    n_slots = sum(weights.values())
    mixed_df = select_mixed_documents(
        make_corpus_df(spark, weights), MixtureConfig(weights, n_slots=n_slots)
    )
    assert [row.source for row in mixed_df.collect()] == list(
        earliest_deadline_first(weights, n_slots)
    )


def test_long_tail_sources_get_individual_targets(spark):
    counts = {f"site{n}": 3 + n % 3 for n in range(3000)} | {
        "large": 5000,
        "": 2,
        None: 1,
    }
    target_count = math.ceil(
        sum(counts.values())
        * math.sqrt(counts["large"])
        / sum(map(math.sqrt, counts.values()))
    )
    docs_df = make_corpus_df(spark, counts)
    assert_proportional_mix(
        mix_sources(docs_df, tempered_mixture(docs_df)).collect(),
        counts | {"large": target_count},
    )


@pytest.mark.parametrize("n_sources", [2, 5000])
def test_arbitrary_weights_stay_within_one_block_of_target(spark, n_sources):
    rng, n_slots = random.Random(0), 99_999
    weights = (
        {f"site{n}": rng.random() ** 4 for n in range(n_sources)}
        if n_sources > 2
        else {"a": 0.99999, "b": 1e-5}
    )
    proportions = {
        name: weight / math.fsum(weights.values()) for name, weight in weights.items()
    }
    docs_df = make_corpus_df(
        spark,
        {
            name: 20 + int(proportion * n_slots)
            for name, proportion in proportions.items()
        },
    )
    assignments_df = mix_sources(docs_df, MixtureConfig(weights, n_slots=n_slots))
    mixed_rows = sorted(
        assignments_df.filter("in_mix").select("slot", "source").collect()
    )
    assert [slot for slot, _ in mixed_rows] == list(range(n_slots))
    scheduled = Counter()
    for slot, source in mixed_rows:
        assert (
            slot * proportions[source] - scheduled[source] < 1
            and scheduled[source] + 1 - (slot + 1) * proportions[source] < 1
        )
        scheduled[source] += 1
    assert all(
        abs(scheduled[name] - n_slots * proportion) < 1
        for name, proportion in proportions.items()
    )


def test_shuffles_text_once_and_preserves_slots_of_duplicate_rows(spark):
    docs_df = make_corpus_df(spark, {"a": 40, "b": 9}).selectExpr(
        "*", "string(doc_id) AS text"
    )
    assert (
        count_shuffles(
            select_mixed_documents(docs_df, MixtureConfig({"a": 3, "b": 1})), "row|text"
        )
        == 1
    )
    duplicated_df = docs_df.union(docs_df.filter("source = 'b'")).union(
        docs_df.selectExpr("NULL", "source", "text").limit(5)
    )
    expected_df = (
        mix_sources(duplicated_df, MixtureConfig({"a": 2, "b": 1}))
        .filter("in_mix")
        .orderBy("slot")
        .select(*docs_df.columns)
    )
    assert (
        select_mixed_documents(duplicated_df, MixtureConfig({"a": 2, "b": 1})).collect()
        == expected_df.collect()
    )


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = make_corpus_df(spark, {})
    assert mix_sources(docs_df, tempered_mixture(docs_df)).collect() == []
    assert mix_sources(docs_df, MixtureConfig({"a": 1})).collect() == []


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": math.nan}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig(weights)
