"""Align the output of two tokenizers on the same texts, for distillation and vocabulary transfer.

Both token sequences are split at every byte offset where they share a token boundary. The tokens between two splits
form a *group*, within which every token from the first tokenizer is *linked* to every token from the second. Counting
links across the corpus gives each id's most frequent counterpart. Texts are tokenized once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.llm.batches import (
    slice_by_bytes,
    map_slices,
    get_bytes_and_offsets,
    sanitize_text,
)
from slideloom.llm.frames import passthrough_struct
from slideloom.llm.token_spans import SpanTokenizer
from slideloom.llm.tokenizer import split_at_word_boundaries
from slideloom.runtime import materialise

_PAIR_COLUMNS = ["a", "b"]
_METRIC_COLUMNS = ("n_links", "n_best", "count_sum")
# Each link is packed into one integer sort key: its row index, then both token ids in this many bits each.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_ENCODED_BYTES = 1 << 14
_REMEMBERED_BYTES = 64 << 20
# Matches a Latin, Cyrillic, Japanese, Chinese or Korean letter followed by a digit, punctuation or a line feed.
_PASSAGE_BOUNDARY = re.compile(r"[A-Za-zА-яぁ-んァ-ン一-龥가-힣][\n!-@\[-`{-~、。，]")
_LINKS_TYPE = pa.list_(pa.struct({"pair": pa.int64(), "n": pa.int64()}))
_EMPTY_PASSAGES = pa.RecordBatch.from_pylist(
    [], pa.schema({"passage": pa.large_string(), "groups": pa.list_(pa.int32())})
)
_EMPTY_GROUPS = pa.RecordBatch.from_pylist(
    [],
    pa.schema(
        {
            "ids": pa.string(),
            "n_a": pa.int32(),
            "n_b": pa.int32(),
            "width": pa.int32(),
            "links": _LINKS_TYPE,
        }
    ),
)


class ScoredLinks(NamedTuple):
    """Per-document and per-pair results of `score_links`."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    first: SpanTokenizer,
    second: SpanTokenizer,
    with_widths: bool = True,
) -> DataFrame:
    """Align the two tokenizations of each row's full `text`, prefixed with a space.

    Returns `doc_id`; the token counts `n_a` and `n_b`; `n_groups`; the token ids in `groups`, formatted as
    `a1,a2|b1;a3|b2,b3`; the distinct `links` (a, b, n), where n is how often the two ids are linked; and, if
    `with_widths` is set, the `widths` of the groups in bytes.

    A text has no tokens if it is null or empty, or if either tokenization is lossy. When both tokenizers are
    guaranteed not to merge across words, a worker aligns each distinct word once, and a very long text needs about 60
    bytes of memory per input byte; other texts, and unbroken runs of letters, need a few hundred. Rows with null or
    duplicate ids are aligned normally. Other columns are ignored, and empty input gives an empty result.
    """
    # A Python worker loads each broadcast variable once, so the aligner cached in it is reused across its tasks.
    aligner = _Aligner(first, second)
    worker_cache = docs.sparkSession.sparkContext.broadcast({})
    schema = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: long>>"
    schema += ", widths array<int>" if with_widths else ""

    def align_batch(batch: pa.RecordBatch) -> dict:
        return worker_cache.value.setdefault("aligner", aligner).align(
            batch["text"], with_widths
        )

    return map_slices(
        docs.select("doc_id", sanitize_text()), align_batch, schema, ["doc_id"]
    )


def score_links(aligned_df: DataFrame, max_broadcast: int = 1 << 20) -> ScoredLinks:
    """Count `links` across all rows and score each row by the document frequency of its links.

    `pairs` has one row per linked (`a`, `b`), with `n_docs`, the number of rows that link them, and `is_best`, whether
    that count is the highest for `a`, ties included. `documents` has the input rows with `links` replaced by `n_links`,
    `n_best` (the number of links with `is_best`) and `count_sum` (the sum of the links' `n_docs`). All three are 0 for
    rows without links.

    Duplicate rows are counted separately. Other columns pass through, except that those named like an output column
    are overwritten. At most `max_broadcast` of the most frequent pairs are broadcast. The rest use a shuffle join, with
    bounded skew: none of them can account for more than 1 / `max_broadcast` of the links.
    """
    packed_df = aligned_df.select(
        passthrough_struct(aligned_df, ["links", *_METRIC_COLUMNS]), "links"
    )
    indexed_df = materialise(
        packed_df.withColumn("row_no", F.monotonically_increasing_id()), large_rows=True
    )
    links_df = indexed_df.selectExpr("row_no", "inline(links)")
    counts_df = links_df.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("n_docs"))
    pairs_df = materialise(
        counts_df.selectExpr(
            "*", "n_docs = max(n_docs) OVER (PARTITION BY a) AS is_best"
        )
    )

    n_pairs, n_link_rows = pairs_df.agg(F.count("*"), F.sum("n_docs")).first()
    is_frequent = F.col("n_docs") > (
        n_link_rows // max_broadcast if n_pairs > max_broadcast else 0
    )
    frequent_df = F.broadcast(pairs_df.filter(is_frequent))
    scored_df = links_df.join(frequent_df, _PAIR_COLUMNS)
    if n_pairs > max_broadcast:
        rare_df = pairs_df.filter(~is_frequent).hint("shuffle_hash")
        scored_df = scored_df.unionByName(
            links_df.join(frequent_df, _PAIR_COLUMNS, "left_anti").join(
                rare_df, _PAIR_COLUMNS
            )
        )
    aggs = exprs(
        "sum(n) AS n_links",
        "sum(if(is_best, n, 0)) AS n_best",
        "sum(n * n_docs) AS count_sum",
    )
    metrics_df = indexed_df.drop("links").join(
        scored_df.groupBy("row_no").agg(*aggs).hint("merge"), "row_no", "left"
    )
    return ScoredLinks(
        metrics_df.fillna(0, list(_METRIC_COLUMNS)).select("row.*", *_METRIC_COLUMNS),
        pairs_df,
    )


class _Aligner:
    """Aligns texts within a task, caching the distinct groups and each passage's group indices."""

    def __init__(self, first: SpanTokenizer, second: SpanTokenizer) -> None:
        self._tokenizers = (first, second)
        self._known = (_EMPTY_PASSAGES, _EMPTY_GROUPS)

    def align(self, texts: pa.Array, with_widths: bool) -> dict:
        """Build the output columns of `align_tokens` by aggregating each text's groups."""
        are_words = all(tokenizer.keeps_words_apart for tokenizer in self._tokenizers)
        prefixed = pc.utf8_replace_slice(texts.cast(pa.large_string()), 0, 0, " ")
        passages, offsets = (
            self._cut(prefixed) if are_words else (prefixed, np.arange(len(texts) + 1))
        )
        passage_groups, groups = self._look_up(passages, are_words)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        sizes = passage_groups.value_lengths().to_numpy()
        has_tokens = pc.binary_length(texts).to_numpy() > 0
        has_tokens[rows[sizes == 0]] = False
        group_idx = passage_groups.flatten().to_numpy()[
            np.repeat(has_tokens[rows], sizes)
        ]
        rows = np.repeat(rows, sizes * has_tokens[rows])
        offsets, (keys, counts) = _group_offsets(rows, len(texts)), np.unique(
            rows << 32 | group_idx, return_counts=True
        )

        row_idx = keys >> 32
        row_groups = groups.take(keys & 0xFFFFFFFF)
        columns = {
            name: np.bincount(row_idx, counts * row_groups[name], len(texts)).astype(
                int
            )
            for name in ("n_a", "n_b")
        }
        if with_widths:
            columns["widths"] = pa.ListArray.from_arrays(
                offsets, groups["width"].take(group_idx)
            )
        columns |= {
            "n_groups": np.diff(offsets),
            "groups": _join_strings(groups["ids"].take(group_idx), offsets, ";"),
        }
        return columns | {
            "links": _sum_links_by_row(row_groups["links"], counts, row_idx, len(texts))
        }

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Apply `split_at_word_boundaries`, then split long runs without spaces further to bound memory."""
        words, offsets = split_at_word_boundaries(texts)
        chunks = []
        n_parts = np.ones(len(words), int)
        start = 0
        for i in np.flatnonzero(pc.binary_length(words).to_numpy() > _ENCODED_BYTES):
            chunks += words[start:i], pa.array(
                self._stretches(words[i].as_py()), words.type
            )
            n_parts[i], start = len(chunks[-1]), i + 1
        return (
            pa.concat_arrays([*chunks, words[start:]]),
            np.append(0, np.cumsum(n_parts))[offsets],
        )

    def _stretches(self, text: str) -> Iterator[str]:
        start, search_pos = 0, _ENCODED_BYTES // 4
        while match := _PASSAGE_BOUNDARY.search(text, search_pos):
            if not any(tokenizer.may_join(match[0]) for tokenizer in self._tokenizers):
                yield text[start : (start := match.start() + 1)]
            search_pos = match.end() + _ENCODED_BYTES // 4
        yield text[start:]

    def _look_up(
        self, passages: pa.Array, are_words: bool
    ) -> tuple[pa.ListArray, pa.RecordBatch]:
        """Return each passage's group indices and all cached groups, aligning any passages not yet cached."""
        cache, groups = self._known
        if cache.nbytes + groups.nbytes > _REMEMBERED_BYTES:
            cache, groups = _EMPTY_PASSAGES, _EMPTY_GROUPS
        # Dictionary encoding lists values in order of first appearance, so cached entries keep their indices.
        encoded = pa.concat_arrays([cache["passage"], passages]).dictionary_encode()
        if len(
            misses := pa.record_batch({"passage": encoded.dictionary[len(cache) :]})
        ):
            aligned = (
                self._align_apart(batch[0], are_words)
                for batch in slice_by_bytes(misses, "passage", _ENCODED_BYTES)
            )
            sizes, new_groups = zip(*aligned, strict=True)
            groups, n_cached = pa.concat_batches([groups, *new_groups]), len(groups)
            group_idx = groups["ids"].dictionary_encode().indices.to_numpy()
            groups = groups.filter(
                np.diff(np.maximum.accumulate(group_idx), prepend=-1) > 0
            )
            passage_groups = pa.ListArray.from_arrays(
                np.cumsum(np.concatenate([[0], *sizes])), group_idx[n_cached:]
            )
            cache = pa.concat_batches(
                [cache, misses.append_column("groups", passage_groups)]
            )
        self._known = cache, groups
        return cache["groups"].take(encoded.indices[-len(passages) :]), groups

    def _align_apart(
        self, passages: pa.Array, are_words: bool
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return each passage's group count and the groups. A passage has no groups if either tokenization is lossy."""
        spans = [
            tokenizer.byte_spans(passages, are_words) for tokenizer in self._tokenizers
        ]
        is_lossless = spans[0].is_lossless & spans[1].is_lossless
        (a, a_ends), (b, b_ends) = (
            np.stack([s.ids, s.ends])[:, is_lossless[s.passages]] for s in spans
        )
        if max(a.max(initial=0), b.max(initial=0)) > _ID_MASK:
            raise ValueError(f"a vocabulary may have at most {_ID_MASK + 1} ids")
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_groups = np.searchsorted(group_ends, a_ends)
        b_groups = np.searchsorted(group_ends, b_ends)
        a_offsets = _group_offsets(a_groups, len(group_ends))
        b_offsets = _group_offsets(b_groups, len(group_ends))
        passage_offsets = get_bytes_and_offsets(passages)[1]
        sizes = np.diff(np.searchsorted(group_ends, passage_offsets, "right"))
        widths = group_ends - np.maximum(
            np.append(0, group_ends)[:-1], np.repeat(passage_offsets[:-1], sizes)
        )

        id_strings = (
            _join_strings(pa.array(ids).cast(pa.string()), offsets, ",")
            for ids, offsets in ((a, a_offsets), (b, b_offsets))
        )
        links = _count_links_by_group(
            a_groups << _ID_BITS | a, b_groups << _ID_BITS | b, len(group_ends)
        )
        columns = [
            pc.binary_join_element_wise(*id_strings, "|"),
            np.diff(a_offsets),
            np.diff(b_offsets),
            widths,
            links,
        ]
        return sizes, pa.record_batch(columns, _EMPTY_GROUPS.schema)


def _group_offsets(parent_indices: np.ndarray, n_parents: int) -> np.ndarray:
    """Convert sorted parent indices to list offsets: the start of each list, followed by the end of the last."""
    return np.searchsorted(parent_indices, np.arange(n_parents + 1))


def _join_strings(strings: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, strings), separator)


def _count_links_by_group(
    a_keys: np.ndarray, b_keys: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return each group's (pair, n) link counts, given its tokens as packed (group, id) keys.

    Ids are pre-aggregated, so long runs of a repeated token do not enlarge the cross product.
    """
    (a, a_counts), (b, b_counts) = np.unique(a_keys, return_counts=True), np.unique(
        b_keys, return_counts=True
    )
    b_offsets = _group_offsets(b >> _ID_BITS, n_groups)
    groups = a >> _ID_BITS
    n_matches = np.diff(b_offsets)[groups]
    left = np.repeat(np.arange(len(a)), n_matches)
    right = np.arange(len(left)) + (b_offsets[groups + 1] - np.cumsum(n_matches))[left]
    pairs = (a[left] & _ID_MASK) << _ID_BITS | b[right] & _ID_MASK
    links = pa.StructArray.from_arrays(
        [pairs, a_counts[left] * b_counts[right]], ["pair", "n"]
    )
    return pa.ListArray.from_arrays(_group_offsets(groups[left], n_groups), links)


def _sum_links_by_row(
    group_links: pa.ListArray, group_counts: np.ndarray, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Sum link counts by row and pair, weighting each group by its number of occurrences in the row."""
    parent_idx, (pairs, counts) = (
        group_links.value_parent_indices().to_numpy(),
        group_links.flatten().flatten(),
    )
    keys = (rows << 2 * _ID_BITS)[parent_idx] | pairs.to_numpy()
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys, sums = keys[order[starts]], np.add.reduceat(
        (counts.to_numpy() * group_counts[parent_idx])[order], starts
    )
    ids = ((keys >> shift & _ID_MASK).astype(np.int32) for shift in (_ID_BITS, 0))
    links = pa.StructArray.from_arrays([*ids, sums], [*_PAIR_COLUMNS, "n"])
    return pa.ListArray.from_arrays(_group_offsets(keys >> 2 * _ID_BITS, n_rows), links)
