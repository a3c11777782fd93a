"""Exact token counts, with very large documents split into overlapping chunks and encoded in parallel.

A tokenizer splits text into words from left to right, without look-behind, and only merges tokens within a word. A
chunk that starts mid-text may therefore begin with incorrect tokens, but is correct from the first word start it shares
with the full text. The first chunk is correct from its start, and every chunk stays correct until its truncated end is
within the tokenizer's look-ahead. So a word start shared by two adjacent chunks, far enough from both truncated ends,
is also a word start in the full text, and by induction splicing the chunks there reproduces the full text's tokens.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slideloom.llm.batches import map_slices, sanitize_text
from slideloom.llm.tokenizer import ENCODING_BYTES, Tokenizer
from slideloom.runtime import materialise

_RETRY_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, as if its full `text` were encoded at once.

    If an overlap contains no shared word start, the text is retried with eight times the overlap, until all chunk
    boundaries align or the text fits in a single chunk. Duplicate long texts are encoded only once.

    A null text is treated as empty and has no tokens. Rows with null or duplicate ids each get an output row. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_long = F.col("n_bytes") > chunk_chars + overlap_chars

    def count_unchunked(batch: pa.RecordBatch) -> dict:
        return {"n_tokens": pc.list_value_length(tokenizer.encode(batch["text"]))}

    passthrough_cols = ["doc_id", "n_bytes"]
    short_counts = map_slices(
        texts.filter(~is_long),
        count_unchunked,
        "n_tokens long",
        passthrough_cols,
        max_bytes=ENCODING_BYTES,
    )
    long_texts = materialise(
        texts.filter(is_long).withColumn("digest", F.sha2("text", 256)), large_rows=True
    )
    long_counts = _count_in_chunks(
        long_texts.select("digest", "text"), tokenizer, chunk_chars, overlap_chars
    )
    return short_counts.unionByName(
        long_texts.join(long_counts, "digest").select(*passthrough_cols, "n_tokens")
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    pending, attempts = texts, []
    while True:
        chunks = _split_into_chunks(pending, chunk_chars, overlap_chars).distinct()
        attempts.append(
            materialise(
                _merge_chunk_counts(
                    _encode_chunks(chunks, tokenizer, chunk_chars, overlap_chars)
                )
            )
        )
        unaligned = attempts[-1].filter("NOT aligned")
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, attempts).filter("aligned")
        pending = texts.join(unaligned, "digest", "left_semi")
        overlap_chars *= _RETRY_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into one row per `chunk_chars` characters, each extended by the next `overlap_chars`."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        full_texts = batch["text"].to_pylist()
        chunk_starts = [
            (row, start)
            for row, text in enumerate(full_texts)
            for start in range(0, max(1, len(text) - overlap_chars), chunk_chars)
        ]
        return {
            "origin": [row for row, _ in chunk_starts],
            "start": [start for _, start in chunk_starts],
            "text": [
                full_texts[row][start : start + chunk_chars + overlap_chars]
                for row, start in chunk_starts
            ],
        }

    return map_slices(texts, split_batch, "start long, text string", keep=["digest"])


def _encode_chunks(
    chunks: DataFrame, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return each chunk's token count and the word starts in its two overlaps, keyed by offset in the full text.

    `head` maps a word start to the number of the chunk's tokens before it, and `tail` to the number from it onwards.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        counts, heads, tails = [], [], []
        for start, text in zip(
            batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            n_tokens, word_starts = tokenizer.word_starts(text)
            safe_range = range(tokenizer.look_ahead, len(text) - tokenizer.look_ahead)
            # Skip the first and last words: they may be truncated, and normalising a fragment can affect its neighbour.
            stable_starts = [
                (offset, n_before)
                for offset, n_before in word_starts[1:-1]
                if offset in safe_range
            ]
            counts.append(n_tokens)
            heads.append(
                {
                    start + offset: n_before
                    for offset, n_before in stable_starts
                    if offset < overlap_chars
                }
            )
            tails.append(
                {
                    start + offset: n_tokens - n_before
                    for offset, n_before in stable_starts
                    if offset >= chunk_chars
                }
            )
        return {"n_tokens": counts, "head": heads, "tail": tails}

    schema = "n_tokens long, head map<long, long>, tail map<long, long>"
    return map_slices(chunks, encode_batch, schema, keep=["digest", "start"])


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts for each text, excluding overlap tokens beyond the splice points.

    `aligned` is true if every pair of adjacent chunks has a splice point.
    """
    with_next_head = encoded_chunks.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("digest").orderBy("start"))
    )
    splice_point = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    overlap_tokens = F.try_element_at("tail", splice_point) + F.try_element_at(
        "next_head", splice_point
    )
    spliced = with_next_head.withColumn(
        "surplus", F.when(F.col("next_head").isNull(), 0).otherwise(overlap_tokens)
    )
    return spliced.groupBy("digest").agg(
        F.expr("every(surplus IS NOT NULL) AS aligned"),
        F.expr("sum(n_tokens - surplus) AS n_tokens"),
    )
