"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces of equal length are interchangeable, so bin packing is solved once for the whole corpus on the length histogram,
which has at most `capacity` entries. The resulting plan gives the number of sequences for each packing pattern (a
combination of lengths). Each piece's position is then derived from its rank among pieces of the same length.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.llm.batches import map_slices, sanitize_text
from slideloom.llm.bin_completion import Bins, lower_bound, pack_lengths
from slideloom.llm.frames import content_hash, passthrough_struct, with_salt_counts
from slideloom.llm.tokenizer import ENCODING_BYTES, Tokenizer
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import number_rows
from slideloom.runtime import create_local_df, materialise

log = logging.getLogger(__name__)

_PLACEMENT_SCHEMA = "length long, first_rank long, n_places long, per_sequence long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for packing sequences of up to `capacity` tokens.

    The search stops once the packing is proven optimal, or after `max_steps`. `slice_pieces` is the approximate maximum
    number of pieces ranked in one slice; it does not affect the number of sequences.
    """

    capacity: int = 2048
    max_steps: int = 500_000
    slice_pieces: int = 1 << 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.slice_pieces) < 1:
            raise ValueError("the capacity and the size of a slice must be positive")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split results longer than `capacity` into pieces of that length.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32 bytes). Null text is treated as empty and yields one piece containing only `end_id`. Each text is encoded
    whole, so memory use grows with its length. Rows with null or duplicate ids are processed normally. Other columns
    are ignored, and empty input returns an empty result.
    """
    end_token = np.array([end_id], np.uint32)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoded = tokenizer.encode(batch["text"])
        token_arrays = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        row_indices, starts, pieces = [], [], []
        for row_idx, tokens in enumerate(token_arrays):
            ids = np.concatenate([tokens, end_token], dtype="<u4")
            for start in range(0, len(ids), capacity):
                row_indices.append(row_idx)
                starts.append(start)
                pieces.append(ids[start : start + capacity].tobytes())
        return {"origin": row_indices, "start": starts, "ids": pieces}

    texts_df = docs.select("doc_id", sanitize_text())
    pieces_df = map_slices(
        texts_df,
        tokenize_batch,
        "start long, ids binary",
        keep=["doc_id"],
        max_bytes=ENCODING_BYTES,
    )
    piece_sql = f"int(start div {capacity}) AS piece"
    return pieces_df.selectExpr(
        "doc_id", piece_sql, "start", "length(ids) div 4 AS length", "ids"
    )


def pack_pieces(
    pieces: DataFrame, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and an `offset` that is contiguous from 0 in each sequence.

    Never uses more sequences than best-fit packing over all rows. The sequence count and its lower bound are logged.
    Ids start at 0 and are grouped by packing pattern, so reorder or shuffle them for training; see `order_sequences`.

    Every row is packed, including duplicates, and the result depends on row content rather than input order. Rows whose
    length is null or not between 1 and the capacity cannot be packed and get nulls. Other columns pass through, unless
    an output column of the same name replaces them. Empty input returns an empty result.
    """
    rows_df = pieces.select(
        passthrough_struct(pieces, ["sequence_id", "offset"]),
        F.col("length").cast("long"),
        content_hash(pieces).alias("content"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    materialised_df = materialise(rows_df)
    is_valid_length = F.expr(f"(length BETWEEN 1 AND {settings.capacity}) IS TRUE")
    histogram = dict(
        materialised_df.filter(is_valid_length).groupBy("length").count().collect()
    )
    bins = pack_lengths(histogram, settings.capacity, settings.max_steps)
    log.info(
        "packed %d sequences; the lower bound is %d",
        bins.total(),
        lower_bound(histogram, settings.capacity),
    )

    # Split the n pieces of the most frequent length (usually the capacity) into about sqrt(n) slices of sqrt(n) pieces.
    max_count = max(histogram.values(), default=0)
    n_slices = 1 + max(math.isqrt(max_count), max_count // settings.slice_pieces)
    # Only heavily duplicated rows can skew a slice, so salt them by their materialised row numbers.
    salt_counts_df = with_salt_counts(
        materialised_df.filter(is_valid_length), "content", settings.slice_pieces
    )
    slice_no = F.expr(
        f"pmod(content, {n_slices}) + {n_slices} * pmod(xxhash64(row_no), n_parts)"
    )
    ranked_df = number_rows(salt_counts_df, ["length"], slice_no, "content, row_no")
    placements_df = create_local_df(
        pieces.sparkSession, _iter_placements(bins), _PLACEMENT_SCHEMA
    )
    matched_df = join_lookup(ranked_df, placements_df, keys=["length"]).filter(
        "position - first_rank BETWEEN 0 AND n_places - 1"
    )
    packed_df = matched_df.selectExpr(
        "row",
        "first_sequence + (position - first_rank) div per_sequence AS sequence_id",
        "first_offset + (position - first_rank) % per_sequence * length AS offset",
    )
    return packed_df.union(
        materialised_df.filter(~is_valid_length).selectExpr("row", "NULL", "NULL")
    ).select("row.*", "sequence_id", "offset")


def order_sequences(
    packed_df: DataFrame, slots_df: DataFrame, slice_slots: int = 1 << 16
) -> DataFrame:
    """Renumber packed sequences from 0, ordered by the mix `slot` of the `doc_id` of their first (largest) piece.

    Sequences whose document has no slot come first, and ties are broken by `piece`. Rows are returned in the new order.
    """
    min_slots_df = slots_df.groupBy(F.col("doc_id").alias("slotted_id")).agg(
        F.min("slot").alias("slot")
    )
    first_pieces_df = packed_df.filter("offset = 0").select(
        "sequence_id", "doc_id", "piece", F.lit(0).alias("mix")
    )
    sequence_slots_df = first_pieces_df.join(
        min_slots_df, F.expr("doc_id <=> slotted_id"), "left"
    ).fillna(-1, ["slot"])
    ranked_df = number_rows(
        sequence_slots_df,
        ["mix"],
        F.expr(f"slot div {slice_slots}"),
        "slot, piece, sequence_id",
    )
    id_map_df = ranked_df.selectExpr(
        "sequence_id AS packed_id", "position AS ordered_id"
    )
    joined_df = packed_df.join(
        id_map_df, packed_df["sequence_id"] == id_map_df["packed_id"], "left"
    )
    columns = (
        (
            id_map_df["ordered_id"].alias(name)
            if name == "sequence_id"
            else packed_df[name]
        )
        for name in packed_df.columns
    )
    return joined_df.select(*columns).orderBy("sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    return sequences_df.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )


def _iter_placements(bins: Bins) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_SCHEMA` rows that map each length's rank ranges to sequences and offsets, per pattern."""
    next_rank, n_sequences = Counter(), 0
    for pattern, n_bins in sorted(bins.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[
                length
            ], n_bins * per_sequence, per_sequence, n_sequences, offset
            next_rank[length] += n_bins * per_sequence
            offset += per_sequence * length
        n_sequences += n_bins
