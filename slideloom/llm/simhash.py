"""Near-duplicate detection with SimHash, using an exact search over pivot distance tables.

For each distinct fingerprint, the Hamming distances to 64 fixed pivots are computed. By the triangle inequality, the
difference between two fingerprints' distances to any pivot is a lower bound on the distance between them. Pairs whose
bound exceeds the threshold are pruned, and only the remaining candidates are verified by exact Hamming distance.

A single table of all fingerprints would take quadratic time, so Spark first partitions them into small cells such that
any two within the threshold share a cell (see `_assign_cells`), and each cell builds its own table. A cell emits a
spanning forest instead of all matching pairs, so a large cluster of near-duplicates yields at most one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slideloom.llm.batches import map_slices, sanitize_text
from slideloom.llm.components import find_component_roots, union_sets
from slideloom.llm.frames import passthrough_struct, with_salt_counts
from slideloom.runtime import materialise, spread

# The rows of a Hadamard matrix. They are orthogonal, so the distances of two fingerprints that are d bits apart differ
# by at least the square root of d for some pivot.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)

_MAX_SHINGLES_PER_BATCH = 1 << 16
_TARGET_BUCKET_ROWS = 128
_MAX_KEY_BLOCKS = 4


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash fingerprinting and matching settings.

    Shingles of `shingle_words` words are hashed with `seed`. Fingerprints match if their Hamming distance is at most
    `max_bits`. `part_rows` only affects performance: a cell holds at most about twice that many fingerprints.
    """

    shingle_words: int = 4
    max_bits: int = 4
    seed: int = 42
    part_rows: int = 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.part_rows) < 1 or not 0 <= self.max_bits <= 16:
            raise ValueError(
                "shingle_words and part_rows must be positive, and max_bits between 0 and 16"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash of `text` as a signed 64-bit integer, or 0 if it has no words.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is ASCII-lowercased and
        split on ASCII whitespace. A text with fewer than `shingle_words` words forms a single shingle.
        """
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(self.shingle_words, len(words)))
        )
        hashes = map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted, strict=False)),
            repeat(self.seed),
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_BATCH), ">u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hash_batch)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id in the row's connected component, or null if all of its ids are null. Matching
    depends only on the text, so rows with null or duplicate ids each get an output row. Null texts and texts without
    words have fingerprint 0, which is matched like any other. Long texts are hashed in full, with memory proportional
    to their word count. Other columns are ignored, and empty input gives an empty result.
    """
    members = _members(docs, settings)
    components = materialise(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return members.join(components, "root").select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each group in `near_duplicate_groups`.

    Null ids sort last. Exactly one row is kept per group, even if that row has duplicates.
    """
    # The join and the deduplication use the same plain, non-null keys, so the texts are shuffled only once.
    join_keys = ["id_hash", "text_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    min_member = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias(
        "leader"
    )
    canonical_keys = (
        _members(docs, settings)
        .groupBy("root")
        .agg(min_member)
        .select("leader.*")
        .select(id_hash, "text_hash")
    )
    keyed_docs = docs.select(
        passthrough_struct(docs, []),
        id_hash,
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    return (
        keyed_docs.join(materialise(canonical_keys), join_keys)
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _members(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint` and `root` (the smallest fingerprint in its group)."""

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        return {
            "fingerprint": [
                settings.fingerprint(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        }

    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    fingerprints = materialise(
        map_slices(
            texts,
            compute_fingerprints,
            "fingerprint long",
            keep=["doc_id", "text_hash"],
        )
    )
    roots = find_component_roots(
        link_fingerprints(fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def link_fingerprints(df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return `fingerprint` edges (`a`, `b`) that give the same connected components as all pairs within `max_bits`."""
    cells = _assign_cells(materialise(df.select("fingerprint").distinct()), settings)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            yield _spanning_links(
                batch["cell"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                settings.max_bits,
            )

    return (
        spread(cells, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
    )


def bucket_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_bits` are equal under at least one mask.

    If the bits are split into `max_bits` + k blocks, at least k blocks must be identical. A larger k means more masks
    but fewer chance collisions, so k grows with the number of fingerprints.
    """
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = max_bits + key_blocks
        if n_fingerprints <= _TARGET_BUCKET_ROWS * 2 ** (64 * key_blocks / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_cells(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Assign fingerprints to cells, each of which is a bucket of fingerprints that are equal under a mask.

    Oversized buckets are salted into parts, and each pair of parts forms its own cell.
    """
    masks = ", ".join(
        f"{mask}L" for mask in bucket_masks(fingerprints.count(), settings.max_bits)
    )
    masked = fingerprints.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    buckets = masked.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    salted = with_salt_counts(buckets, "bucket", settings.part_rows).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), n_parts) AS own",
        "explode(sequence(0, n_parts - 1)) AS other",
    )
    salt_pairs = salted.filter("own != other OR n_parts = 1")
    return salt_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
        "fingerprint",
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield combined.slice(0, last_cell_start)
        carryover = [combined.slice(last_cell_start)]
    yield from carryover


def _spanning_links(
    cells: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to the root of its connected component within the cell.

    Each cell is sorted by distance to the first pivot, and a row is compared with later rows only while the difference
    in that distance is at most `max_bits`.
    """
    distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).astype(
        np.int8
    )
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(cells))
    active = np.arange(len(cells))
    for step in range(1, len(cells)):
        active = active[active + step < len(cells)]
        neighbours = active + step
        active = active[
            (cells[neighbours] == cells[active])
            & (distances[neighbours, 0] - distances[active, 0] <= max_bits)
        ]
        if not len(active):
            break
        unlinked = active[roots[active] != roots[active + step]]
        candidates = unlinked[
            np.abs(distances[unlinked] - distances[unlinked + step]).max(axis=1)
            <= max_bits
        ]
        verified = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + step]) <= max_bits
        ]
        union_sets(roots, verified, verified + step)
    non_roots = np.flatnonzero(roots != np.arange(len(cells)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )
