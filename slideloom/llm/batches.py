"""Helpers for running NumPy and Arrow kernels over text in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters, keeping the column name."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def slice_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most `max_bytes` in `column`, not counting each slice's first row."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    keep: Sequence[str] = (),
    sized_by: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each slice of rows and return the `keep` columns followed by its `schema` columns.

    A kernel that does not map rows one-to-one must also return "origin", the input row index of each output row.
    """
    kernel_schema = StructType.fromDDL(schema)
    arrow_schema, keep = to_arrow_schema(kernel_schema), list(keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch, sized_by, max_bytes):
                columns = kernel(rows)
                passthrough = (
                    rows.select(keep).take(columns["origin"])
                    if "origin" in columns
                    else rows.select(keep)
                )
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    passthrough.columns + arrays, keep + arrow_schema.names
                )
        # Python workers are reused, and NumPy in the next task cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_batches,
        StructType([df.schema[name] for name in keep] + kernel_schema.fields),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words, in order, with the row index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
