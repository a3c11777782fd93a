"""Apply a NumPy kernel to rows that each hold a bounded unit of work, such as an image block."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slideloom.runtime import limit_arrow_batch_size, freeze_worker_gc

# Equal-length columns keyed by name. Kernels use this format for output rows and to read and write arrays of structs.
Columns = Mapping[str, Any]
KernelRow = SimpleNamespace
Kernel = Callable[[KernelRow], Columns | Iterator[Columns]]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Flush buffered results at this size, since serializing them for Spark copies them several times.
_FLUSH_BYTES = 1 << 20
# Approximate memory overhead of a Python object, which dominates the size of small results.
_OBJECT_BYTES = 128


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: StructType
) -> DataFrame:
    """Run `mapInArrow` with small batches, fusing consecutive transforms into one Python worker.

    Fusion applies when `df` is the unmodified, uncached result of another `map_batches` call. Without it, Spark would
    start a Python process per transform and task, and pass every row between them through the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    lineage = None if df.is_cached else vars(df).get("_source_and_steps")
    source_df, upstream_transforms = lineage or (df, ())
    transforms = (*upstream_transforms, transform)

    def apply_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for transform_fn in transforms:
            batches = transform_fn(batches)
        yield from batches
        # Workers are reused, so each would otherwise retain the peak memory of its largest task.
        pa.default_memory_pool().release_unused()

    result_df = source_df.mapInArrow(apply_transforms, schema)
    result_df._source_and_steps = source_df, transforms
    return result_df


def map_rows(
    df: DataFrame, kernel: Kernel, schema: str, keep: Sequence[str] = ("slide_id",)
) -> DataFrame:
    """Flat-map `kernel` over the rows of `df`, returning the `keep` columns followed by the `schema` columns.

    A kernel that can produce large output for one row should yield it in chunks, which are streamed downstream.
    """
    kernel_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(kernel_schema)
    keep = list(keep)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[Columns]
    ) -> pa.RecordBatch:
        source_indices = np.repeat(
            row_indices, [len(result[arrow_schema[0].name]) for result in results]
        )
        passthrough_columns = {name: batch[name].take(source_indices) for name in keep}
        return pa.record_batch(
            passthrough_columns
            | {
                f.name: _to_arrow([r[f.name] for r in results], f.type)
                for f in arrow_schema
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for row_idx, result in _apply_kernel(batch, kernel):
                row_indices.append(row_idx)
                results.append(result)
                buffered_bytes += _estimate_bytes(result)
                if buffered_bytes >= _FLUSH_BYTES:
                    yield build_output_batch(batch, row_indices, results)
                    row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return map_batches(
        df,
        process_batches,
        StructType([df.schema[name] for name in keep] + kernel_schema.fields),
    )


def _apply_kernel(
    batch: pa.RecordBatch, kernel: Kernel
) -> Iterator[tuple[int, Columns]]:
    """Yield (input row index, output chunk) for each chunk the kernel produces."""
    for row_idx, row in enumerate(_iter_rows(batch)):
        output = kernel(row)
        for chunk in output if isinstance(output, Iterator) else [output]:
            yield row_idx, chunk


def _iter_rows(batch: pa.RecordBatch) -> Iterator[KernelRow]:
    for values in zip(*map(_from_arrow, batch.columns), strict=True):
        yield KernelRow(**dict(zip(batch.schema.names, values, strict=True)))


def _from_arrow(column: pa.Array) -> Iterator[Any]:
    """Convert an Arrow column to Python values. Arrays of structs become NumPy columns, which are empty for nulls.

    Numeric fields are zero-copy views. Pixel data has to be copied out of the batch, so it is converted row by row.
    """
    if not (
        pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type)
    ):
        return (scalar.as_py() for scalar in column)
    field_arrays = {
        field.name: column.values.field(field.name) for field in column.type.value_type
    }
    field_arrays |= {
        name: np.asarray(values)
        for name, values in field_arrays.items()
        if pa.types.is_primitive(values.type)
    }
    row_bounds = pairwise(column.offsets.to_pylist())
    return (
        {name: np.asarray(values[start:end]) for name, values in field_arrays.items()}
        for start, end in row_bounds
    )


def _to_arrow(chunks: Sequence[Any], arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_list(arrow_type):
        rows = list(chain(*chunks))
        fields = list(arrow_type.value_type)
        offsets = np.cumsum(
            [0, *(len(row[fields[0].name]) for row in rows)], dtype=np.int32
        )
        field_arrays = [
            _to_arrow([row[field.name] for row in rows], field.type) for field in fields
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(field_arrays, fields=fields), arrow_type
        )
    if chunks and all(isinstance(chunk, np.ndarray) for chunk in chunks):
        return pa.array(np.concatenate(chunks), arrow_type)
    return pa.array(list(chain(*chunks)), arrow_type)


def _estimate_bytes(value: Any) -> int:
    if isinstance(value, np.ndarray):
        return _OBJECT_BYTES + value.nbytes
    if isinstance(value, dict | list):
        return _OBJECT_BYTES + sum(
            map(_estimate_bytes, value.values() if isinstance(value, dict) else value)
        )
    return len(value) if isinstance(value, bytes | str) else 8
