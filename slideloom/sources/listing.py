"""Build DataFrames from the files in a directory tree. Listings are batched to handle directories of any size.

Mounted file systems are traversed breadth-first on the executors. Other paths are listed through the Hadoop file system
for their scheme, with the session's credentials. Python workers cannot access it, so the driver paginates the listing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.runtime import (
    create_local_df,
    resolve_hadoop_path,
    materialise,
    new_scratch_path,
    spread,
)
from slideloom.sources.versions import qualified_path

PAGE_FILES = 20_000

_LISTING_SCHEMA = "full_path string, size_bytes bigint, modified_ms bigint"
# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def normalise_path(spark: SparkSession, path: str) -> str:
    """Return a path in the format used by listings: absolute, and without a scheme if it is local."""
    return qualified_path(spark, path).removeprefix("file:")


def reach(uri: str) -> tuple[FileSystem, str]:
    """Resolve a listed path to an Arrow file system and the path within it. Intended for use on executors."""
    scheme, separator, rest = uri.partition("://")
    return FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + separator + rest)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under `root`, regardless of name or size, with the `slide_files` schema. No file is opened.

    On mounted file systems, symlinks to directories are not followed.
    """
    root = normalise_path(spark, root)
    files = (
        _list_mounted_files(spark, root)
        if root.startswith("/")
        else _list_files_paginated(spark, root)
    )
    return files.selectExpr(
        "full_path", "size_bytes", "timestamp_millis(modified_ms) AS modified_at"
    )


def _scan_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for directory in (
        directory for batch in batches for directory in batch["path"].to_pylist()
    ):
        with os.scandir(directory) as entries:
            files_and_dirs = (
                entry
                for entry in entries
                if entry.is_file() or entry.is_dir(follow_symlinks=False)
            )
            for page in batched(files_and_dirs, PAGE_FILES):
                yield pa.record_batch(
                    {
                        "path": [e.path for e in page],
                        "is_file": [e.is_file() for e in page],
                    }
                )


def _stat_file(file: KernelRow) -> Columns:
    stat_results = []
    with suppress(FileNotFoundError):
        stat_results.append(os.stat(file.path))
    return {
        "full_path": [file.path.decode(errors="replace") for _ in stat_results],
        "size_bytes": [stat.st_size for stat in stat_results],
        "modified_ms": [stat.st_mtime_ns // 1_000_000 for stat in stat_results],
    }


def _list_mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """List each directory's names in one task, then distribute the stat calls (one request each) across all tasks."""
    pending_dirs = create_local_df(spark, [(os.fsencode(root),)], "path binary")
    levels = []
    while not pending_dirs.isEmpty():
        levels.append(
            materialise(
                spread(pending_dirs, "path").mapInArrow(
                    _scan_directories, "path binary, is_file boolean"
                )
            )
        )
        pending_dirs = levels[-1].filter("NOT is_file").select("path")
    files = spread(reduce(DataFrame.union, levels).filter("is_file"), "path")
    return materialise(map_rows(files, _stat_file, _LISTING_SCHEMA, keep=()))


def _list_files_paginated(spark: SparkSession, root: str) -> DataFrame:
    """List files on the driver, writing each page to the shared scratch directory before fetching the next."""
    file_system, hadoop_path = resolve_hadoop_path(spark, root)

    def iter_files() -> Iterator[tuple[str, int, int]]:
        listing = file_system.listFiles(hadoop_path, True)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    scratch_dir = new_scratch_path(spark, "listing")
    create_local_df(spark, [], _LISTING_SCHEMA).write.parquet(scratch_dir)
    for page in batched(iter_files(), PAGE_FILES):
        create_local_df(spark, page, _LISTING_SCHEMA).coalesce(1).write.parquet(
            scratch_dir, "append"
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(scratch_dir)


def read_annotation_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the `<slide_id>.xml` and `<slide_id>.txt` files under `root` with the `annotation_files` schema."""
    root = normalise_path(spark, root)

    def read_file(file: KernelRow) -> Columns:
        file_system, arrow_root = reach(root)
        with file_system.open_input_stream(
            arrow_root + file.full_path.removeprefix(root)
        ) as stream:
            return {"content": [stream.read()]}

    files = (
        list_files(spark, root)
        .select("full_path")
        .filter("right(full_path, 4) IN ('.xml', '.txt')")
    )
    return map_rows(
        spread(files, "full_path"), read_file, "content binary", ["full_path"]
    ).selectExpr(
        "full_path AS file_path",
        "substring_index(left(full_path, length(full_path) - 4), '/', -1) AS slide_id",
        "make_valid_utf8(string(content)) AS body",
    )
