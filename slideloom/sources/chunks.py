"""Split work on many slides into chunks that are committed sequentially.

Filtering a lazy input once per chunk would recompute it in full each time. Instead, each input is staged once,
partitioned by slide ID range, and each chunk reads only its own partition. Tables whose files are already clustered by
slide ID, such as the output of `ingest_scans` and of earlier stages, are read in place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import range_bucket
from slideloom.runtime import (
    LARGE_ROW_PARQUET_OPTIONS,
    create_local_df,
    passing_folder,
    get_optimised_plan,
    run_concurrently,
)
from slideloom.sources.versions import path_exists

# Approximate number of slides per commit, which bounds the work lost if a run is interrupted.
CHUNK_SLIDES = 16_384

_SAMPLES_PER_CHUNK = 16
# Staging costs a read, a shuffle, a write and another read, so scanning the files up to this many times is cheaper.
_MAX_READS = 3
# Plan operators that allow a slide ID predicate to be pushed down to the file scan.
_PUSHDOWN_OPERATORS = {
    "Project",
    "Filter",
    "Union",
    "Join",
    "Relation",
    "LocalRelation",
}
# Matches a plan that only projects columns from a single Parquet table.
_PARQUET_SCAN_PATTERN = (
    r"(Project \[\w+#\w+(, \w+#\w+)*\]\n\+- )?Relation \[[^\n]*\] parquet\s*"
)


def chunk_cuts(slides: DataFrame) -> list[str]:
    """Return the slide IDs at chunk boundaries. Sampling is hash-based, so re-chunking a chunk never splits it."""
    is_sampled = (
        F.pmod(F.xxhash64("slide_id"), max(CHUNK_SLIDES // _SAMPLES_PER_CHUNK, 1)) == 0
    )
    sampled_ids = sorted(
        slide_id
        for (slide_id,) in slides.select("slide_id").filter(is_sampled).collect()
    )
    step = min(CHUNK_SLIDES, _SAMPLES_PER_CHUNK)
    return sampled_ids[step::step]


@contextmanager
def staged_chunks(
    slides: DataFrame, inputs: Sequence[DataFrame], only_theirs: bool = False
) -> Iterator[Iterator[list[DataFrame]]]:
    """Yield an iterator of chunks, each with a subset of `slides` and every input's rows in the same ID range.

    If `only_theirs` is set, the inputs are also semi-joined to the chunk's slides. Work that fits in one chunk is not
    staged. Staged copies are deleted when the context exits, so results derived from a chunk must be written by then.
    """

    def filter_to_slides(rows: DataFrame, target_slides: DataFrame) -> DataFrame:
        return join_lookup(rows, target_slides, "left_semi") if only_theirs else rows

    if not (cuts := chunk_cuts(slides)):
        yield iter([[slides, *(filter_to_slides(rows, slides) for rows in inputs)]])
        return
    with passing_folder(slides.sparkSession, "chunks") as staging_dir:
        read_chunk_slides = _stage(slides, cuts, f"{staging_dir}/slides")

        def prepare_reader(
            input_index: int, rows: DataFrame
        ) -> Callable[[int], DataFrame]:
            if _is_range_clustered(rows, cuts):
                read_chunk_files = _make_chunk_reader(rows, cuts)
                return lambda chunk_no: filter_to_slides(
                    _filter_to_chunk(read_chunk_files(chunk_no), cuts, chunk_no),
                    read_chunk_slides(chunk_no),
                )
            return _stage(
                filter_to_slides(rows, slides), cuts, f"{staging_dir}/{input_index}"
            )

        readers = run_concurrently(
            slides.sparkSession,
            *(partial(prepare_reader, *args) for args in enumerate(inputs)),
        )
        yield (
            [read(chunk_no) for read in (read_chunk_slides, *readers)]
            for chunk_no in range(len(cuts) + 1)
        )


@contextmanager
def staged_once(slides: DataFrame, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows`, staged if needed so that repeated `staged_chunks` calls on `slides` can read them in place.

    Any staged copy is deleted when the context exits, so results derived from the rows must be written by then.
    """
    if not (cuts := chunk_cuts(slides)) or _is_range_clustered(rows, cuts):
        yield rows
        return
    with passing_folder(rows.sparkSession, "chunks") as staging_dir:
        _stage(rows, cuts, staging_dir)
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            staging_dir, recursiveFileLookup=True
        )


def _is_range_clustered(rows: DataFrame, cuts: Sequence[str]) -> bool:
    """Check whether predicate pushdown and Parquet statistics let most chunks skip each file. Reads only slide IDs."""
    if (
        not set(re.findall(r"(?m)^\W*(\w+)", get_optimised_plan(rows)))
        <= _PUSHDOWN_OPERATORS
    ):
        return False
    if not (files := rows.inputFiles()) or not all(
        file.endswith(".parquet") for file in files
    ):
        return False
    size_aggs = exprs("sum((last - first + 1) * file_size)", "sum(file_size)")
    scanned_bytes, total_bytes = (
        _get_file_chunk_ranges(rows, cuts).agg(*size_aggs).first()
    )
    return (
        not total_bytes
        or scanned_bytes <= min(_MAX_READS, (len(cuts) + 2) / 2) * total_bytes
    )


def _get_file_chunk_ranges(rows: DataFrame, cuts: Sequence[str]) -> DataFrame:
    """Return the `file_path` and `file_size` of each input file, with the `first` and `last` chunk it overlaps."""
    slide_ids = rows.sparkSession.read.schema("slide_id string").parquet(
        *map(_uri_to_read_path, rows.inputFiles())
    )
    by_file = slide_ids.groupBy("_metadata.file_path", "_metadata.file_size")
    id_ranges = by_file.agg(*exprs("min(slide_id) AS low", "max(slide_id) AS high"))
    last_chunk = F.when(F.col("high").isNull(), len(cuts)).otherwise(
        range_bucket("high", cuts)
    )
    return id_ranges.withColumns(
        {"first": range_bucket("low", cuts), "last": last_chunk}
    ).drop("low", "high")


def _uri_to_read_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape its glob characters, so that it matches exactly that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _make_chunk_reader(
    rows: DataFrame, cuts: Sequence[str]
) -> Callable[[int], DataFrame]:
    """Build a reader that prunes a plain Parquet scan to the files overlapping a chunk. Other inputs pass through.

    Spark sizes tasks from all the files in a scan, so a filter alone would leave a chunk with only one or two tasks.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    is_plain_scan = re.fullmatch(_PARQUET_SCAN_PATTERN, get_optimised_plan(rows))
    if not is_plain_scan or not set(rows.dtypes) <= set(
        spark.read.parquet(_uri_to_read_path(files[0])).dtypes
    ):
        return lambda chunk_no: rows
    file_ranges = _get_file_chunk_ranges(rows, cuts).collect()

    def read_chunk(chunk_no: int) -> DataFrame:
        chunk_paths = [
            _uri_to_read_path(file.file_path)
            for file in file_ranges
            if file.first <= chunk_no <= file.last
        ]
        return (
            spark.read.schema(rows.schema).parquet(*chunk_paths)
            if chunk_paths
            else rows
        )

    return read_chunk


def _filter_to_chunk(rows: DataFrame, cuts: Sequence[str], chunk_no: int) -> DataFrame:
    if chunk_no > 0:
        rows = rows.filter(F.col("slide_id") >= cuts[chunk_no - 1])
    return (
        rows.filter(F.col("slide_id") < cuts[chunk_no])
        if chunk_no < len(cuts)
        else rows
    )


def _stage(
    rows: DataFrame, cuts: Sequence[str], path: str
) -> Callable[[int], DataFrame]:
    """Write the rows partitioned by chunk, and return a function that reads one chunk.

    Rebalancing stops every task from writing a small file per chunk, while still splitting a large chunk across tasks.
    Chunks are processed one at a time, so even a small one is split into roughly one file per core.
    """
    spark = rows.sparkSession
    has_large_rows = any(dtype.startswith("array<struct") for _, dtype in rows.dtypes)
    hash_bucket = F.pmod(F.hash("slide_id"), 2 * spark.sparkContext.defaultParallelism)
    chunked_df = rows.withColumns(
        {"chunk_no": range_bucket("slide_id", cuts), "chunk_share": hash_bucket}
    )
    chunked_df = chunked_df.hint("rebalance", "chunk_no", "chunk_share").drop(
        "chunk_share"
    )
    chunked_df.write.options(
        **(LARGE_ROW_PARQUET_OPTIONS if has_large_rows else {})
    ).partitionBy("chunk_no").parquet(path)

    def read_chunk(chunk_no: int) -> DataFrame:
        if not path_exists(spark, partition_path := f"{path}/chunk_no={chunk_no}"):
            return create_local_df(spark, [], rows.schema)
        return spark.read.schema(rows.schema).parquet(partition_path)

    return read_chunk
