"""Utilities for Spark session setup, shared scratch storage and parallelism."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A Python worker needs several times the Arrow batch size in memory, and pixel rows fill Spark's 64 MB default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, and the default explain mode is slow to render.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own classes, and a per-session class loader slows down every codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs repeat the same stages for every chunk or epoch, and have more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Parquet reads and writes thousands of rows at a time by default, which is too many for multi-megabyte rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.block.row.count.limit": 128,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

# Target number of expanded rows to sort per task, and the cap on the resulting task count.
_TASK_ROWS, _MOST_TASKS = 1 << 18, 1 << 15

# Some Python versions start with a few hundred objects already frozen.
_GC_FREEZE_MIN_OBJECTS = 10_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("slideloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path inside the shared folder named by `spark.checkpoint.dir`.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="slideloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path from `new_scratch_path` and delete it on exit. All reads must finish inside the block."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `path`, using Spark's storage configuration and credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_and_read(
    df: DataFrame, path: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialise `df` as Parquet in shared scratch storage. Set `large_rows` if a row can hold a whole image block.

    The result survives executor loss and gives Spark accurate size statistics for broadcast decisions.
    """
    return write_and_read(
        df,
        new_scratch_path(df.sparkSession, "table"),
        LARGE_ROW_PARQUET_OPTIONS if large_rows else None,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` without running a job. For stored tables, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_optimised_plan(df: DataFrame) -> str:
    """Return the optimised logical plan, one operator per line, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to Spark's default parallelism."""
    for config_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if n_partitions := spark.conf.get(config_key, None):
            return int(n_partitions)
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str, n_rows: float = 0) -> DataFrame:
    """Repartition by `keys` at full parallelism before an operation that expands the rows.

    AQE sizes partitions by input bytes and would coalesce these small rows into too few tasks. Pass the expected
    output row count as `n_rows` to scale the partition count so that rows per task stay bounded as the data grows.
    """
    min_partitions = min(int(n_rows // _TASK_ROWS), _MOST_TASKS)
    return df.repartition(max(get_parallelism(df.sparkSession), min_partitions), *keys)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a limit is already configured.

    The setting is session-wide and read at execution time, so it is not restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def freeze_worker_gc() -> None:
    """Exclude already loaded objects from cyclic garbage collection, once per Python worker. Call inside a task.

    Spark runs GC in reused workers after every task. With NumPy, pandas and Arrow loaded this takes about
    100 ms, which delays the next job when many short jobs run in sequence.
    """
    if gc.get_freeze_count() < _GC_FREEZE_MIN_OBJECTS:
        gc.freeze()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as settings, without using Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
