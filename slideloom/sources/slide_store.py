"""Incremental storage for a pipeline stage's results, tracking which slides are complete and with which settings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.functions.naming import sanitize_folder_name
from slideloom.operators.lookups import join_lookup
from slideloom.runtime import (
    create_local_df,
    materialise,
    run_concurrently,
    write_and_read,
)
from slideloom.settings import digest
from slideloom.sources.chunks import staged_chunks
from slideloom.sources.versions import Version, VersionedFolder, path_exists

log = logging.getLogger(__name__)

# A table with more files than this gets a slide-to-file index.
UNINDEXED_FILES = 32
FAULT_SCHEMA = "slide_id string, stage string, reason string, attempts int"

# Commit kinds: a chunk only inserts slides, also replaces some, or also includes failed slides.
_ADDED = "added"
_REDONE = "redone"
_FAULTY = "faulty"
_FILE_INDEX_SUFFIX = "_by_file"


def with_digest(slides: DataFrame, df: DataFrame, digest_column: str) -> DataFrame:
    """Add a hash of each slide's distinct rows in `df` as `digest_column`, so that a store can detect changes."""
    digests = df.groupBy("slide_id").agg(
        F.bit_xor(F.xxhash64(*df.columns)).alias(digest_column)
    )
    return slides.join(digests, "slide_id", "left")


class SlideStore:
    """One or more Parquet tables keyed by `slide_id`, plus a table of the completed slides and their attributes.

    A slide is complete once it is listed in that table, even if it has no rows, until its attributes or the stage's
    settings change. Data and completion records are committed atomically, one chunk at a time, so a partially written
    slide is simply reprocessed. So is a failed slide, which has no rows and appears in `faults` until it succeeds.

    Slides share files, because partitioning by slide would create millions of small files. Rows are sorted by slide
    within each file, so Parquet statistics let a single-slide read skip the others. The output is partitioned by the
    attributes in `grouped_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[str] = ("rows",),
        grouped_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.tables = tuple(tables)
        self._grouped_by = tuple(grouped_by)
        self._folder = VersionedFolder(spark, root)
        self._n_earlier = len(self._folder.versions())
        self._chunk_faults: list[DataFrame] = []

    def is_empty(self) -> bool:
        """Return True if no write has been committed yet."""
        return not self._folder.versions()

    def slides(self) -> DataFrame:
        """Return the completed slides and their stored attributes."""
        return self.read("slides").drop("recipe")

    def lineage(self, *attributes: str) -> DataFrame:
        """Return the completed slides with `attributes` and `made_from`, a hash that changes on reprocessing.

        A downstream stage that includes `made_from` in its own attributes reprocesses a slide whenever this one does.
        """
        return self._newest("slides").selectExpr(
            "slide_id", *attributes, "xxhash64(recipe, stored_in) AS made_from"
        )

    def new_slides(self) -> DataFrame:
        """Return the IDs of the slides written since this instance was created."""
        return (
            self._newest("slides")
            .filter(f"stored_in >= {self._n_earlier}")
            .select("slide_id")
        )

    def attempts(self) -> DataFrame:
        """Return a `FAULT_SCHEMA` row per slide ever attempted, with the `stage` and `reason` of its latest attempt."""
        versions = self._versions()
        attempts_df = self._scan(versions, "slides").selectExpr(
            "slide_id", "string(NULL)", "string(NULL)", "stored_in"
        )
        if faulty_versions := [
            version for version in versions if version.kind == _FAULTY
        ]:
            attempts_df = attempts_df.union(self._scan(faulty_versions, "faults"))
        agg_exprs = exprs(
            "max_by(struct(stage, reason), stored_in) AS last",
            "int(count(*)) AS attempts",
        )
        by_slide = attempts_df.toDF("slide_id", "stage", "reason", "stored_in").groupBy(
            "slide_id"
        )
        return by_slide.agg(*agg_exprs).select("slide_id", "last.*", "attempts")

    def faults(self) -> DataFrame:
        """Return the `attempts` rows for slides whose latest attempt failed."""
        if not any(version.kind == _FAULTY for version in self._folder.versions()):
            return create_local_df(self.spark, [], FAULT_SCHEMA)
        return self.attempts().filter("reason IS NOT NULL")

    def read(self, table: str = "rows") -> DataFrame:
        """Read a table, keeping only the latest rows for reprocessed slides."""
        return self._newest(table).drop("stored_in")

    def read_slide(self, slide_id: str, table: str = "rows") -> DataFrame:
        """Read one completed slide's rows, scanning only the files that contain them."""
        slide_filter = F.col("slide_id") == slide_id
        (version_no,) = (
            self._newest("slides").filter(slide_filter).agg(F.max("stored_in")).first()
        )
        if version_no is None:
            raise KeyError(f"{slide_id} is not stored in {self._folder.root}")
        table_dir = f"{self._versions()[version_no].path}/{table}"
        files = []
        if path_exists(self.spark, table_dir + _FILE_INDEX_SUFFIX):
            file_index = self.spark.read.parquet(table_dir + _FILE_INDEX_SUFFIX).filter(
                slide_filter
            )
            files = [f"{table_dir}/{row.file}" for row in file_index.collect()]
        return (
            self._parquet(*(files or [table_dir]))
            .filter(slide_filter)
            .drop("stored_in")
        )

    def update(
        self,
        slides: DataFrame,
        build: Callable[..., DataFrame],
        *inputs: DataFrame,
        settings: Any = None,
        redo: bool = False,
    ) -> DataFrame:
        """Run `update_tables` on a single-table store."""
        (df,) = self.update_tables(
            slides, lambda *dfs: [build(*dfs)], *inputs, settings=settings, redo=redo
        )
        return df

    def update_tables(
        self,
        slides: DataFrame,
        build: Callable[..., Sequence[DataFrame]],
        *inputs: DataFrame,
        settings: Any = None,
        redo: bool = False,
    ) -> list[DataFrame]:
        """Upsert slides that are missing or whose attributes or `settings` changed, and return rows for all `slides`.

        `build` receives the `inputs` for one chunk of pending slides (all are pending if `redo` is set). It returns one
        DataFrame per table, with rows for `slides` only. Each input is computed once, regardless of the chunk count.
        """
        fingerprint = F.xxhash64(
            F.to_json(F.struct(*sorted(slides.columns))), F.lit(digest(settings))
        )
        requested_df = slides.withColumn("recipe", fingerprint)
        if self.is_empty():
            chunks = self._work_off(requested_df, build, inputs, _ADDED)
            return (
                chunks[0]
                if len(chunks) == 1
                else [self.read(table) for table in self.tables]
            )

        comparison_df = requested_df.join(
            self.read("slides").selectExpr("slide_id", "recipe AS stored"),
            "slide_id",
            "left",
        )
        comparison_df = materialise(comparison_df)
        pending_df = comparison_df.filter("true" if redo else "NOT recipe <=> stored")
        n_pending, n_stale = pending_df.selectExpr("count(*)", "count(stored)").first()
        if n_pending:
            self._work_off(
                pending_df.drop("stored"), build, inputs, _REDONE if n_stale else _ADDED
            )
        return [
            join_lookup(self.read(table), comparison_df, "left_semi")
            for table in self.tables
        ]

    def without_faults(self, df: DataFrame, stage: str) -> DataFrame:
        """Materialise `df` and filter out every slide that has a row with a `fault`. Call this from within `build`.

        Those slides are recorded as failed at this `stage`, and none of their rows are written to any table.
        """
        df = materialise(df)
        if (
            "fault" not in df.columns
            or (failed_df := df.filter("fault IS NOT NULL")).isEmpty()
        ):
            return df.drop("fault")
        faults = materialise(
            failed_df.groupBy("slide_id").agg(
                F.lit(stage).alias("stage"), F.expr("min(fault) reason")
            )
        )
        log.warning(
            "%d slides failed at %s; see the faults of %s",
            faults.count(),
            stage,
            self._folder.root,
        )
        self._chunk_faults.append(faults)
        return join_lookup(df.drop("fault"), faults, "left_anti")

    def _work_off(
        self,
        slides: DataFrame,
        build: Callable[..., Sequence[DataFrame]],
        inputs: Sequence[DataFrame],
        kind: str,
    ) -> list[list[DataFrame]]:
        """Build and commit chunks sequentially, and return the tables written for each."""
        committed_chunks = []
        with staged_chunks(slides, inputs, only_theirs=not self.is_empty()) as chunks:
            for chunk_slides, *chunk_inputs in chunks:
                self._chunk_faults = []
                table_dfs = dict(
                    zip(self.tables, build(*chunk_inputs), strict=True)
                ) | {"slides": chunk_slides}
                if self._chunk_faults:
                    faults = reduce(DataFrame.union, self._chunk_faults)
                    table_dfs = {
                        table: join_lookup(df, faults, "left_anti")
                        for table, df in table_dfs.items()
                    }
                    table_dfs["faults"] = faults
                committed_chunks.append(
                    self._append(table_dfs, _FAULTY if self._chunk_faults else kind)[
                        : len(self.tables)
                    ]
                )
        return committed_chunks

    def _versions(self) -> list[Version]:
        if not (versions := self._folder.versions()):
            raise FileNotFoundError(f"nothing has been stored in {self._folder.root}")
        return versions

    def _parquet(self, *paths: str) -> DataFrame:
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def _scan(self, versions: Sequence[Version], table: str) -> DataFrame:
        return self._parquet(*(f"{version.path}/{table}" for version in versions))

    def _newest(self, table: str) -> DataFrame:
        """Read a table, excluding rows superseded by a later attempt on the same slide, even a failed one."""
        versions = self._versions()
        df = self._scan(versions, table)
        attempt_paths = [
            f"{version.path}/slides" for version in versions if version.kind != _ADDED
        ]
        attempt_paths += [
            f"{version.path}/faults" for version in versions if version.kind == _FAULTY
        ]
        if not attempt_paths:
            return df
        attempts_df = self.spark.read.schema("slide_id string, stored_in int").parquet(
            *attempt_paths
        )
        latest_attempts = attempts_df.groupBy("slide_id").agg(
            F.expr("max(stored_in) AS tried_in")
        )
        return (
            join_lookup(df, latest_attempts, "left")
            .filter("stored_in >= coalesce(tried_in, 0)")
            .drop("tried_in")
        )

    def _append(self, table_dfs: dict[str, DataFrame], kind: str) -> list[DataFrame]:
        version_no = len(self._folder.versions())

        def write_table(table: str, path: str) -> DataFrame:
            versioned_df = table_dfs[table].selectExpr(
                "*", f"{version_no} AS stored_in"
            )
            if self._grouped_by and table in self.tables:
                return self._write_grouped(
                    versioned_df, table_dfs["slides"], path
                ).drop("stored_in")
            written_df = write_and_read(
                versioned_df.sortWithinPartitions("slide_id"), path
            )
            if len(written_df.inputFiles()) > UNINDEXED_FILES:
                written_df.selectExpr(
                    "slide_id", "_metadata.file_name AS file"
                ).distinct().write.parquet(path + _FILE_INDEX_SUFFIX)
            return written_df.drop("stored_in")

        with self._folder.new_version(kind, version_no) as version_dir:
            return run_concurrently(
                self.spark,
                *(
                    partial(write_table, table, f"{version_dir}/{table}")
                    for table in table_dfs
                ),
            )

    def _write_grouped(self, df: DataFrame, slides: DataFrame, path: str) -> DataFrame:
        partition_values = slides.select(
            "slide_id",
            *(sanitize_folder_name(name).alias(name) for name in self._grouped_by),
        )
        # Write an empty file to preserve the schema even if no partition has any rows.
        df.limit(0).write.parquet(path)
        sorted_df = join_lookup(df, partition_values).sortWithinPartitions(
            *self._grouped_by, "slide_id"
        )
        sorted_df.write.mode("append").partitionBy(*self._grouped_by).parquet(path)
        return self._parquet(path)
