"""Atomic, versioned output directories.

Each write goes to a new subdirectory, which is visible to readers only once its commit marker exists. Partial output
from an interrupted run is never read, so nothing has to be overwritten or deleted. Concurrent writers are unsupported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from slideloom.runtime import resolve_hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


class Version(NamedTuple):
    """A committed write. `kind` is a single-word label chosen by the writer."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A directory that stores each write as a numbered version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        file_system, marker_dir = resolve_hadoop_path(
            self.spark, f"{self.root}/_finished"
        )
        if not file_system.exists(marker_dir):
            return []
        return sorted(
            self._version(status.getPath().getName())
            for status in file_system.listStatus(marker_dir)
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return versions[-1].path

    @contextmanager
    def new_version(
        self, kind: str = "run", version_no: int | None = None
    ) -> Iterator[str]:
        """Yield the output path for a new version, and commit it if the context exits without an error."""
        if version_no is None:
            version_no = (
                max((version.number for version in self.versions()), default=-1) + 1
            )
        dir_name = f"{version_no:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{dir_name}"
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{self.root}/_finished/{dir_name}"
        )
        file_system.create(marker_path, False).close()

    def _version(self, dir_name: str) -> Version:
        version_no, kind, _ = dir_name.split("-")
        return Version(int(version_no), kind, f"{self.root}/{dir_name}")
