"""Versioned writes: each write goes to a new directory that becomes visible once it has a commit marker.

Readers never see partial results, and a failed write leaves the last committed version in place. Only one
writer per directory is supported at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.files import FileSystemClient
from tapeline.sources.layouts import Layout

COMMIT_MARKER = "_COMMITTED"

# Retain superseded versions for this many further writes so that in-flight reads can finish.
GRACE_VERSIONS = 10


def generate_write_label(prefix: str) -> str:
    """Generate a unique label for a write that is not a retry."""
    return f"{prefix}-{uuid.uuid4().hex}"


class VersionedFolder:
    """A directory that stores versions under ``_versions/v<number>_<attempt>_<label>``, hidden from plain reads."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._files = FileSystemClient(spark, path)
        self._versions_dir = f"{self.path}/_versions"

    def versions(self) -> list[str]:
        """Return the committed version directories, oldest first."""
        markers = self._files.find(self._versions_dir, f"v[0-9]*/{COMMIT_MARKER}")
        return [f"{self._versions_dir}/{marker.split('/')[0]}" for marker in markers]

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [
            version_dir.rpartition("/")[2].split("_", 2)[2]
            for version_dir in self.versions()
        ]

    def superseded_versions(self) -> list[str]:
        """Return the version directories that new readers no longer use. A run deletes only those it wrote itself."""
        return self._superseded(self.versions())

    @contextmanager
    def _new_version(self, label: str) -> Iterator[str]:
        """Yield an empty directory and commit it as the latest version if the block exits without an error."""
        previous_versions = self.versions()
        next_version = (
            int(
                previous_versions[-1]
                .removeprefix(f"{self._versions_dir}/v")
                .split("_")[0]
            )
            + 1
            if previous_versions
            else 1
        )
        version_dir = (
            f"{self._versions_dir}/v{next_version:010d}_{uuid.uuid4().hex[:8]}_{label}"
        )
        self._files.make_own_folder(version_dir)
        try:
            yield version_dir
            if self.versions()[-1:] != previous_versions[-1:]:
                raise RuntimeError(f"Another writer changed {self.path} meanwhile.")
        except BaseException:
            self._files.discard(version_dir)
            raise
        self._files.write(f"{version_dir}/{COMMIT_MARKER}")
        for expired_dir in self._superseded(previous_versions[:-GRACE_VERSIONS]):
            self._files.discard(expired_dir)

    def _read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given paths. If there are none, return an empty relation so Spark can eliminate joins with it."""
        if not paths:
            return self.spark.createDataFrame([], self.layout.fields).limit(0)
        return self.spark.read.schema(self.layout.fields).parquet(*paths)

    def _superseded(self, versions: list[str]) -> list[str]:
        return versions[:-1]
