"""Plain Parquet tables with atomic, idempotent writes that are safe to retry after a crash.

Each batch is written to a hidden staging directory and committed with a single rename to ``batch=<label>``.
Readers never see a partial batch, and a write with an already committed label is a no-op.
"""

import math
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.sources.streams import (
    INITIAL_GENERATION,
    ROWS_PER_TASK,
    create_file_stream_reader,
)
from tapeline.sources.versions import COMMIT_MARKER, VersionedFolder

BATCH = "batch"
MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_FILE = 2 * ROWS_PER_TASK

# Typical Parquet row size, used to convert a block size in rows to a file stream's byte limit.
_BYTES_PER_ROW = 25


class Table(VersionedFolder):
    """A Parquet file or directory that can be read, streamed, appended to or fully replaced."""

    @property
    def folder(self) -> str:
        """The location of the current Parquet data: the latest version, or the table path if there is none."""
        return (self.versions() or [self.path])[-1]

    @property
    def life(self) -> str:
        """The generation ID. It changes whenever the table is replaced, so each generation gets its own checkpoint."""
        return (
            self.folder.removeprefix(self.path).rpartition("/")[2] or INITIAL_GENERATION
        )

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        self._files.make_folder(self.path)
        self._announce()
        return self

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(
            self.folder, recursiveFileLookup=not self.layout.folders
        ).drop(BATCH)

    def read_folders(self, partitions: Collection[str]) -> DataFrame:
        """Read the data columns of the named partition directories in all batches, without listing other partitions."""
        pattern = f"{self.folder}/{BATCH}=*/{{{','.join(partitions)}}}"
        return self._read_paths(
            [pattern] if partitions and self._files.any_match(pattern) else []
        )

    def stream(self, block_size: int | None = None) -> DataFrame:
        """Stream all rows, oldest files first. A micro-batch reads whole files, about ``block_size`` rows per task."""
        reader = create_file_stream_reader(
            self.spark, block_size, _BYTES_PER_ROW
        ).schema(self._stored_schema)
        is_unpartitioned = not self.layout.folders or self._files.is_file(self.path)
        return reader.parquet(self.folder, recursiveFileLookup=is_unpartitioned).drop(
            BATCH
        )

    def append(self, df: DataFrame, label: str, block_size: int | None = None) -> None:
        """Append rows once per label, writing few files per partition, each with at most ``block_size`` rows."""
        if not self._has_taken(label):
            self.stage(df, label, block_size)
            self.release(label)
        self._announce()

    def stage(self, df: DataFrame, label: str, block_size: int | None = None) -> None:
        """Write rows to the table's hidden staging directory.

        Small blocks add per-file overhead that Spark's byte-based task sizing ignores, so with a ``block_size``
        the rows are evenly range-partitioned. That evaluates ``df`` more than once, so cache it first.
        """
        data_dir = self.folder
        if self.layout.folders and self._files.any_match(
            f"{data_dir}/{{*.parquet,{self.layout.partition_by[0]}=*}}"
        ):
            raise ValueError(
                f"{data_dir} has rows outside any batch, which an append would hide. Rewrite it first."
            )
        staging_dir = f"{data_dir}/_staging/{label}.{uuid.uuid4().hex}"
        self._write(
            self.clustered(df) if block_size else self.by_folder(df),
            staging_dir,
            block_size,
        )
        self._files.write(f"{staging_dir}/{COMMIT_MARKER}")

    def release(self, label: str) -> None:
        """Commit the batch staged under ``label``, if it is still pending."""
        data_dir = self.folder
        for marker in self._files.find(data_dir, f"_staging/{label}.*/{COMMIT_MARKER}")[
            :1
        ]:
            self._files.move(
                f"{data_dir}/{marker.rpartition('/')[0]}", f"{data_dir}/{BATCH}={label}"
            )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table's contents with ``df``. ``check`` validates the written rows and may raise to abort."""
        if not label or label not in self.labels():
            with self._new_version(label or "full") as version_dir:
                self._write(df, f"{version_dir}/{BATCH}=full")
                if check:
                    check(Table(self.spark, version_dir, self.layout).read())
        self._announce()

    def clear(self) -> None:
        """Truncate the table by committing an empty version. The old files are left in place."""
        with self._new_version("empty"):
            pass
        self._announce()

    def by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns so tasks don't each write to every partition. Spark splits skewed ones."""
        if not self.layout.folders:
            return df
        return self.layout.with_folders(df.select(self.layout.columns)).hint(
            "rebalance", *self.layout.partition_by
        )

    def clustered(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Range-partition rows by the table's sort order, so a bulk write produces few, non-overlapping files.

        The partition count is derived from ``row_count``, which may be an estimate and is computed if
        omitted. The source partition ID breaks ties, so a skewed sort key can span several ranges.
        """
        row_count = df.count() if row_count is None else row_count
        num_ranges = _range_count(row_count, self.spark.sparkContext.defaultParallelism)
        salted_df = self.layout.with_folders(df).withColumn(
            "source_partition", F.spark_partition_id()
        )
        return salted_df.repartitionByRange(
            num_ranges, *self.layout.order_by, "source_partition"
        ).select(self.layout.columns)

    @property
    def _stored_schema(self) -> str:
        partition_fields = (
            f"{column.name} {column.sql_type}" for column in self.layout.folders
        )
        return ", ".join([self.layout.fields, f"{BATCH} string", *partition_fields])

    def _has_taken(self, label: str) -> bool:
        """Return whether the batch was committed since the last truncation, even if it was later compacted."""
        generations = [self.path, *self.versions()]
        last_empty_index = max(
            (
                index
                for index, path in enumerate(generations)
                if path.endswith("_empty")
            ),
            default=0,
        )
        return any(
            self._files.exists(f"{path}/{BATCH}={label}")
            for path in generations[last_empty_index:]
        )

    def _announce(self) -> None:
        """Hook called after every change. Subclasses override it to notify other systems."""

    def _write(
        self, df: DataFrame, output_dir: str, block_size: int | None = None
    ) -> None:
        layout = self.layout
        df = layout.with_folders(df.select(layout.columns))
        if layout.order_by:
            df = df.sortWithinPartitions(
                *dict.fromkeys([*layout.partition_by, *layout.order_by])
            )
        writer = df.write.option("maxRecordsPerFile", block_size or MAX_ROWS_PER_FILE)
        writer.partitionBy(layout.partition_by).parquet(output_dir)


def _range_count(row_count: int, num_cores: int) -> int:
    """Return the number of range partitions.

    Large tables get full-size partitions. For smaller ones, count and size grow at the same rate to use more cores.
    """
    return max(
        1,
        min(num_cores, math.isqrt(row_count // MIN_ROWS_PER_RANGE)),
        row_count // ROWS_PER_TASK,
    )
