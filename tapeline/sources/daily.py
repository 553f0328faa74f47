"""Aggregate tables that upsert new and late-arriving rows by rewriting daily or hourly partitions."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import timestamp_literal, utc_date
from tapeline.scratch import cached
from tapeline.sources.layouts import Layout
from tapeline.sources.versions import VersionedFolder


class DailyTable(VersionedFolder):
    """A time-partitioned table. A version stores only the changed partitions, and reads use the latest copy of each.

    The cost of an update therefore depends on the affected partitions, not on the length of the history. Partitions
    are daily (yyyy-MM-dd) or, with ``by_hour``, hourly (yyyy-MM-ddTHH), which suits high-volume tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        time_column: str,
        *,
        by_hour: bool = False,
    ):
        super().__init__(spark, path, layout)
        self._time_column = time_column
        self._unit = "hour" if by_hour else "day"
        day = utc_date(time_column).cast("string")
        hour = F.lpad(F.hour(time_column).cast("string"), 2, "0")
        self._period = (F.concat(day, F.lit("T"), hour) if by_hour else day).alias(
            self._unit
        )

    def read(self) -> DataFrame:
        return self._read_periods(lambda partition: True)

    def read_since(self, start: datetime) -> DataFrame:
        """Return the rows at or after ``start``, pruning the partitions of earlier days."""
        first_day = start.date().isoformat()
        return self._read_periods(lambda partition: partition >= first_day).filter(
            F.col(self._time_column) >= timestamp_literal(start)
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the given rows."""
        return [
            partition for (partition,) in df.select(self._period).distinct().collect()
        ]

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
        also_rewrite: Callable[[list[str]], list[str]] | None = None,
    ) -> None:
        """Upsert rows, idempotently per ``label``. ``merge_fn`` reduces existing and new rows to one row per key.

        If merging can move a row to another partition, ``also_rewrite`` returns the partitions that may be
        affected in addition to those in ``updates_df``.
        """
        committed_labels = self.labels()
        if label in committed_labels:
            return
        if not committed_labels:
            self._replace_periods(merge_fn(updates_df), set(), label)
            return
        with cached(updates_df):
            updated_partitions = self.periods_of(updates_df)
            partitions = set(updated_partitions).union(
                also_rewrite(updated_partitions)
                if also_rewrite and updated_partitions
                else []
            )
            existing_df = self._read_periods(
                lambda partition: partition in partitions
            ).select(updates_df.columns)
            self._replace_periods(
                merge_fn(updates_df.unionByName(existing_df)), partitions, label
            )

    def clear(self) -> None:
        """Truncate the table by committing an empty version of every partition."""
        self._replace_periods(
            self._read_paths([]),
            set(self._version_of_each_period(self.versions())),
            "empty",
        )

    def _read_periods(self, predicate: Callable[[str], bool]) -> DataFrame:
        latest_versions = self._version_of_each_period(self.versions()).items()
        return self._read_paths(
            [
                f"{version}/{self._unit}={partition}"
                for partition, version in latest_versions
                if predicate(partition)
            ]
        )

    def _replace_periods(self, df: DataFrame, partitions: set[str], label: str) -> None:
        """Overwrite whole partitions in a new version. Any of ``partitions`` with no rows in ``df`` becomes empty."""
        rebalanced_df = df.select(*self.layout.columns, self._period).hint(
            "rebalance", self._unit
        )
        with self._new_version(label) as version_dir:
            rebalanced_df.write.mode("append").partitionBy(self._unit).parquet(
                version_dir
            )
            for partition in partitions:
                self._files.make_folder(f"{version_dir}/{self._unit}={partition}")

    def _version_of_each_period(self, versions: list[str]) -> dict[str, str]:
        committed_versions = set(versions)
        partition_paths = self._files.find(self._versions_dir, "v[0-9]*/*=*")
        if any(f"/{self._unit}=" not in path for path in partition_paths):
            raise ValueError(
                f"{self.path} isn't stored by {self._unit}. Build the table anew in another folder."
            )
        version_partition_pairs = (
            f"{self._versions_dir}/{path}".rsplit(f"/{self._unit}=", 1)
            for path in partition_paths
        )
        return {
            partition: version
            for version, partition in version_partition_pairs
            if version in committed_versions
        }

    def _superseded(self, versions: list[str]) -> list[str]:
        active_versions = (
            set(self._version_of_each_period(versions).values()) if versions else set()
        )
        return [version for version in versions[:-1] if version not in active_versions]
