"""End-to-end pipelines for both variants, each with its tables and checkpoints under one root directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from tapeline.plans.marts import minute, ten_second
from tapeline.sources import layouts
from tapeline.sources.catalog import CatalogTable, open_table
from tapeline.sources.streams import Source
from tapeline.sources.tables import Table
from tapeline.sources.topics import FolderTopic, Topic
from tapeline.streaming.extractor import extract_to_table
from tapeline.streaming.ingest import (
    archive_to_lake,
    fill_serving_table,
    publish_trades,
)
from tapeline.streaming.jobs import Flow, StreamJob
from tapeline.streaming.marts import Clock, refresh_minute_mart, refresh_ten_second_mart


class MainVariant:
    """Pipeline from the feed to the topic, then to the raw lake and serving table, then to the one-week minute mart.

    The serving table is flushed in blocks of ``block_size`` rows and every ``interval_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic | None = None,
        *,
        table_name: str | None = None,
        block_size: int | None = None,
        interval_seconds: float = 1,
    ):
        self._root = root
        self._serving_options = {
            "name": table_name,
            "block_size": block_size,
            "interval_seconds": interval_seconds,
        }
        self.topic = (topic or FolderTopic(spark, f"{root}/topic")).create()
        self.lake = Table(spark, f"{root}/lake", layouts.LAKE)
        self.serving = open_table(spark, f"{root}/serving", layouts.SERVING, table_name)
        self.mart = Table(spark, f"{root}/mart", minute.LAYOUT)

    def consumers(self) -> list[StreamJob]:
        """Return the topic's two consumer jobs. Each has its own checkpoint, so neither blocks the other."""
        lake_dirs, serving_dirs = (
            _get_rejects_and_checkpoint_dirs(self._root, job_name)
            for job_name in ("lake", "serving")
        )
        return [
            archive_to_lake(self.topic, self.lake.path, *lake_dirs),
            fill_serving_table(
                self.topic, self.serving.path, *serving_dirs, **self._serving_options
            ),
        ]

    def flow(self, feed: Source, as_of: Clock = None) -> Flow:
        producer = publish_trades(
            feed, self.topic, *_get_rejects_and_checkpoint_dirs(self._root, "producer")
        )
        consumers = self.consumers()
        refresh_job = refresh_minute_mart(
            self.serving, self.mart.path, f"{self._root}/checkpoints/mart", as_of=as_of
        )
        return Flow([[producer], consumers, [refresh_job]])


class StandVariant:
    """Pipeline from the feed to the month-partitioned text table, then to the 10-second mart.

    The table is flushed in blocks of ``block_size`` rows and every ``interval_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str,
        *,
        block_size: int | None = None,
        interval_seconds: float = 1,
    ):
        self._root = root
        self._flush = {"block_size": block_size, "interval_seconds": interval_seconds}
        self.table = CatalogTable(spark, table_name, f"{root}/table", layouts.STAND)
        self.mart = Table(spark, f"{root}/mart", ten_second.LAYOUT)

    def extractor(
        self, feed: Source, as_of: datetime | None = None, *, fresh_start: bool = False
    ) -> StreamJob:
        job_dirs = _get_rejects_and_checkpoint_dirs(self._root, "extractor")
        return extract_to_table(
            feed,
            self.table,
            *job_dirs,
            fresh_start=fresh_start,
            probe_time=as_of,
            **self._flush,
        )

    def flow(
        self, feed: Source, as_of: datetime | None = None, *, fresh_start: bool = False
    ) -> Flow:
        """Build the pipeline. With ``fresh_start``, the table is truncated and the mart is rebuilt from scratch."""
        extractor = self.extractor(feed, as_of, fresh_start=fresh_start)
        refresh_job = refresh_ten_second_mart(
            self.table, self.mart.path, f"{self._root}/checkpoints/mart", as_of=as_of
        )
        return Flow([[extractor], [refresh_job]])


class Dashboards:
    """Materialised marts for both dashboards, refreshed in parallel from tables populated by other jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.minute_mart = Table(spark, f"{root}/minute", minute.LAYOUT)
        self.ten_second_mart = Table(spark, f"{root}/10s", ten_second.LAYOUT)

    def flow(
        self,
        serving: Source,
        stand: Source,
        clock: Clock = None,
        period_hours: int = 24,
        interval_seconds: float = 60,
    ) -> Flow:
        options = {
            "as_of": clock,
            "period_hours": period_hours,
            "interval_seconds": interval_seconds,
        }
        checkpoint_dir = f"{self._root}/checkpoints"
        minute_job = refresh_minute_mart(
            serving, self.minute_mart.path, f"{checkpoint_dir}/minute", **options
        )
        ten_second_job = refresh_ten_second_mart(
            stand, self.ten_second_mart.path, f"{checkpoint_dir}/10s", **options
        )
        return Flow([[minute_job, ten_second_job]])


def _get_rejects_and_checkpoint_dirs(root: str, job_name: str) -> tuple[str, str]:
    return f"{root}/rejects/{job_name}", f"{root}/checkpoints/{job_name}"
