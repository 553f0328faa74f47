"""Base class for tables that are maintained incrementally from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from tapeline.sources.daily import DailyTable
from tapeline.sources.files import FileSystemClient
from tapeline.sources.streams import INITIAL_GENERATION, Source
from tapeline.sources.tables import Table
from tapeline.streaming.jobs import MicroBatch, StreamJob, build_job_for_generation


class LiveTable(ABC):
    """A materialised result with one writer job and any number of readers. Constructed from a session and a path."""

    output_mode = "append"
    _table: Table | DailyTable

    def follow(
        self,
        source: Source,
        checkpoint_dir: str,
        *,
        interval_seconds: float = 10,
        block_size: int | None = None
    ) -> StreamJob:
        """Return the job that keeps this table up to date, rebuilding it whenever the source is rewritten."""

        def build_job(generation_dir: str) -> StreamJob:
            if source.life != INITIAL_GENERATION and not FileSystemClient(
                source.spark, generation_dir
            ).exists(generation_dir):
                self.clear()
            stream = self.prepare(source.stream(block_size))
            return StreamJob(
                stream, self.update, generation_dir, interval_seconds, self.output_mode
            )

        return build_job_for_generation(source, checkpoint_dir, build_job)

    def clear(self) -> None:
        """Delete all rows from the table."""
        self._table.clear()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, selecting only what :meth:`update` needs so that the scan is pruned."""

    @abstractmethod
    def update(self, batch: MicroBatch) -> None:
        """Apply a micro-batch to the table idempotently."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""
