"""Starting, draining and stopping streaming jobs."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeline.sources.streams import Source

log = logging.getLogger(__name__)

RESTART_PAUSE_SECONDS = 5

# How long shutdown waits for a running micro-batch. An interrupted batch is reprocessed by the final drain.
STOP_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a stream. Its label is stable across retries and unique across streams."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    ``tick`` is a periodic callback that runs at every interval in which the stream is idle, and after a drain.
    Once ``is_outdated`` returns true, the job is replaced by its ``successor``; see :func:`build_job_for_generation`.
    """

    stream: DataFrame
    handle: Callable[[MicroBatch], None]
    checkpoint_dir: str
    interval_seconds: float
    output_mode: str = "append"
    tick: Callable[[], None] = lambda: None
    is_outdated: Callable[[], bool] = lambda: False
    successor: Callable[[], "StreamJob"] | None = None

    def current(self) -> "StreamJob":
        """Return this job, or its successor if it is outdated."""
        return self.successor() if self.is_outdated() else self

    def start(self, *, drain: bool = False) -> StreamingQuery:
        """Start a background query that runs one batch per interval or, with ``drain``, stops after the available input."""
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle_batch
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint_dir)

    def drain(self) -> None:
        """Process all available input, then stop."""
        Flow([[self]]).drain()

    def run_until(self, stop_event: Event, restarts: int = 0) -> None:
        """Run until ``stop_event`` is set, then drain the remaining input. See :meth:`Pipeline.run_until`."""
        Flow([[self]]).run_until(stop_event, restarts)

    def _handle_batch(self, batch_df: DataFrame, number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The stream's id is not visible to Python. Leave PYSPARK_PIN_THREAD on."
            )
        self.handle(MicroBatch(batch_df, number, f"{query_id}-{number}"))


def build_job_for_generation(
    source: Source, checkpoint_dir: str, build_job: Callable[[str], StreamJob]
) -> StreamJob:
    """Build a job whose checkpoint directory is scoped to the source's current generation.

    Rewriting a table creates new files, which an existing checkpoint would treat as new rows. Consumers
    therefore restart from a fresh checkpoint directory, even in the middle of a run.
    """
    generation = source.life
    return replace(
        build_job(f"{checkpoint_dir}/{generation}"),
        is_outdated=lambda: source.life != generation,
        successor=lambda: build_job_for_generation(source, checkpoint_dir, build_job),
    )


@dataclass(frozen=True)
class Flow:
    """Streaming jobs grouped into stages. Jobs within a stage are independent and read the output of earlier stages."""

    stages: Sequence[Sequence[StreamJob]]

    def drain(self) -> None:
        """Process all available input through each stage in order, then stop."""
        for stage in self.stages:
            with _start_jobs(stage, drain=True) as runs:
                for run in runs:
                    run.query.awaitTermination()
                    run.job.tick()

    def run_until(self, stop_event: Event, restarts: int = 0) -> None:
        """Run all jobs concurrently until ``stop_event`` is set, then drain the remaining input.

        If a job fails, for example on a lost connection, the others are stopped. All jobs are then
        restarted from their checkpoints, up to ``restarts`` times.
        """
        for restarts_left in range(restarts, -1, -1):
            try:
                self._run_all(stop_event)
                break
            except StreamingQueryException:
                if not restarts_left:
                    raise
                log.exception(
                    "A job failed. Restarting in %s seconds.", RESTART_PAUSE_SECONDS
                )
                stop_event.wait(RESTART_PAUSE_SECONDS)
        self.drain()

    def _run_all(self, stop_event: Event) -> None:
        with _start_jobs(
            [job for stage in self.stages for job in stage], drain=False
        ) as runs:
            while not stop_event.wait(timeout=0.5):
                for run in runs:
                    run.attend()
            for run in runs:
                _stop_between_batches(run.query)


class _JobRun:
    """A running job and its streaming query."""

    def __init__(self, job: StreamJob, drain: bool):
        self.job = job.current()
        self.query = self.job.start(drain=drain)
        self._ticked_at = time.monotonic()

    def attend(self) -> None:
        """Raise any query failure. Once per interval while idle, replace the job if outdated, or else call ``tick``."""
        if error := self.query.exception():
            raise error
        is_due = time.monotonic() >= self._ticked_at + self.job.interval_seconds
        if (
            not is_due
            or self.query.lastProgress is None
            or self.query.status["isDataAvailable"]
        ):
            return
        self._ticked_at = time.monotonic()
        if self.job.is_outdated():
            _stop_between_batches(self.query)
            self.job = self.job.current()
            self.query = self.job.start()
        else:
            self.job.tick()

    def stop(self) -> None:
        self.query.stop()


@contextmanager
def _start_jobs(jobs: Sequence[StreamJob], *, drain: bool) -> Iterator[list[_JobRun]]:
    with ExitStack() as stack:
        runs = []
        for job in jobs:
            runs.append(_JobRun(job, drain))
            stack.callback(runs[-1].stop)
        yield runs


def _stop_between_batches(query: StreamingQuery) -> None:
    deadline = time.monotonic() + STOP_TIMEOUT_SECONDS
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.05)
    query.stop()
