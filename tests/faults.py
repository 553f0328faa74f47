"""Fault injection helpers that crash a job just before it commits."""

from contextlib import AbstractContextManager
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.sources.files import FileSystemClient
from tapeline.streaming.jobs import MicroBatch, StreamJob


def crash_before_batch_commit() -> AbstractContextManager:
    """Return a context in which an append writes all its files but fails before committing them."""
    return patch.object(FileSystemClient, "move", side_effect=OSError("planned crash"))


def crash_before_checkpoint_commit(job: StreamJob) -> None:
    """Run a job and crash it after it writes one micro-batch, before the checkpoint commit."""

    def write_and_crash(batch: MicroBatch) -> None:
        job.handle(batch)
        raise OSError("planned crash")

    with pytest.raises(StreamingQueryException, match="planned crash"):
        replace(job, handle=write_and_crash).drain()
