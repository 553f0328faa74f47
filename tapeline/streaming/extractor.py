"""Stand variant ingestion: load feed frames directly into a month-partitioned table that stores numbers as strings."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import as_utc, timestamp_literal
from tapeline.markets import PROBE_PRICE, PROBE_QUANTITY, PROBE_SYMBOL
from tapeline.operators.decode import decode_text_frames
from tapeline.sources import layouts
from tapeline.sources.catalog import CatalogTable
from tapeline.sources.streams import Source
from tapeline.sources.tables import Table
from tapeline.streaming.ingest import route_batch
from tapeline.streaming.jobs import MicroBatch, StreamJob

log = logging.getLogger(__name__)


def extract_to_table(
    feed: Source,
    table: CatalogTable,
    rejects_dir: str,
    checkpoint_dir: str,
    *,
    fresh_start: bool = False,
    probe_time: datetime | None = None,
    interval_seconds: float = 1,
    block_size: int | None = None,
) -> StreamJob:
    """Set up the table immediately and return a job that loads the feed into it and logs running totals.

    With ``fresh_start``, the table is dropped and recreated and the feed is read from the beginning. Otherwise
    the job resumes from its checkpoint. One probe row is written per table generation.
    """
    rejects = Table(feed.spark, rejects_dir, layouts.REJECTED_FRAMES).create()
    if fresh_start:
        table.recreate()
        rejects.clear()
    else:
        table.create()
    if log.isEnabledFor(logging.INFO):
        log.info("%s holds %d rows", table.name, feed.spark.table(table.name).count())
    table.append(build_probe_row(feed.spark, probe_time), "probe")
    totals = _RunningTotals(table, rejects)

    def load_batch(batch: MicroBatch) -> None:
        frames_df = decode_text_frames(batch.rows).drop("trade_ms")
        counts = route_batch(
            table.name,
            batch,
            frames_df,
            partial(table.append, block_size=block_size),
            rejects,
        )
        if log.isEnabledFor(logging.INFO):
            totals.report(batch.number, *counts)

    return StreamJob(
        feed.stream(block_size),
        load_batch,
        f"{checkpoint_dir}/{table.life}",
        interval_seconds,
    )


def build_probe_row(
    spark: SparkSession, probe_time: datetime | None = None
) -> DataFrame:
    """Build the row used to check at startup that the table is writable, timestamped ``probe_time`` or now."""
    return spark.range(1, numPartitions=1).select(
        F.lit(PROBE_SYMBOL).alias("symbol"),
        F.lit(PROBE_PRICE).alias("price"),
        F.lit(PROBE_QUANTITY).alias("quantity"),
        timestamp_literal(as_utc(probe_time)).alias("trade_time"),
    )


class _RunningTotals:
    """Stored and failed frame counts for a table generation, recomputed from the tables after a start or retry."""

    def __init__(self, table: CatalogTable, rejects: Table):
        self._table, self._rejects = table, rejects
        self._next_batch = None
        self._stored = 0
        self._failed = 0

    def report(self, batch_id: int, stored: int, failed: int) -> None:
        if batch_id == self._next_batch:
            stored = self._stored + stored
            failed = self._failed + failed
        else:
            probe_row_count = 1
            stored = self._table.read().count() - probe_row_count
            failed = self._rejects.read().count()
        self._next_batch, self._stored, self._failed = batch_id + 1, stored, failed
        log.info(
            "%s so far: %d received, %d stored, %d failed",
            self._table.name,
            stored + failed,
            stored,
            failed,
        )
