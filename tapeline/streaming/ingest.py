"""Ingestion jobs for the main variant: a feed-to-topic producer and the topic's two consumers.

Every input row is written to exactly one place: the job's output, or its rejects table with a reason.
Consumers write blocks (files) of at most ``block_size`` rows, which are large by default. With small blocks,
a micro-batch processes many per task. Remaining rows are flushed at the trigger interval.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators import verdicts
from tapeline.operators.decode import decode_frames, decode_messages, encode_messages
from tapeline.scratch import cached
from tapeline.sources import layouts
from tapeline.sources.catalog import open_table
from tapeline.sources.streams import Source, read_multi_block_stream
from tapeline.sources.tables import Table
from tapeline.sources.topics import Topic
from tapeline.streaming.jobs import MicroBatch, StreamJob

log = logging.getLogger(__name__)


def publish_trades(
    feed: Source,
    topic: Topic,
    rejects_dir: str,
    checkpoint_dir: str,
    *,
    interval_seconds: float = 1,
    block_size: int | None = None,
) -> StreamJob:
    """Build the producer job, which publishes a normalised JSON message for every trade frame."""
    topic.create()
    rejects = Table(feed.spark, rejects_dir, layouts.REJECTED_FRAMES).create()

    def publish_batch(batch: MicroBatch) -> None:
        def write_to_topic(trades: DataFrame, label: str) -> None:
            topic.publish(encode_messages(trades), batch.number, label)

        excluded_columns = "trade_number", "taker_sells", "trade_time"
        route_batch(
            "Producer",
            batch,
            decode_frames(batch.rows).drop(*excluded_columns),
            write_to_topic,
            rejects,
        )

    return StreamJob(
        feed.stream(block_size), publish_batch, checkpoint_dir, interval_seconds
    )


def archive_to_lake(
    topic: Source,
    lake_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    *,
    interval_seconds: float = 60,
    block_size: int | None = None,
) -> StreamJob:
    """Archive every message that is a JSON object to its month's partition, setting invalid fields to null."""
    lake = Table(topic.spark, lake_dir, layouts.LAKE).create()
    rejects = Table(topic.spark, rejects_dir, layouts.REJECTED_MESSAGES).create()
    malformed_reason = F.when(F.col("reason") == verdicts.MALFORMED, verdicts.MALFORMED)

    def archive_batch(batch: MicroBatch) -> None:
        messages = (
            decode_messages(batch.rows)
            .drop("trade_ms")
            .withColumn("reason", malformed_reason)
        )
        route_batch(
            "Lake",
            batch,
            messages,
            partial(lake.append, block_size=block_size),
            rejects,
        )

    return StreamJob(
        read_multi_block_stream(topic, block_size),
        archive_batch,
        checkpoint_dir,
        interval_seconds,
    )


def fill_serving_table(
    topic: Source,
    table_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    *,
    interval_seconds: float = 1,
    block_size: int | None = None,
    strict: bool = False,
    name: str | None = None,
) -> StreamJob:
    """Append every valid message to the serving table, in files sorted by symbol and time.

    If ``strict`` is set, an invalid message fails the job before any of its micro-batch is written.
    Micro-batches are then limited to about one block per task, so that the job stops close to that message.
    If ``name`` is given, the table can be queried by that name in SQL.
    """
    table = open_table(topic.spark, table_dir, layouts.SERVING, name).create()
    rejects = Table(topic.spark, rejects_dir, layouts.REJECTED_MESSAGES).create()

    def append_batch(batch: MicroBatch) -> None:
        messages = decode_messages(batch.rows).drop("trade_ms")
        if strict:
            verdicts.fail_on_rejects(messages.select(rejects.layout.columns))
        route_batch(
            "Serving table",
            batch,
            messages,
            partial(table.append, block_size=block_size),
            rejects,
        )

    stream = (
        topic.stream(block_size)
        if strict
        else read_multi_block_stream(topic, block_size)
    )
    return StreamJob(stream, append_batch, checkpoint_dir, interval_seconds)


def route_batch(
    job_name: str,
    batch: MicroBatch,
    decoded_df: DataFrame,
    write: Callable[[DataFrame, str], None],
    rejects: Table,
) -> tuple[int, int]:
    """Route accepted rows to ``write`` and rejected rows to ``rejects``, then log and return both counts.

    The micro-batch is cached so that it is decoded only once. Only rejected rows retain their input columns,
    which keeps nearly all payloads out of the cache.
    """
    input_columns = batch.rows.columns
    pruned_df = decoded_df.withColumn(
        "input", F.when(F.isnotnull("reason"), F.struct(*input_columns))
    ).drop(*input_columns)
    with cached(pruned_df) as df:
        total, stored, failed = verdicts.counts(df).first()
        if stored:
            write(verdicts.filter_accepted(df), batch.label)
        if failed:
            rejects.append(
                verdicts.filter_rejected(df)
                .select("input.*", "reason")
                .hint("rebalance"),
                batch.label,
            )
    log.info(
        "%s, batch %d: %d received, %d stored, %d failed",
        job_name,
        batch.number,
        total,
        stored,
        failed,
    )
    return stored, failed
