"""Streaming commands that run until stopped. On SIGINT or SIGTERM they flush pending data before exiting."""

from typing import Annotated

from pyspark.sql import SparkSession

from tapeline.cli.options import (
    AsOf,
    BlockSize,
    CatalogName,
    CheckpointDir,
    FeedSource,
    FreshStart,
    TriggerInterval,
    LakeDir,
    PeriodHours,
    RejectsDir,
    RootDir,
    ServingDir,
    StandDir,
    Strict,
    TargetDir,
    TopicAddress,
)
from tapeline.plans.marts import ten_second
from tapeline.sources import layouts
from tapeline.sources.catalog import CatalogTable
from tapeline.sources.feeds import open_feed
from tapeline.sources.tables import Table
from tapeline.sources.topics import open_topic
from tapeline.streaming import ingest, marts
from tapeline.streaming.buckets import (
    ClosedCandles,
    LastHourCounts,
    LiveSpreads,
    MinutePrices,
)
from tapeline.streaming.dedup import DistinctTrades
from tapeline.streaming.extractor import extract_to_table
from tapeline.streaming.flows import Dashboards, MainVariant, StandVariant
from tapeline.streaming.jobs import Flow, StreamJob
from tapeline.streaming.progress import ExtractorProgress
from tapeline.streaming.sessions import ActivitySessions
from tapeline.streaming.tickers import IngestCounters, LatestPrices, RowCounts

# Maps each live table name to its class and the function that opens its source.
LIVE_TABLES = {
    "minute-prices": (MinutePrices, open_topic),
    "latest-prices": (LatestPrices, open_topic),
    "closed-candles": (ClosedCandles, open_topic),
    "spreads": (LiveSpreads, open_topic),
    "ingest-counters": (IngestCounters, open_feed),
    "extractor-progress": (ExtractorProgress, open_feed),
    "distinct-trades": (DistinctTrades, open_feed),
    "last-hour-counts": (
        LastHourCounts,
        lambda spark, path: Table(spark, path, layouts.STAND),
    ),
    "row-counts": (RowCounts, lambda spark, path: Table(spark, path, layouts.SERVING)),
    "activity-sessions": (
        ActivitySessions,
        lambda spark, path: Table(spark, path, layouts.SERVING),
    ),
}


def main_flow(
    spark: SparkSession,
    feed: FeedSource,
    root: RootDir,
    topic: TopicAddress = None,
    name: CatalogName = None,
    as_of: AsOf = None,
    interval: TriggerInterval = 1,
    block_size: BlockSize = None,
) -> Flow:
    """Run the main pipeline: feed to topic, lake, serving table and minute mart."""
    custom_topic = open_topic(spark, topic) if topic else None
    variant = MainVariant(
        spark,
        root,
        custom_topic,
        table_name=name,
        block_size=block_size,
        interval_seconds=interval,
    )
    return variant.flow(open_feed(spark, feed), as_of)


def stand_flow(
    spark: SparkSession,
    feed: FeedSource,
    root: RootDir,
    name: CatalogName,
    as_of: AsOf = None,
    interval: TriggerInterval = 1,
    block_size: BlockSize = None,
    fresh_start: FreshStart = False,
) -> Flow:
    """Run the stand pipeline: feed to monthly text table and 10-second mart."""
    variant = StandVariant(
        spark, root, name, block_size=block_size, interval_seconds=interval
    )
    return variant.flow(open_feed(spark, feed), as_of, fresh_start=fresh_start)


def producer(
    spark: SparkSession,
    feed: FeedSource,
    topic: TopicAddress,
    rejects: RejectsDir,
    checkpoint: CheckpointDir,
    interval: TriggerInterval = 1,
    block_size: BlockSize = None,
) -> StreamJob:
    """Publish the feed's trades as normalised JSON messages."""
    source_and_sink = open_feed(spark, feed), open_topic(spark, topic)
    return ingest.publish_trades(
        *source_and_sink,
        rejects,
        checkpoint,
        interval_seconds=interval,
        block_size=block_size
    )


def lake_consumer(
    spark: SparkSession,
    topic: TopicAddress,
    lake: LakeDir,
    rejects: RejectsDir,
    checkpoint: CheckpointDir,
    interval: TriggerInterval = 60,
    block_size: BlockSize = None,
) -> StreamJob:
    """Archive the topic to the raw lake."""
    source = open_topic(spark, topic)
    return ingest.archive_to_lake(
        source,
        lake,
        rejects,
        checkpoint,
        interval_seconds=interval,
        block_size=block_size,
    )


def serving_consumer(
    spark: SparkSession,
    topic: TopicAddress,
    table: ServingDir,
    rejects: RejectsDir,
    checkpoint: CheckpointDir,
    interval: TriggerInterval = 1,
    block_size: BlockSize = None,
    strict: Strict = False,
    name: CatalogName = None,
) -> StreamJob:
    """Load trades from the topic into the serving table."""
    source = open_topic(spark, topic)
    return ingest.fill_serving_table(
        source,
        table,
        rejects,
        checkpoint,
        interval_seconds=interval,
        block_size=block_size,
        strict=strict,
        name=name,
    )


def extractor(
    spark: SparkSession,
    feed: FeedSource,
    table: StandDir,
    name: CatalogName,
    rejects: RejectsDir,
    checkpoint: CheckpointDir,
    interval: TriggerInterval = 1,
    block_size: BlockSize = None,
    fresh_start: FreshStart = False,
) -> StreamJob:
    """Load the feed into the stand's monthly text table."""
    source_and_sink = open_feed(spark, feed), CatalogTable(
        spark, name, table, layouts.STAND
    )
    return extract_to_table(
        *source_and_sink,
        rejects,
        checkpoint,
        fresh_start=fresh_start,
        interval_seconds=interval,
        block_size=block_size
    )


def refresh_minute_mart(
    spark: SparkSession,
    table: ServingDir,
    target: TargetDir,
    checkpoint: CheckpointDir,
    as_of: AsOf = None,
    period_hours: PeriodHours = marts.WEEK_HOURS,
    interval: TriggerInterval = 60,
) -> StreamJob:
    """Continuously refresh a materialized minute mart."""
    source = Table(spark, table, layouts.SERVING)
    return marts.refresh_minute_mart(
        source,
        target,
        checkpoint,
        as_of=as_of,
        period_hours=period_hours,
        interval_seconds=interval,
    )


def refresh_10s_mart(
    spark: SparkSession,
    table: StandDir,
    target: TargetDir,
    checkpoint: CheckpointDir,
    as_of: AsOf = None,
    period_hours: PeriodHours = ten_second.PERIOD_HOURS,
    interval: TriggerInterval = 5,
) -> StreamJob:
    """Continuously refresh a materialized 10-second mart."""
    source = Table(spark, table, layouts.STAND)
    return marts.refresh_ten_second_mart(
        source,
        target,
        checkpoint,
        as_of=as_of,
        period_hours=period_hours,
        interval_seconds=interval,
    )


def refresh_dashboards(
    spark: SparkSession,
    serving: ServingDir,
    stand: StandDir,
    root: RootDir,
    as_of: AsOf = None,
    period_hours: PeriodHours = 24,
    interval: TriggerInterval = 60,
) -> Flow:
    """Refresh both materialized marts on a timer and when new trades arrive."""
    tables = Table(spark, serving, layouts.SERVING), Table(spark, stand, layouts.STAND)
    return Dashboards(spark, root).flow(*tables, as_of, period_hours, interval)


def live(
    spark: SparkSession,
    kind: Annotated[str, "the live table", LIVE_TABLES],
    source: Annotated[str, "the topic, feed or table that it follows"],
    target: TargetDir,
    checkpoint: CheckpointDir,
    interval: TriggerInterval = 10,
    block_size: BlockSize = None,
) -> StreamJob:
    """Continuously update a live table from its source."""
    table_cls, open_source = LIVE_TABLES[kind]
    return table_cls(spark, target).follow(
        open_source(spark, source),
        checkpoint,
        interval_seconds=interval,
        block_size=block_size,
    )


COMMANDS = (
    main_flow,
    stand_flow,
    producer,
    lake_consumer,
    serving_consumer,
    extractor,
    refresh_minute_mart,
    refresh_10s_mart,
    refresh_dashboards,
    live,
)
