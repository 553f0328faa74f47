"""Run the streaming jobs on a snapshot. Each query drains its source into a scratch directory and returns the result."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import verdicts
from tapeline.operators.decode import decode_messages, decode_text_frames
from tapeline.plans.marts import ten_second
from tapeline.plans.stores.counts import summarise_files_by_day
from tapeline.scratch import create_scratch_dir, scratch_table_name
from tapeline.sources import layouts, snapshot
from tapeline.sources.snapshot import AS_OF
from tapeline.sources.tables import Table
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import ingest, marts
from tapeline.streaming.buckets import (
    ClosedCandles,
    LastHourCounts,
    LiveSpreads,
    MinutePrices,
)
from tapeline.streaming.dedup import DistinctTrades
from tapeline.streaming.flows import MainVariant, StandVariant
from tapeline.streaming.live import LiveTable
from tapeline.streaming.progress import ExtractorProgress
from tapeline.streaming.rehearsal import (
    simulate_scheduled_refreshes,
    simulate_table_lifecycle,
    simulate_restarts,
)
from tapeline.streaming.sessions import ActivitySessions
from tapeline.streaming.tickers import IngestCounters, LatestPrices

NEW_YEAR = datetime(2025, 1, 1)


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the feed and return the published messages, decoded."""
    work_dir = create_scratch_dir(spark, "producer")
    feed = snapshot.table(spark, data_dir, "feed_frames")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    ingest.publish_trades(
        feed, topic, f"{work_dir}/rejects", f"{work_dir}/checkpoint"
    ).drain()
    return decode_messages(topic.read()).select(
        "symbol", "price", "quantity", F.col("trade_ms").alias("trade_time")
    )


def topic_to_raw_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole topic and return the raw lake."""
    work_dir = create_scratch_dir(spark, "lake")
    topic = snapshot.table(spark, data_dir, "topic_messages")
    ingest.archive_to_lake(
        topic, f"{work_dir}/lake", f"{work_dir}/rejects", f"{work_dir}/checkpoint"
    ).drain()
    return Table(spark, f"{work_dir}/lake", layouts.LAKE).read()


def topic_to_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's valid messages to the serving table and return its contents."""
    work_dir = create_scratch_dir(spark, "serving")
    topic = snapshot.table(spark, data_dir, "topic_messages")
    ingest.fill_serving_table(
        topic, f"{work_dir}/table", f"{work_dir}/rejects", f"{work_dir}/checkpoint"
    ).drain()
    return Table(spark, f"{work_dir}/table", layouts.SERVING).read().drop("trade_date")


def topic_block_flush(
    spark: SparkSession, data_dir: str, block_size: int = 1000
) -> DataFrame:
    """Flush the topic's backlog to the serving table by row count and summarise the resulting files per day."""
    work_dir = create_scratch_dir(spark, "blocks")
    topic = snapshot.table(spark, data_dir, "topic_messages")
    table = Table(spark, f"{work_dir}/table", layouts.SERVING)
    ingest.fill_serving_table(
        topic,
        table.path,
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
        block_size=block_size,
    ).drain()
    return summarise_files_by_day(table.read())


def feed_to_monthly_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stand's monthly table after a fresh start: the probe row and the feed, with numbers as strings."""
    with scratch_table_name(spark) as table_name:
        stand = StandVariant(spark, create_scratch_dir(spark, "stand"), table_name)
        stand.extractor(
            snapshot.table(spark, data_dir, "feed_frames"), as_of, fresh_start=True
        ).drain()
        return spark.table(table_name).select(*layouts.STAND.columns, "yyyymm")


def extractor_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's cumulative received, stored and failed frame counts at five-second intervals."""
    return _run_to_completion(
        ExtractorProgress, snapshot.table(spark, data_dir, "feed_frames")
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed frames that the stand's extractor stores and rejects."""
    return verdicts.counts(
        decode_text_frames(snapshot.read(spark, data_dir, "feed_frames"))
    )


def mart_10s_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stand's materialised 10-second mart after its final refresh."""
    work_dir = create_scratch_dir(spark, "ten-second-mart")
    trades = snapshot.table(spark, data_dir, "stand_trades")
    marts.refresh_ten_second_mart(
        trades, f"{work_dir}/mart", f"{work_dir}/checkpoint", as_of=as_of
    ).drain()
    return Table(spark, f"{work_dir}/mart", ten_second.LAYOUT).read()


def dashboard_clock_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise both one-day marts 0, 1, 23 and 25 hours after ``as_of``, advancing past the last trade."""
    refresh_times = [as_of + timedelta(hours=hours) for hours in (0, 1, 23, 25)]
    tables = (
        snapshot.read(spark, data_dir, name)
        for name in ("crypto_trades", "stand_trades")
    )
    return simulate_scheduled_refreshes(
        *tables, refresh_times, 24, create_scratch_dir(spark, "clock")
    )


def serving_table_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report on the serving catalog table and a streaming consumer across two loads and two compactions.

    The loads are split one hour before ``as_of``.
    """
    trades = snapshot.read(spark, data_dir, "crypto_trades")
    with scratch_table_name(spark) as table_name:
        return simulate_table_lifecycle(
            trades,
            as_of - timedelta(hours=1),
            table_name,
            create_scratch_dir(spark, "lifecycle"),
        )


def feed_to_mart_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the main variant's pipeline end to end and return the one-week minute mart."""
    main = MainVariant(spark, create_scratch_dir(spark, "main"))
    main.flow(snapshot.table(spark, data_dir, "feed_frames"), as_of).drain()
    return main.mart.read()


def feed_to_mart_10s(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the stand's pipeline end to end and return the 10-second mart."""
    with scratch_table_name(spark) as table_name:
        stand = StandVariant(spark, create_scratch_dir(spark, "stand"), table_name)
        stand.flow(
            snapshot.table(spark, data_dir, "feed_frames"), as_of, fresh_start=True
        ).drain()
    return stand.mart.read()


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, first_stop: datetime = NEW_YEAR
) -> DataFrame:
    """Return lake and serving table row counts over three runs: part of the topic, the full topic, and a rerun."""
    messages = snapshot.read(spark, data_dir, "topic_messages")
    return simulate_restarts(
        messages, [first_stop, None, None], create_scratch_dir(spark, "rehearsal")
    )


def stream_minute_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per symbol and minute, computed incrementally from the topic."""
    return _run_to_completion(
        MinutePrices, snapshot.table(spark, data_dir, "topic_messages")
    )


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's running totals of received, accepted, ignored and failed frames."""
    return _run_to_completion(
        IngestCounters, snapshot.table(spark, data_dir, "feed_frames")
    )


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed trades. The exchange's trade number distinguishes redeliveries from trades with equal values."""
    return _run_to_completion(
        DistinctTrades, snapshot.table(spark, data_dir, "feed_frames")
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ticker table with the latest trade for each symbol."""
    return _run_to_completion(
        LatestPrices, snapshot.table(spark, data_dir, "topic_messages")
    )


def stream_last_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per symbol in one-hour windows that slide every five minutes."""
    return _run_to_completion(
        LastHourCounts, snapshot.table(spark, data_dir, "stand_trades")
    )


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute candles for the trades that reached the topic within the grace period."""
    return _run_to_completion(
        ClosedCandles, snapshot.table(spark, data_dir, "topic_messages")
    )


def stream_live_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-second spreads between BTC and every other USDT market, computed incrementally from the topic."""
    return _run_to_completion(
        LiveSpreads, snapshot.table(spark, data_dir, "topic_messages")
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trading sessions, split on inactivity gaps of more than five minutes."""
    return _run_to_completion(
        ActivitySessions, snapshot.table(spark, data_dir, "crypto_trades")
    )


def _run_to_completion(table_cls: type[LiveTable], source: Table) -> DataFrame:
    work_dir = create_scratch_dir(source.spark, "live")
    table = table_cls(source.spark, f"{work_dir}/table")
    table.follow(source, f"{work_dir}/checkpoint").drain()
    return table.read()
