"""Decoding and data quality queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.decode import decode_frames
from tapeline.operators.verdicts import filter_accepted, filter_rejected
from tapeline.plans.quality import feed, recovery, subscriptions, topic, trades
from tapeline.scratch import create_scratch_dir
from tapeline.sources import layouts, snapshot


def parse_trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trade from each accepted frame. This is the counterpart of :func:`split_rejects`."""
    decoded = decode_frames(snapshot.read(spark, data_dir, "feed_frames"))
    return filter_accepted(decoded).select("frame_id", *layouts.TRADES.columns)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected frame with its rejection reason and raw payload."""
    scratch_dir = create_scratch_dir(spark, "split")
    _, rejects_table = feed.split_frames(
        snapshot.read(spark, data_dir, "feed_frames"),
        f"{scratch_dir}/trades",
        f"{scratch_dir}/rejects",
    )
    return rejects_table.read().select("frame_id", "reason", "payload")


def recover_rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid trades from rejected frames that use an envelope, an array or another timestamp format."""
    return recovery.recover_trades(
        filter_rejected(decode_frames(snapshot.read(spark, data_dir, "feed_frames")))
    )


def trade_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades missing from the feed as gaps in the exchange's trade numbers."""
    return feed.find_trade_number_gaps(snapshot.read(spark, data_dir, "feed_frames"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of each collector's trade-to-receipt latency."""
    return feed.compute_latency_percentiles(
        snapshot.read(spark, data_dir, "feed_frames")
    )


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each collector's configured symbols to stream names."""
    return subscriptions.build_stream_names(
        snapshot.read(spark, data_dir, "subscriptions")
    )


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades to the symbols that a main collector subscribes to."""
    return subscriptions.filter_subscribed_trades(
        snapshot.read(spark, data_dir, "crypto_trades"),
        snapshot.read(spark, data_dir, "subscriptions"),
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of its configured symbols each collector actually receives."""
    return subscriptions.compute_coverage(
        snapshot.read(spark, data_dir, "subscriptions"),
        snapshot.read(spark, data_dir, "feed_frames"),
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets, invalid messages and out-of-order trades per topic partition."""
    return topic.audit_partitions(snapshot.read(spark, data_dir, "topic_messages"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late trades and incomplete candles for several grace periods, to help choose one."""
    return topic.profile_lateness(snapshot.read(spark, data_dir, "topic_messages"))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the feed and the topic to detect schema drift."""
    return topic.profile_json_keys(
        snapshot.read(spark, data_dir, "feed_frames"),
        snapshot.read(spark, data_dir, "topic_messages"),
    )


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the serving table's invalid numbers, duplicate rows and malformed symbols, by symbol and day."""
    return trades.daily_report(snapshot.read(spark, data_dir, "crypto_trades"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than 30 seconds with no trades in the serving table."""
    return trades.outages(snapshot.read(spark, data_dir, "crypto_trades"))


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades with outlier prices, which distort the dashboards' simple averages."""
    return trades.price_spikes(snapshot.read(spark, data_dir, "crypto_trades"))


def variant_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute prices and trade counts between the main and stand tables."""
    return trades.compare_variants(
        snapshot.read(spark, data_dir, "crypto_trades"),
        snapshot.read(spark, data_dir, "stand_trades"),
    )
