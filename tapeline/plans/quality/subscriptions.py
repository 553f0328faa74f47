"""Parse the collectors' symbol settings and check subscription coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.symbols import ascii_upper, trim_ascii_space, unicode_lower
from tapeline.operators.decode import decode_frames
from tapeline.operators.verdicts import filter_trade_events

# Default subscription for a main collector whose symbol setting is unset.
DEFAULT_SYMBOLS = "btcusdt"


def explode_entries(subscriptions: DataFrame) -> DataFrame:
    """Return one row per comma-separated ``entry``. The stand variant has no default and doesn't trim whitespace."""
    is_stand = F.col("app_variant") == "stand"
    setting = F.coalesce("symbols", F.when(is_stand, "").otherwise(DEFAULT_SYMBOLS))
    exploded = subscriptions.select(
        "collector_id", "app_variant", F.posexplode(F.split(setting, ","))
    )
    return exploded.select(
        "collector_id",
        "app_variant",
        (F.col("pos") + 1).alias("entry_no"),
        F.when(is_stand, F.col("col"))
        .otherwise(trim_ascii_space(F.col("col")))
        .alias("entry"),
    )


def build_stream_names(subscriptions: DataFrame) -> DataFrame:
    """Build the stream name for each entry, including empty and duplicate entries."""
    symbols = explode_entries(subscriptions).select(
        "collector_id", "entry_no", unicode_lower(F.col("entry")).alias("symbol")
    )
    return symbols.withColumn("stream_name", F.concat("symbol", F.lit("@trade")))


def filter_subscribed_trades(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Filter trades to the symbols that a main collector subscribes to, ignoring ASCII case."""
    allowed_symbols = _get_subscribed_symbols(
        subscriptions.filter(F.col("app_variant") == "main")
    ).select(F.col("symbol").alias("allowed"))
    return trades.join(
        allowed_symbols, ascii_upper(F.col("symbol")) == F.col("allowed"), "left_semi"
    )


def compute_coverage(subscriptions: DataFrame, frames: DataFrame) -> DataFrame:
    """Count trade frames per collector and subscribed symbol. A count of 0 indicates a misspelt or inactive symbol."""
    frame_counts = (
        filter_trade_events(decode_frames(frames))
        .groupBy("collector_id", "symbol")
        .agg(
            F.count("*").alias("trade_frames"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    subscribed_symbols = _get_subscribed_symbols(subscriptions).distinct()
    return subscribed_symbols.join(
        frame_counts, ["collector_id", "symbol"], "left"
    ).fillna({"trade_frames": 0})


def _get_subscribed_symbols(subscriptions: DataFrame) -> DataFrame:
    non_empty_entries = explode_entries(subscriptions).filter(F.col("entry") != "")
    return non_empty_entries.select(
        "collector_id", ascii_upper(F.col("entry")).alias("symbol")
    )
