"""Read a snapshot: a directory with one Parquet export per data store, named ``<table>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources import layouts
from tapeline.sources.lake import with_trade_time
from tapeline.sources.tables import Table

# Default reference time ("now") for queries over a snapshot.
AS_OF = datetime(2025, 1, 3)

LAYOUTS = {
    "feed_frames": layouts.FRAMES,
    "topic_messages": layouts.MESSAGES,
    "crypto_trades": layouts.TRADES,
    "lake_trades": layouts.LEGACY_LAKE,
    "stand_trades": layouts.TEXT_TRADES,
    "dashboard_requests": layouts.REQUESTS,
    "subscriptions": layouts.SUBSCRIPTIONS,
}


def table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the named snapshot table for batch or streaming reads."""
    return Table(spark, f"{data_dir}/{name}.parquet", LAYOUTS[name])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return table(spark, data_dir, name).read()


def load_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported legacy lake in the common row format of :mod:`tapeline.sources.lake`."""
    return with_trade_time(read(spark, data_dir, "lake_trades"))
