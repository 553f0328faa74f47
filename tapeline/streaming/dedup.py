"""Deduplicate trades redelivered by the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import EPOCH, HOUR, floor_divide
from tapeline.operators.decode import decode_frames
from tapeline.operators.verdicts import filter_accepted
from tapeline.scratch import cached
from tapeline.sources.layouts import BY_DAY, Layout
from tapeline.sources.tables import Table
from tapeline.streaming.jobs import MicroBatch
from tapeline.streaming.live import LiveTable

_DEDUP_KEYS = ["symbol", "trade_number", "price", "quantity", "trade_time"]


class DistinctTrades(LiveTable):
    """Deduplicated feed trades. Trades without a trade number can't be identified, so they are all kept.

    Duplicates can arrive arbitrarily late, so the table itself serves as the state. A duplicate has the same
    timestamp as its original, so a micro-batch is only compared with stored rows from the hours it covers.
    """

    LAYOUT = Layout(
        "symbol string, trade_number bigint, price double, quantity double, trade_time timestamp_ntz, "
        "epoch_hour bigint",
        BY_DAY,
        order_by=("epoch_hour",),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self.LAYOUT).create()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        epoch_hour = floor_divide(F.col("trade_ms"), HOUR * 1000)
        return filter_accepted(decode_frames(stream_df)).select(
            *_DEDUP_KEYS, epoch_hour.alias("epoch_hour")
        )

    def update(self, batch: MicroBatch) -> None:
        """Append new trades. Semi-joining first lets Spark broadcast a small batch and avoid shuffling stored rows."""
        join_keys = self.LAYOUT.columns
        with cached(batch.rows) as trades_df:
            numbered_df = trades_df.filter(F.isnotnull("trade_number"))
            duplicates_df = self._stored_in_hours_of(numbered_df).join(
                numbered_df.distinct(), join_keys, "left_semi"
            )
            new_df = numbered_df.distinct().join(duplicates_df, join_keys, "left_anti")
            deduplicated_df = new_df.unionByName(
                trades_df.filter(F.isnull("trade_number"))
            )
            self._table.append(deduplicated_df, batch.label)

    def read(self) -> DataFrame:
        return self._table.read().select(_DEDUP_KEYS)

    def _stored_in_hours_of(self, trades_df: DataFrame) -> DataFrame:
        """Read stored rows for the hours in ``trades_df``, pruning partitions by day and row groups by hour."""
        hours = [
            hour for (hour,) in trades_df.select("epoch_hour").distinct().collect()
        ]
        stored_df = self._table.read_folders(
            {f"trade_date={EPOCH + timedelta(hours=hour):%Y-%m-%d}" for hour in hours}
        )
        return (
            stored_df.filter(f"epoch_hour IN ({', '.join(map(str, hours))})")
            if hours
            else stored_df
        )
