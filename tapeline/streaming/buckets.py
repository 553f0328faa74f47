"""Live tables aggregated by time bucket.

A watermark would drop late trades, and without one Spark's state store would grow unbounded. The stored
table therefore serves as the state: each micro-batch is aggregated and upserted into the affected days.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.symbols import is_usdt_market
from tapeline.functions.times import HOUR, MINUTE, bucket_start, timestamp_literal
from tapeline.markets import BTC
from tapeline.operators import bars
from tapeline.operators.decode import decode_messages
from tapeline.operators.filters import filter_valid_trades
from tapeline.operators.verdicts import filter_accepted
from tapeline.scratch import cached
from tapeline.sources import layouts
from tapeline.sources.daily import DailyTable
from tapeline.sources.layouts import Layout
from tapeline.sources.tables import Table
from tapeline.streaming.jobs import MicroBatch
from tapeline.streaming.live import LiveTable


class MinutePrices(LiveTable):
    """Average price and trade count per symbol and minute, computed from the topic."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, layouts.MINUTE_TOTALS, "minute")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("payload")

    def update(self, batch: MicroBatch) -> None:
        updates_df = bars.price_totals(filter_accepted(decode_messages(batch.rows)))
        self._table.upsert(
            updates_df, lambda df: bars.sum_by_key(df, "symbol", "minute"), batch.label
        )

    def read(self) -> DataFrame:
        return bars.with_avg_price(self._table.read()).select(
            "symbol", "minute", "avg_price", "trade_count"
        )


class LiveSpreads(LiveTable):
    """Price spread between BTC and every other USDT market per 10-second bucket, computed from the topic.

    Buckets with only one leg so far are stored but excluded from reads, so the legs can arrive in any order.
    A symbol has up to 8,640 buckets a day, so a micro-batch rewrites hourly rather than daily partitions.
    """

    BUCKET_SECONDS = 10
    LAYOUT = Layout(
        "symbol string, bucket_start timestamp_ntz, price_sum double, trade_count bigint, btc_price double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, self.LAYOUT, "bucket_start", by_hour=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("payload")

    def update(self, batch: MicroBatch) -> None:
        trades_df = filter_accepted(decode_messages(batch.rows)).filter(
            is_usdt_market(F.col("symbol"))
        )
        self._table.upsert(
            bars.price_totals(trades_df, self.BUCKET_SECONDS, "bucket_start"),
            self._merge,
            batch.label,
        )

    def read(self) -> DataFrame:
        paired_df = bars.with_avg_price(self._table.read()).filter(
            (F.col("symbol") != BTC) & F.isnotnull("btc_price")
        )
        spread = F.col("btc_price") - F.col("avg_price")
        return paired_df.select(
            "symbol", "bucket_start", "avg_price", "btc_price", spread.alias("spread")
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        prices_df = bars.with_avg_price(bars.sum_by_key(df, "symbol", "bucket_start"))
        return prices_df.withColumn(
            "btc_price", bars.symbol_value_in_bucket("avg_price", "bucket_start")
        )


class LastHourCounts(LiveTable):
    """Row counts per symbol in one-hour windows that slide every five minutes, computed from the stand table."""

    SLIDE_SECONDS = 5 * MINUTE
    LAYOUT = Layout("symbol string, window_start timestamp_ntz, record_count bigint")

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, self.LAYOUT, "window_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("symbol", "trade_time")

    def update(self, batch: MicroBatch) -> None:
        """Upsert window counts. Pre-aggregating per slide interval avoids copying each row into twelve windows."""
        counts_df = bars.group_by_bucket(batch.rows, self.SLIDE_SECONDS, "slide").agg(
            F.count("*").alias("record_count")
        )
        window = F.window("slide", f"{HOUR} seconds", f"{self.SLIDE_SECONDS} seconds")
        updates_df = counts_df.select(
            "symbol", window.start.alias("window_start"), "record_count"
        )
        self._table.upsert(
            updates_df,
            lambda df: bars.sum_by_key(df, "symbol", "window_start"),
            batch.label,
        )

    def read(self) -> DataFrame:
        window_end = F.col("window_start") + timedelta(seconds=HOUR)
        return self._table.read().select(
            "symbol", "window_start", window_end.alias("window_end"), "record_count"
        )


class ClosedCandles(LiveTable):
    """One-minute candles computed from the topic, each final once the grace period after its end has passed.

    Lateness is based on the broker's append time rather than processing time, so a replay
    produces the same candles. Late trades are written to the ``late`` table.
    """

    LAYOUT = Layout(
        "symbol string, minute timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, volume double, trade_count bigint, "
        "open_time timestamp_ntz, close_time timestamp_ntz, turnover double"
    )
    LATE_LAYOUT = Layout(
        f"topic_partition bigint, topic_offset bigint, appended_at timestamp_ntz, {layouts.TRADES.fields}"
    )

    def __init__(self, spark: SparkSession, path: str, grace_seconds: int = 2 * MINUTE):
        self._closes_after = timedelta(seconds=MINUTE + grace_seconds)
        self._table = DailyTable(spark, f"{path}/candles", self.LAYOUT, "minute")
        self.late = Table(spark, f"{path}/late", self.LATE_LAYOUT).create()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def update(self, batch: MicroBatch) -> None:
        is_late = (
            F.col("appended_at")
            >= bucket_start("trade_time", MINUTE) + self._closes_after
        )
        trades_df = filter_valid_trades(filter_accepted(decode_messages(batch.rows)))
        with cached(
            trades_df.select(*self.LATE_LAYOUT.columns, is_late.alias("is_late"))
        ) as flagged_df:
            updates_df = bars.minute_candles(flagged_df.filter(~F.col("is_late")))
            self._table.upsert(
                updates_df,
                lambda df: bars.merge_candles(df, "minute", "symbol"),
                batch.label,
            )
            self.late.append(
                flagged_df.filter("is_late").hint("rebalance"), batch.label
            )

    def clear(self) -> None:
        super().clear()
        self.late.clear()

    def read(self, final_by: datetime | None = None) -> DataFrame:
        """Return all candles, or those that are final once all messages appended before ``final_by`` are processed."""
        candles_df = self._table.read().drop("open_time", "close_time", "turnover")
        return (
            candles_df.filter(
                F.col("minute") <= timestamp_literal(final_by - self._closes_after)
            )
            if final_by
            else candles_df
        )
