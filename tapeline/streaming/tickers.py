"""Live tables with one row per collector or symbol. Key cardinality is low, so Spark's state store holds the totals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.decode import decode_frames, decode_messages
from tapeline.operators.verdicts import NOT_TRADE, filter_accepted
from tapeline.sources import layouts
from tapeline.sources.layouts import Layout
from tapeline.sources.tables import Table
from tapeline.streaming.jobs import MicroBatch
from tapeline.streaming.live import LiveTable

log = logging.getLogger(__name__)


class IngestCounters(LiveTable):
    """Running totals of feed frames per collector, logged after every batch."""

    output_mode = "complete"

    LAYOUT = Layout(
        "collector_id bigint, total_frames bigint, accepted_frames bigint, ignored_frames bigint, "
        "failed_frames bigint, last_received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self.LAYOUT).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason = F.col("reason")
        by_collector = decode_frames(stream).groupBy("collector_id")
        return by_collector.agg(
            F.count("*").alias("total_frames"),
            F.count_if(reason.isNull()).alias("accepted_frames"),
            F.count_if(reason == NOT_TRADE).alias("ignored_frames"),
            F.count_if(reason != NOT_TRADE).alias("failed_frames"),
            F.max("received_at").alias("last_received_at"),
        )

    def update(self, batch: MicroBatch) -> None:
        self._table.replace(batch.rows.hint("rebalance"))
        if log.isEnabledFor(logging.INFO):
            for counters in self.read().toLocalIterator():
                log.info("After batch %d: %s", batch.number, counters.asDict())

    def read(self) -> DataFrame:
        return self._table.read()


class LatestPrices(LiveTable):
    """Latest trade and trade count per symbol in the topic. Ties on trade time are broken by partition, then offset."""

    output_mode = "update"

    LAYOUT = Layout(
        f"{layouts.TRADES.fields}, trade_count bigint", order_by=("symbol",)
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self.LAYOUT).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_trade = F.max(
            F.struct(
                "trade_time", "topic_partition", "topic_offset", "price", "quantity"
            )
        )
        by_symbol = filter_accepted(decode_messages(stream)).groupBy("symbol")
        return by_symbol.agg(
            *(
                latest_trade[name].alias(name)
                for name in ("price", "quantity", "trade_time")
            ),
            F.count("*").alias("trade_count"),
        )

    def update(self, batch: MicroBatch) -> None:
        """Upsert the changed symbols. Counts only increase, so the highest count marks the latest row, even on retry."""
        latest_row = F.max_by(F.struct(*self.LAYOUT.columns), "trade_count").alias(
            "current"
        )
        self._table.replace(
            batch.rows.unionByName(self.read())
            .groupBy("symbol")
            .agg(latest_row)
            .select("current.*")
        )

    def read(self) -> DataFrame:
        return self._table.read()


class RowCounts(LiveTable):
    """Row counts per symbol in the serving table."""

    output_mode = "complete"

    LAYOUT = Layout("symbol string, row_count bigint")

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self.LAYOUT).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("symbol").agg(F.count("*").alias("row_count"))

    def update(self, batch: MicroBatch) -> None:
        self._table.replace(batch.rows.hint("rebalance"))

    def read(self) -> DataFrame:
        return self._table.read()
